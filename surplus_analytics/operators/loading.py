"""Loading cleaned tables into typed, keyed tables.

Tables load parents first. In each table, rows equal in every column collapse to one; then
every row whose key is null or still shared by several rows is rejected; then a row whose
non-null reference names no loaded parent row is rejected. What is loaded has unique
non-null keys and no orphans.

Most rows break no rule, which their ids alone can tell. So only ids are shuffled at first, and
whole rows only where an id may be at fault.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..session import new_run_folder

# The rule of rows that break none.
LOADED = "loaded"

# Faulty ids are marked in this many words of 64 bits, which every task gets. The number is fixed, so
# with very many faulty ids more sound rows are checked as well, but the marks take no more memory.
MARK_WORDS = 1 << 20


def faulty_ids(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The ids that are not the key of exactly one row: keys that rows of ``df`` share, and references
    to rows that the loaded ``parents`` lack. ``place`` is that of the id's column in ``df``."""
    place = {column: F.lit(n) for n, column in enumerate(df.columns)}
    key_of = {column: parent for child, column, parent in S.FOREIGN_KEYS if child == table}
    entry = lambda column, rows: F.struct(place[column].alias("place"), F.col(column).alias("id"), F.lit(rows).alias("n"))
    ids = df.select(F.inline(F.array(entry(S.PRIMARY_KEYS[table], 1), *[entry(column, 0) for column in key_of])))
    for column, parent in key_of.items():
        ids = ids.union(parents[parent].select(place[column], S.PRIMARY_KEYS[parent], F.lit(1)))
    held = ids.where(F.col("id").isNotNull()).groupBy("place", "id").agg(F.sum("n").alias("n"))
    return held.where(F.col("n") != 1).select("place", "id")


def id_mark(column: str) -> tuple[Column, Column]:
    """The word in which an id is marked, and the bits set there, three at most."""
    code = F.xxhash64(column)
    places = [F.shiftrightunsigned(code, n).bitwiseAND(63).cast("int") for n in (40, 46, 52)]
    first, *others = [F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in places]
    return F.pmod(code, F.lit(MARK_WORDS)), reduce(Column.bitwiseOR, others, first)


def with_doubt(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``_doubt``: false if their ids show that they break no rule and equal no other row.

    Every row that breaks a rule or has an equal is in doubt, and so are a few whose marks coincide
    with those of faulty ids.
    """
    word, bits = id_mark("id")
    marks = faulty_ids(df, table, parents).groupBy("place", word.alias("word")).agg(F.bit_or(bits).alias("bits"))
    folder = new_run_folder(df.sparkSession, "faulty_ids")
    marks.write.parquet(folder)
    marks = df.sparkSession.read.schema(marks.schema).parquet(folder)
    key, columns = S.PRIMARY_KEYS[table], df.columns
    doubt = F.col(key).isNull()
    for column in [key, *[column for child, column, _ in S.FOREIGN_KEYS if child == table]]:
        word, bits = id_mark(column)
        marked_word, marked = f"_word_{column}", f"_bits_{column}"
        own = marks.where(F.col("place") == columns.index(column)).select(F.col("word").alias(marked_word), F.col("bits").alias(marked))
        df = df.join(F.broadcast(own), word == F.col(marked_word), "left")
        doubt = doubt | F.coalesce(bits.bitwiseAND(F.col(marked)) == bits, F.lit(False))
    return df.select(*columns, doubt.alias("_doubt"))


def unknown_ids(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The distinct ids in ``column`` that no row of ``parent`` has.

    They are written out first: Spark then knows how few they are, and can look them up without
    shuffling the rows that name them.
    """
    ids = df.select(column).where(F.col(column).isNotNull()).distinct()
    ids = ids.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    folder = new_run_folder(df.sparkSession, "unknown_ids")
    ids.write.parquet(folder)
    return df.sparkSession.read.schema(ids.schema).parquet(folder)


def checked_rows(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Every distinct row of the cleaned table with ``rule``: LOADED, or the first rule it breaks.

    Rows are shuffled once, by their key, which brings equal rows and rows that share a key
    together. Those without a key are spread by their content.
    """
    key = S.PRIMARY_KEYS[table]
    place = F.coalesce(F.col(key).cast("long"), F.xxhash64(*df.columns))
    distinct = df.withColumn("_place", place).repartition("_place").distinct()
    tagged = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_place", key)))
    rule = F.when(F.col(key).isNull(), F.lit("null_key")).when(F.col("_n") > 1, F.lit("duplicate_key"))
    for child, column, parent in S.FOREIGN_KEYS:
        if child != table:
            continue
        unknown = f"_unknown_{column}"
        ids = unknown_ids(df, column, parents[parent], S.PRIMARY_KEYS[parent])
        tagged = tagged.join(ids.withColumn(unknown, F.lit(True)), column, "left")
        rule = rule.when(F.col(unknown), F.lit(f"unknown_{column}"))
    return tagged.select(*df.columns, rule.otherwise(F.lit(LOADED)).alias("rule"))
