"""Profiling of flat tables: shapes, column types, filled and missing counts, repeats,
distinct values and summary statistics.

Every profile is computed with one aggregation pass per table. Per-column results come out of
that pass as a single wide row which ``inline`` turns into one row per column, so no profile
loops over columns with a job each. Tables are given as ``{name: DataFrame}`` in the order
they should be reported.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _per_column(df: DataFrame, table: str, measures: dict[str, callable], schema: str) -> DataFrame:
    """One aggregation over ``df``; one output row per column with the given measures.

    ``measures`` maps an output name to a function of (column name, data type) returning an
    aggregate Column (or a literal for column metadata).
    """
    aggs, structs = [], []
    for pos, field in enumerate(df.schema.fields, start=1):
        parts = [
            F.lit(table).alias("table_name"),
            F.lit(pos).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        ]
        for out_name, fn in measures.items():
            alias = f"m{pos}_{out_name}"
            aggs.append(fn(field.name, field.dataType).alias(alias))
            parts.append(F.col(alias).alias(out_name))
        structs.append(F.struct(*parts))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*structs))).selectExpr(*[f.split()[0] for f in schema.split(",")])


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: stored rows (repeats included) and number of columns."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
            for name, df in tables.items()
        ]
    )


def column_info(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: position, stored type name and filled (non-null) values."""
    fields = "table_name, position, column_name, data_type, non_null_count"
    return _union(
        [
            _per_column(df, name, {"non_null_count": lambda c, _t: F.count(c)}, fields)
            for name, df in tables.items()
        ]
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: rows where it is null. Empty text is a value, not null; floating
    NaN counts as missing, as it does in a data frame."""

    def missing(c: str, dtype: T.DataType) -> Column:
        cond = F.col(c).isNull()
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond)

    fields = "table_name, column_name, null_count"
    return _union([_per_column(df, name, {"null_count": missing}, fields) for name, df in tables.items()])


def _distinct_per_column(df: DataFrame, table: str) -> DataFrame:
    """Exact distinct non-null values of every column, one small aggregation per column.

    Several exact distinct counts in one aggregate make Spark copy every row once per column;
    with columnar files a per-column aggregate reads just that column, so the same bytes are
    read without the copies, and the columns' stages run side by side.
    """
    return _union(
        [
            df.agg(F.count_distinct(field.name).alias("distinct_count")).select(
                F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "distinct_count"
            )
            for field in df.schema.fields
        ]
    )


def distinct_counts(tables: dict[str, DataFrame], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column: distinct non-null values, exact by default.

    ``approximate`` uses HyperLogLog++ with relative standard deviation ``rsd`` (the default
    keeps the error well inside 5%) in a single pass per table that shuffles no values. An
    all-null column gives 0 either way.
    """
    if not approximate:
        return _union([_distinct_per_column(df, name) for name, df in tables.items()])

    def distinct(c: str, _t: T.DataType) -> Column:
        return F.approx_count_distinct(c, rsd)

    fields = "table_name, column_name, distinct_count"
    return _union([_per_column(df, name, {"distinct_count": distinct}, fields) for name, df in tables.items()])


def duplicate_count(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows minus distinct rows (null equals null in every column).

    Rows are grouped on all columns; the map-side partial aggregate collapses repeats before
    the shuffle, so even one row repeated a billion times costs one shuffled row per task.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows")).select(
                F.lit(name).alias("table_name"), "duplicate_rows"
            )
        )
    return _union(frames)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: position, type, filled, missing and exact distinct counts. Filled
    and missing counts come from one pass per table, distinct counts from one small
    aggregation per column."""
    measures = {
        "non_null_count": lambda c, _t: F.count(c),
        "null_count": lambda c, _t: F.count_if(F.col(c).isNull()),
    }
    fields = "table_name, position, column_name, data_type, non_null_count, null_count"
    counts = _union([_per_column(df, name, measures, fields) for name, df in tables.items()])
    distinct = _union([_distinct_per_column(df, name) for name, df in tables.items()])
    return counts.join(distinct, ["table_name", "column_name"]).select(
        "table_name", "position", "column_name", "data_type", "non_null_count", "null_count", "distinct_count"
    )


DESCRIBE_FIELDS = (
    "table_name, column_name, count, unique, top, freq, mean, std, min, p25, p50, p75, max"
)


def _text_summary(df: DataFrame, table: str, text_cols: list[str]) -> DataFrame:
    """count, unique, top and freq for every text column in one shuffle: the columns are
    unpivoted to (column, value), counted per value, then reduced per column."""
    if not text_cols:
        return None
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    # Columns with no value at all still get a row, with count 0.
    names = df.sparkSession.createDataFrame([(c,) for c in text_cols], "column_name STRING")
    return names.join(per_column, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.when(F.col("count") > 0, F.col("unique")).cast("long").alias("unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
    )


def _numeric_summary(df: DataFrame, table: str, num_cols: list[str], exact: bool, accuracy: int) -> DataFrame:
    if not num_cols:
        return None
    probs = [0.25, 0.5, 0.75]
    aggs, structs = [], []
    for i, c in enumerate(num_cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]), accuracy).alias(f"q{i}"))
        structs.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.lit(None).cast("long").alias("unique"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("long").alias("freq"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                *(
                    [F.col(f"q{i}")[k].cast("double").alias(name) for k, name in enumerate(("p25", "p50", "p75"))]
                    if not exact
                    else [F.lit(None).cast("double").alias(name) for name in ("p25", "p50", "p75")]
                ),
                F.col(f"max{i}").alias("max"),
            )
        )
    summary = df.agg(*aggs).select(F.inline(F.array(*structs)))
    if not exact:
        return summary
    # Exact quartiles come from a distributed selection; the result is one small row per column.
    quartiles = exact_quantiles(df, num_cols, tuple(probs))
    rows = [(c, *quartiles[c]) for c in num_cols]
    q = df.sparkSession.createDataFrame(rows, "column_name STRING, q25 DOUBLE, q50 DOUBLE, q75 DOUBLE")
    return summary.drop("p25", "p50", "p75").join(q, "column_name").select(
        "table_name", "column_name", "count", "unique", "top", "freq", "mean", "std", "min",
        F.col("q25").alias("p25"), F.col("q50").alias("p50"), F.col("q75").alias("p75"), "max",
    )


def describe_columns(tables: dict[str, DataFrame], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Summary statistics per column, as a data frame's ``describe(include='all')`` gives them.

    Numbers: count, mean, sample standard deviation, min, max and quartiles by linear
    interpolation between order statistics. Text (and anything else): count, distinct values,
    the most frequent value (ties to the smallest by code point) and its frequency.
    Exact quartiles come from ``quantiles.exact_quantiles``, a few distributed passes that
    never gather a column's distinct values in one place. With ``exact=False`` quartiles come
    from ``percentile_approx`` in the same single pass (rank error about 1/``accuracy`` of the
    count), which is cheaper still.
    """
    fields = [f.strip() for f in DESCRIBE_FIELDS.split(",")]

    def summarise(item: tuple[str, DataFrame]) -> list[DataFrame]:
        name, df = item
        nums = [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
        texts = [f.name for f in df.schema.fields if not _is_numeric(f.dataType)]
        parts = [_numeric_summary(df, name, nums, exact, accuracy), _text_summary(df, name, texts)]
        return [p.select(*fields) for p in parts if p is not None]

    # Exact quartiles run a few small jobs per table; the tables are independent, so their
    # jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        frames = [f for parts in pool.map(summarise, tables.items()) for f in parts]
    return _union(frames)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order: by the given columns, else by every column,
    ascending with nulls first. A top-k, never a full sort."""
    cols = order_by or df.columns
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)
