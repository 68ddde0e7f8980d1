"""CSV files: the exchange format of the raw and cleaned tables.

Spark's CSV defaults differ from common CSV practice, so the options are set explicitly:
quotes are escaped by doubling them, fields keep their spaces, empty quoted text stays empty
text, and zone-less timestamps keep their microseconds. Quoted newlines need ``multiLine``,
which also stops Spark from splitting one file between tasks. That suits the exports written
here, which are many files; raw files, which may be large, are split by ``csv_records``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from .csv_records import csv_records

# A quoted empty field ("") is read as this marker and then turned into empty text, so that
# it stays apart from an unquoted empty field, which is null.
EMPTY_MARKER = "\u0000empty\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_MARKER,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}

# Fields that count as missing, besides an empty one.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# What every filled field of a column must look like for each type, in the order they are tried.
INFERRED_TYPES = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "boolean": r"^(?i:true|false)$",
}


@dataclass(frozen=True)
class ColumnProfile:
    """A column of a raw file: its inferred type, and how many of its fields are filled and missing."""

    name: str
    data_type: str
    filled: int
    missing: int


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The fields of a CSV file or folder with headers, all as text; missing ones are null.

    Columns are named by the header, in lower case. Large files are read by many tasks.
    """
    names = spark.read.options(**{**READ_OPTIONS, "multiLine": "false"}).csv(path).columns
    schema = ", ".join(f"c{n} string" for n in range(len(names)))
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "multiLine")}
    fields = csv_records(spark, path).select(F.from_csv("text", schema, options).alias("f"))
    field = lambda n: F.col("f")[f"c{n}"]
    return fields.select(*[
        F.when(~field(n).isin("", EMPTY_MARKER, *MISSING_TOKENS), field(n)).alias(name.lower()) for n, name in enumerate(names)])


def fitting_types(column: str) -> Column:
    """A bit for each of ``INFERRED_TYPES`` that a filled field fits, in their order; null for a missing one.

    Patterns are the dear part. Digits alone need none, and neither do words and dates.
    """
    field, like = F.col(column), lambda kind: F.col(column).rlike(INFERRED_TYPES[kind])
    # Up to 18 characters always fit 64 bits. Whole numbers fit double too.
    whole = F.when((F.length(field) <= 18) | field.try_cast("bigint").isNotNull(), 0b011).otherwise(0b010)
    rest = F.ltrim(field, F.lit("0123456789"))
    number = (
        F.when(rest == "", whole)
        .when((rest != field) & ~rest.substr(1, 1).isin(".", "e", "E", "\n", "\r"), 0)
        .when(like("bigint"), whole).when(like("double"), 0b010).otherwise(0))
    # Signs, points and digits all sort before the colon.
    return F.when(field < ":", number).when(field.substr(1, 1).isin(*"tTfF") & like("boolean"), 0b100).when(field.isNotNull(), 0)


def profile_text_columns(raw: DataFrame, text_columns: tuple[str, ...] = ("contact",)) -> list[ColumnProfile]:
    """The first type that fits all filled fields of each column, decided in one aggregation.

    Columns named in ``text_columns`` stay text, so phone numbers keep their '+' and leading zeros,
    as do columns without any filled field. Whole numbers beyond 64 bits make a column double.
    """
    # One row for each field keeps the compiled code small, however many columns there are.
    fields = raw.select(F.posexplode(F.array(*raw.columns)).alias("place", "field"))
    known_text = F.col("place").isin([n for n, name in enumerate(raw.columns) if name in text_columns])
    counts = fields.groupBy("place").agg(
        F.count("*"), F.count("field"), F.bit_and(F.when(known_text, 0).otherwise(fitting_types("field"))))
    found = {place: counted for place, *counted in counts.collect()}
    profiles = []
    for place, name in enumerate(raw.columns):
        rows, filled, fitting = found.get(place, (0, 0, None))
        kinds = [kind for n, kind in enumerate(INFERRED_TYPES) if filled and fitting >> n & 1]
        profiles.append(ColumnProfile(name, kinds[0] if kinds else "string", filled, rows - filled))
    return profiles


def with_types(raw: DataFrame, profiles: list[ColumnProfile]) -> DataFrame:
    """The text columns cast to their inferred types."""
    return raw.select(*[F.col(p.name).cast(p.data_type).alias(p.name) for p in profiles])


def read_raw_csv(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ("contact",)) -> DataFrame:
    """Read a raw CSV with a header into typed columns, named in lower case; missing fields are null."""
    raw = read_csv_text(spark, path)
    return with_types(raw, profile_text_columns(raw, text_columns))


def load_typed_csv(spark: SparkSession, table: str, path: str, multi_line: bool = True) -> DataFrame:
    """Read a cleaned CSV into the table's typed schema, by column position.

    One value that does not fit its type fails the read (FAILFAST), as a bulk load would.
    """
    schema: T.StructType = S.TYPED_SCHEMAS[table]
    df = (
        spark.read.options(**{**READ_OPTIONS, "multiLine": str(multi_line).lower()})
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV parts with a header into ``path``, which must not exist yet.

    Zone-less times are written as text, which has no more digits after the second than it needs.
    """
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    df.select(*[F.col(c).cast("string").alias(c) if c in times else F.col(c) for c in df.columns]).write.options(**WRITE_OPTIONS).csv(path)
