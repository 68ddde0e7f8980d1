"""Cleaning of the raw tables: lower-case column names, contacts reduced to dialable
characters, and date and time text parsed into typed columns.

Each cleaner is one projection with native expressions, so a table is cleaned in a single
pass with no shuffle. Rows are never dropped or merged here; unreadable values become null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import clean_contact, parse_claim_time, parse_expiry


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, as the tables are stored."""
    return df.toDF(*[c.lower() for c in df.columns])


def clean_contacts(df: DataFrame) -> DataFrame:
    """Lower-case names and keep only digits, '+' and 'x' in ``contact``."""
    df = lowercase_columns(df)
    return df.withColumn("contact", clean_contact("contact"))


def clean_food_listings(df: DataFrame) -> DataFrame:
    """Lower-case names and parse ``expiry_date`` text into a DATE."""
    df = lowercase_columns(df)
    return df.withColumn("expiry_date", parse_expiry("expiry_date"))


def clean_claims(df: DataFrame) -> DataFrame:
    """Lower-case names and parse ``timestamp`` text into a zone-less timestamp."""
    df = lowercase_columns(df)
    return df.withColumn("timestamp", parse_claim_time("timestamp"))


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    S.PROVIDERS: clean_contacts,
    S.RECEIVERS: clean_contacts,
    S.FOOD_LISTINGS: clean_food_listings,
    S.CLAIMS: clean_claims,
}


def clean_table(name: str, df: DataFrame) -> DataFrame:
    """Clean one raw table and give it its typed schema's column order."""
    cleaned = CLEANERS[name](df)
    return cleaned.select(*[F.col(f.name).cast(f.dataType) for f in S.TYPED_SCHEMAS[name].fields])


def allowed_set(allowed: DataFrame, list_name: str) -> Column:
    """The values of one allowed list as an array, read inside the plan that uses it."""
    return allowed.where(F.col("column_name") == list_name).agg(F.collect_set("value")).scalar()


def standard_value(column: str, list_name: str, allowed: DataFrame) -> Column:
    """The allowed spelling of a hand-typed value: the list's value that equals it but for case and
    outer spaces. A value on the list, or like none on it, stays as it is."""
    own = allowed.where(F.col("column_name") == list_name)
    plain = lambda c: F.lower(F.trim(c))
    spellings = own.groupBy(plain("value").alias("plain")).agg(F.min("value").alias("value"))
    by_plain = spellings.agg(F.map_from_entries(F.collect_list(F.struct("plain", "value")))).scalar()
    value = F.col(column)
    return F.when(F.array_contains(allowed_set(allowed, list_name), value), value).otherwise(F.coalesce(by_plain[plain(value)], value))


def standardised(df: DataFrame, table: str, allowed: DataFrame) -> DataFrame:
    """The table with its categories and statuses in their allowed spelling."""
    changed = {c: standard_value(c, name, allowed) for owner, c, name in S.DOMAIN_COLUMNS if owner == table}
    return df.withColumns(changed)


def off_list_values(df: DataFrame, table: str, allowed: DataFrame) -> DataFrame:
    """Each stored value that is not on its list, what it becomes (null if it stays), and its rows."""
    entries = []
    for owner, column, name in S.DOMAIN_COLUMNS:
        if owner == table:
            listed = F.array_contains(allowed_set(allowed, name), F.col(column))
            entries.append(F.when(~listed, F.struct(
                F.lit(column).alias("column_name"), F.col(column).alias("value"),
                F.nullif(standard_value(column, name, allowed), F.col(column)).alias("standard_value"))))
    found = df.select(F.inline(F.array_compact(F.array(*entries))))
    return found.groupBy(F.lit(table).alias("table_name"), "column_name", "value", "standard_value").agg(
        F.count(F.lit(1)).alias("row_count"))
