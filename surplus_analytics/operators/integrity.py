"""Integrity checks over whole tables and change batches.

Instead of rejecting one row at a time as it is typed, these return every offender of a
table at once, ready to be quarantined. Parent keys are reduced to distinct sets before any
anti join, and values are looked up in their allowed list without a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..sources.tables import Tables
from .cleaning import allowed_set


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def with_allowed_flag(df: DataFrame, column: str, list_name: str, allowed: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` is null or exactly one of the list's values."""
    listed = F.array_contains(allowed_set(allowed, list_name), F.col(column))
    return df.withColumn(flag, F.col(column).isNull() | listed)


def with_known_flag(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` names an existing parent key.

    The parent's keys are first cut down to the ones ``df`` mentions with a semi join, where
    the small side (the batch's keys) is the one Spark can broadcast; the left join that sets
    the flag then meets only those keys, never the parent's whole key set.
    """
    wanted = df.select(F.col(column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    keys = (
        parent.select(F.col(parent_key).alias("_parent_key"))
        .join(wanted, "_parent_key", "left_semi")
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return (
        df.join(keys, df[column] == keys["_parent_key"], "left")
        .drop("_parent_key")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


# ---------------------------------------------------------------------------------------------
# Stored tables


def primary_key_violations(t: Tables) -> DataFrame:
    """Per table, key values held by two or more rows, and the null key if any row has it,
    with the number of rows holding it."""
    frames = []
    for table in S.CORE_TABLES:
        key = S.PRIMARY_KEYS[table]
        counts = t.get(table).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
                F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count"
            )
        )
    return _union(frames)


def foreign_key_violations(t: Tables) -> DataFrame:
    """Non-null references naming no parent key: listing to provider, claim to listing and
    claim to receiver. A parent that merely repeats still exists."""
    frames = []
    for child, column, parent in S.FOREIGN_KEYS:
        key = S.PRIMARY_KEYS[parent]
        child_key = S.PRIMARY_KEYS[child]
        parents = t.get(parent).select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
        orphans = t.get(child).where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.col(child_key).alias("key_value"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
            )
        )
    return _union(frames).distinct()


def out_of_domain_rows(df: DataFrame, table: str, allowed: DataFrame) -> DataFrame:
    """Stored rows with a value outside its domain, and in ``broken`` each such (column_name, value).

    Domains are ids from 1, quantities from 0, and categories and statuses exactly as in their
    allowed list. Null never breaks a rule. The table is read once.
    """
    rules = {c: F.col(c) < 1 for c in S.ID_COLUMNS[table]}
    if table == S.FOOD_LISTINGS:
        rules["quantity"] = F.col("quantity") < 0
    for owner, column, list_name in S.DOMAIN_COLUMNS:
        if owner == table:
            rules[column] = ~F.array_contains(allowed_set(allowed, list_name), F.col(column))
    broken = [
        F.when(rule, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, rule in rules.items()
    ]
    return df.withColumn("broken", F.array_compact(F.array(*broken))).where(F.size("broken") > 0)


def listed_violations(rows: DataFrame, table: str) -> DataFrame:
    """One row per distinct (table_name, key_value, column_name, value) of ``out_of_domain_rows``."""
    return rows.select(
        F.lit(table).alias("table_name"), F.col(S.PRIMARY_KEYS[table]).alias("key_value"), F.inline("broken")
    ).distinct()


def domain_violations(t: Tables, allowed: DataFrame) -> DataFrame:
    """Values outside their domain in the four tables; see ``out_of_domain_rows``."""
    return _union([listed_violations(out_of_domain_rows(df, name, allowed), name) for name, df in t.items()])


# ---------------------------------------------------------------------------------------------
# Change batches


def _rules(df: DataFrame, batch: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (seq, rule) whose condition holds."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return (
        df.select("seq", F.explode(F.array_compact(flags)).alias("rule"))
        .select(F.lit(batch).alias("batch"), "seq", "rule")
    )


def provider_change_checks(changes: DataFrame, allowed: DataFrame) -> DataFrame:
    """provider_changes with a boolean per rule that can be checked without applying it."""
    writes = F.col("op").isin("insert", "upsert")
    df = with_allowed_flag(changes, "type", "provider_type", allowed, "_type_ok")
    return df.select(
        "*",
        F.col("provider_id").isNull().alias("null_key"),
        (F.col("provider_id") < 1).alias("bad_id"),
        (writes & ~F.col("_type_ok")).alias("bad_domain"),
    ).drop("_type_ok")


def listing_change_checks(changes: DataFrame, providers: DataFrame, allowed: DataFrame) -> DataFrame:
    """listing_changes with a boolean per static rule."""
    writes = F.col("op").isin("insert", "upsert")
    df = with_allowed_flag(changes, "provider_type", "provider_type", allowed, "_pt_ok")
    df = with_allowed_flag(df, "food_type", "food_type", allowed, "_ft_ok")
    df = with_allowed_flag(df, "meal_type", "meal_type", allowed, "_mt_ok")
    df = with_known_flag(df, "provider_id", providers, "provider_id", "_provider_known")
    domain_ok = F.col("_pt_ok") & F.col("_ft_ok") & F.col("_mt_ok") & ~F.coalesce(F.col("quantity") < 0, F.lit(False))
    return df.select(
        "*",
        F.col("food_id").isNull().alias("null_key"),
        F.coalesce(F.col("food_id") < 1, F.lit(False)).alias("bad_id"),
        (writes & ~domain_ok).alias("bad_domain"),
        (writes & ~F.col("_provider_known")).alias("unknown_reference"),
        ((F.col("op") == "set_quantity") & (F.col("quantity").isNull() | (F.col("quantity") < 0))).alias(
            "bad_quantity"
        ),
    ).drop("_pt_ok", "_ft_ok", "_mt_ok", "_provider_known")


def claim_change_checks(changes: DataFrame, listings: DataFrame, receivers: DataFrame, allowed: DataFrame) -> DataFrame:
    """claim_changes with a boolean per static rule."""
    writes = F.col("op").isin("insert", "upsert")
    df = with_allowed_flag(changes, "status", "status", allowed, "_status_ok")
    df = with_known_flag(df, "food_id", listings, "food_id", "_food_known")
    df = with_known_flag(df, "receiver_id", receivers, "receiver_id", "_receiver_known")
    unknown = (F.col("food_id").isNotNull() & ~F.col("_food_known")) | (
        F.col("receiver_id").isNotNull() & ~F.col("_receiver_known")
    )
    return df.select(
        "*",
        F.col("claim_id").isNull().alias("null_key"),
        F.coalesce(F.col("claim_id") < 1, F.lit(False)).alias("bad_id"),
        (writes & ~F.col("_status_ok")).alias("bad_domain"),
        (writes & unknown).alias("unknown_reference"),
    ).drop("_status_ok", "_food_known", "_receiver_known")


CHECK_RULES = ("null_key", "bad_id", "bad_domain", "unknown_reference", "bad_quantity")


def change_batch_rejections(
    t: Tables,
    provider_changes: DataFrame,
    listing_changes: DataFrame,
    claim_changes: DataFrame,
    receiver_deletions: DataFrame,
    allowed: DataFrame,
) -> DataFrame:
    """Dry run of the four change batches: one row per (batch, seq, rule) broken, for every
    rule that can be checked against the stored tables without applying the batch."""

    def rows(checked: DataFrame, batch: str) -> DataFrame:
        present = [r for r in CHECK_RULES if r in checked.columns]
        return _rules(checked, batch, {r: F.coalesce(F.col(r), F.lit(False)) for r in present})

    deletions = receiver_deletions.select(
        "seq",
        F.col("receiver_id").isNull().alias("null_key"),
        F.coalesce(F.col("receiver_id") < 1, F.lit(False)).alias("bad_id"),
    )
    return _union(
        [
            rows(provider_change_checks(provider_changes, allowed), S.PROVIDER_CHANGES),
            rows(listing_change_checks(listing_changes, t.providers, allowed), S.LISTING_CHANGES),
            rows(claim_change_checks(claim_changes, t.food_listings, t.receivers, allowed), S.CLAIM_CHANGES),
            rows(deletions, S.RECEIVER_DELETIONS),
        ]
    ).distinct()
