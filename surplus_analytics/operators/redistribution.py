"""Bringing food to receivers before it is wasted: who gets which lot, and which lots are at risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_expiry
from ..sources.tables import Tables
from .analyses import TODAY, DateLike, as_date, claimed_food_ids, listings_with_expiry, unclaimed_rows

# Parts that the rows of one group are numbered in, so that a large city is no single task.
PARTS = 256
# Past lots that a group of alike lots needs for its own share to weigh as much as the overall one.
PRIOR_LOTS = 20
RISK_FEATURES = ("provider_type", "food_type", "meal_type", "amount")


def numbered(df: DataFrame, group: str, key: str, parts: int = PARTS) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each group. Rows are numbered in parts, each of which
    starts after the rows of the parts before it."""
    rows = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    counts = rows.groupBy(group, "_part").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_part")) - F.col("count")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1
    return (
        rows.withColumn("_within", within)
        .join(counts.select(group, "_part", before.alias("_before")), [group, "_part"])
        .withColumn("number", F.col("_before") + F.col("_within"))
        .drop("_part", "_within", "_before")
    )


def _city(column: str) -> Column:
    return F.lower(F.trim(column)).alias("city")


def redistribution_plan(t: Tables, as_of: DateLike = TODAY) -> DataFrame:
    """Give each unclaimed lot that hasn't expired to a receiver in its city, in turn.

    Cities are compared without regard to case and outer spaces. A lot listed in several cities
    with receivers goes to the first of them. No receiver of a city gets over one lot more than
    another.
    """
    receivers = t.receivers.select("receiver_id", _city("city")).where(F.col("city").isNotNull()).distinct()
    sizes = receivers.groupBy("city").agg(F.count(F.lit(1)).alias("receivers"))
    lots = (
        unclaimed_rows(t)
        .where((F.col("quantity") > 0) & (F.col("expiry_date") >= as_date(as_of)) & F.col("food_id").isNotNull())
        .select("food_id", _city("location"))
        .join(sizes.select("city"), "city", "left_semi")
        .groupBy("food_id")
        .agg(F.min("city").alias("city"))
    )
    turns = numbered(lots, "city", "food_id").join(sizes, "city").withColumn("number", F.col("number") % F.col("receivers"))
    return turns.join(numbered(receivers, "city", "receiver_id"), ["city", "number"]).select("food_id", "city", "receiver_id")


def waste_risk(t: Tables, as_of: DateLike = TODAY) -> DataFrame:
    """The chance of each lot that nobody ever claims it, learned from lots that expired before
    ``as_of``.

    Lots are alike if their provider, food and meal types and the size of their quantity are. A
    lot's risk is the share of alike past lots that were never claimed, drawn towards the share
    of all past lots where there are few. Without past lots the risk is null.
    """
    quantity = F.col("quantity")
    amount = F.when(quantity > 0, F.floor(F.log2(quantity))).otherwise(F.when(quantity.isNotNull(), -1)).alias("amount")
    lots = (
        listings_with_expiry(t.food_listings)
        .where(F.col("expiry_date").isNotNull() & F.col("food_id").isNotNull())
        .groupBy("food_id")
        .agg(F.min(F.struct("expiry_date", "provider_type", "food_type", "meal_type", amount)).alias("lot"))
        .select("food_id", "lot.*")
    )
    claimed = claimed_food_ids(t).select("food_id").distinct().withColumn("claimed", F.lit(1))
    past = lots.where(F.col("expiry_date") < as_date(as_of)).join(claimed, "food_id", "left")
    wasted, total = F.count_if(F.col("claimed").isNull()), F.count(F.lit(1))
    overall = past.agg(F.when(total > 0, wasted / total)).scalar()
    # Nulls are alike too, so the features are compared as one value.
    alike = F.struct(*RISK_FEATURES)
    groups = past.groupBy(alike.alias("alike")).agg(wasted.alias("wasted"), total.alias("total"))
    risk = (F.coalesce("wasted", F.lit(0)) + overall * PRIOR_LOTS) / (F.coalesce("total", F.lit(0)) + PRIOR_LOTS)
    return lots.withColumn("alike", alike).join(groups, "alike", "left").select("food_id", "expiry_date", risk.alias("risk"))
