"""The dashboard's analyses and the analyst script's fixed questions, plus the chart data.

Each function takes the table bundle and returns a lazy DataFrame. Claims are the largest
table and their keys are skewed (a few lots and one food bank hold many claims), so every
analysis that joins claims to listings first reduces claims to one row per food_id (or per
food_id and receiver_id) with a partial aggregate. The map-side combine absorbs hot keys
before the shuffle, and the join that follows sees at most one claims row per key.

Rankings sort their measure descending, nulls last, then their key ascending, nulls last.
``limit`` turns a ranking into a top-k. Dates (``as_of``) may be a ``datetime.date``, an ISO
string or a Column; ``None`` means no date filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse_expiry, ranked, round_percentage, round_ratio
from ..schema import COMPLETED
from ..sources.tables import Tables

DateLike = dt.date | str | Column

# As a date: the day on which the query runs.
TODAY = "today"


def as_date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.current_date() if value == TODAY else F.to_date(F.lit(value))


# ---------------------------------------------------------------------------------------------
# Shared building blocks


def claim_counts_by_food(t: Tables) -> DataFrame:
    """One row per referenced food_id: its claim rows (any status) and completed claim rows.

    Uses the bundle's precomputed counts when it carries them.
    """
    if t.claims_by_food is not None:
        return t.claims_by_food
    return (
        t.claims.where(F.col("food_id").isNotNull())
        .groupBy("food_id")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.count_if(F.col("status") == COMPLETED).alias("n_completed"),
        )
    )


def claimed_food_ids(t: Tables) -> DataFrame:
    """Distinct food_ids named by any claim row, whatever its status or time."""
    if t.claims_by_food is not None:
        return t.claims_by_food.select("food_id")
    return t.claims.select("food_id").where(F.col("food_id").isNotNull()).distinct()


def listings_with_expiry(listings: DataFrame) -> DataFrame:
    return listings.withColumn("expiry_date", parse_expiry("expiry_date"))


def unclaimed_rows(t: Tables) -> DataFrame:
    """Listing rows no claim row refers to, with expiry parsed to a date."""
    return listings_with_expiry(t.food_listings).join(claimed_food_ids(t), "food_id", "left_anti")


# ---------------------------------------------------------------------------------------------
# Counts per category


def providers_per_city(t: Tables) -> DataFrame:
    """Cities ranked by number of providers; a null city is its own group."""
    out = t.providers.groupBy("city").agg(F.count(F.lit(1)).alias("provider_count"))
    return ranked(out, "provider_count", "city")


def receivers_per_city(t: Tables) -> DataFrame:
    """Cities ranked by number of receivers."""
    out = t.receivers.groupBy("city").agg(F.count(F.lit(1)).alias("receiver_count"))
    return ranked(out, "receiver_count", "city")


def listings_per_city(t: Tables, limit: int | None = None) -> DataFrame:
    """Listing locations (the listing's own, not the provider's city) ranked by listings."""
    out = (
        t.food_listings.groupBy(F.col("location").alias("city"))
        .agg(F.count(F.lit(1)).alias("listings_count"))
    )
    return ranked(out, "listings_count", "city", limit=limit)


def food_type_counts(t: Tables) -> DataFrame:
    """Food types ranked by number of listings."""
    out = t.food_listings.groupBy("food_type").agg(F.count(F.lit(1)).alias("count_type"))
    return ranked(out, "count_type", "food_type")


def quantity_by_provider_type(t: Tables, limit: int | None = None) -> DataFrame:
    """The listing's provider type ranked by total listed quantity (negatives included)."""
    out = t.food_listings.groupBy("provider_type").agg(F.sum("quantity").alias("total_quantity"))
    return ranked(out, "total_quantity", "provider_type", limit=limit)


# ---------------------------------------------------------------------------------------------
# Totals


def total_available(t: Tables, as_of: DateLike | None = TODAY) -> DataFrame:
    """Quantity of lots whose expiry is on or after ``as_of``, claimed or not; one row.

    With ``as_of=None`` every row counts (the dashboard's undated total). Rows without a
    readable expiry never pass a date filter.
    """
    rows = t.food_listings
    if as_of is not None:
        rows = rows.where(parse_expiry("expiry_date") >= as_date(as_of))
    return rows.agg(F.sum("quantity").alias("total_available"))


def total_listed(t: Tables) -> DataFrame:
    """Quantity over every stored listing row; one row."""
    return t.food_listings.agg(F.sum("quantity").alias("total_listed"))


# ---------------------------------------------------------------------------------------------
# Claims joined to listings, providers and receivers


def top_receiver_by_claims(t: Tables, limit: int | None = 1) -> DataFrame:
    """Receivers ranked by claim rows of any status; by default only the first."""
    per_receiver = (
        t.claims.where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = (
        per_receiver.join(t.receivers.select("receiver_id", "name"), "receiver_id")
        .groupBy("receiver_id", "name")
        .agg(F.sum("n").alias("total_claims"))
    )
    return ranked(out, "total_claims", "receiver_id", "name", limit=limit)


def claims_per_food_item(t: Tables, limit: int | None = None) -> DataFrame:
    """Every (food_id, food_name) of the listings with its claim rows; unclaimed lots show 0.

    A listing stored twice counts its claims twice, as a join of the two tables would.
    """
    counts = claim_counts_by_food(t).select("food_id", "n_claims")
    out = (
        t.food_listings.select("food_id", "food_name")
        .join(counts, "food_id", "left")
        .groupBy("food_id", "food_name")
        .agg(F.coalesce(F.sum("n_claims"), F.lit(0)).cast("long").alias("claims_count"))
    )
    return ranked(out, "claims_count", "food_id", "food_name", limit=limit)


def successful_claims_by_provider(t: Tables, limit: int | None = None) -> DataFrame:
    """Providers ranked by completed claims on their listings (status exactly 'Completed').

    Completed claims are counted per food_id, joined to listings and summed per provider_id
    before the provider names are attached, so no join ever carries raw claim rows.
    """
    if t.claims_by_food is not None:
        completed = t.claims_by_food.where(F.col("n_completed") > 0).select(
            "food_id", F.col("n_completed").alias("n")
        )
    else:
        # Only completed claims are read: the status filter reaches the Parquet scan.
        completed = (
            t.claims.where((F.col("status") == COMPLETED) & F.col("food_id").isNotNull())
            .groupBy("food_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
    per_provider = (
        t.food_listings.select("food_id", "provider_id")
        .where(F.col("provider_id").isNotNull())
        .join(completed, "food_id")
        .groupBy("provider_id")
        .agg(F.sum("n").alias("n"))
    )
    out = (
        per_provider.join(t.providers.select("provider_id", "name"), "provider_id")
        .groupBy("provider_id", "name")
        .agg(F.sum("n").cast("long").alias("successful_claims"))
    )
    return ranked(out, "successful_claims", "provider_id", "name", limit=limit)


def claim_status_percentages(t: Tables) -> DataFrame:
    """Each stored status (exact text; null is a group) as a percentage of all claim rows.

    The total is an uncorrelated scalar subquery, computed once and inlined as a literal.
    """
    total = t.claims.agg(F.count(F.lit(1))).scalar()
    return (
        t.claims.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("status", round_percentage("n", total).alias("percentage"))
    )


def avg_quantity_per_receiver(t: Tables) -> DataFrame:
    """Receivers ranked by the mean listed quantity over their (claim, listing) pairs.

    Listings are reduced to one row per food_id (sum and count of quantity) and claims to one
    row per (food_id, receiver_id); the mean is the ratio of the summed products, rounded
    from the exact fraction.
    """
    lots = t.food_listings.groupBy("food_id").agg(
        F.sum("quantity").alias("q_sum"), F.count("quantity").alias("q_cnt")
    )
    pairs = (
        t.claims.where(F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy("food_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_receiver = (
        pairs.join(lots, "food_id")
        .groupBy("receiver_id")
        .agg(
            F.sum(F.col("c") * F.coalesce(F.col("q_sum"), F.lit(0))).alias("q_sum"),
            F.sum(F.col("c") * F.col("q_cnt")).alias("q_cnt"),
        )
    )
    out = (
        per_receiver.join(t.receivers.select("receiver_id", "name"), "receiver_id")
        .groupBy("receiver_id", "name")
        .agg(F.sum("q_sum").alias("q_sum"), F.sum("q_cnt").alias("q_cnt"))
        .select("receiver_id", "name", round_ratio("q_sum", "q_cnt").alias("avg_quantity"))
    )
    return ranked(out, "avg_quantity", "receiver_id", "name")


def claims_by_meal_type(t: Tables, limit: int | None = None) -> DataFrame:
    """Meal types (of the claimed listing) ranked by (claim, listing) pairs, any status."""
    counts = claim_counts_by_food(t).select("food_id", "n_claims")
    out = (
        t.food_listings.select("food_id", "meal_type")
        .join(counts, "food_id")
        .groupBy("meal_type")
        .agg(F.sum("n_claims").cast("long").alias("claims_count"))
    )
    return ranked(out, "claims_count", "meal_type", limit=limit)


def quantity_by_provider(t: Tables, limit: int | None = None) -> DataFrame:
    """Providers ranked by total listed quantity, claimed or not; providers with no listing
    are absent. Listings are summed per provider_id before names are attached."""
    per_provider = (
        t.food_listings.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.sum("quantity").alias("q"))
    )
    out = (
        per_provider.join(t.providers.select("provider_id", "name"), "provider_id")
        .groupBy("provider_id", "name")
        .agg(F.sum("q").alias("total_donated"))
    )
    return ranked(out, "total_donated", "provider_id", "name", limit=limit)


def expired_unclaimed(t: Tables, as_of: DateLike | None = TODAY) -> DataFrame:
    """Listing rows no claim of any status refers to, expired strictly before ``as_of``.

    ``as_of=None`` keeps every unclaimed row, readable expiry or not. The anti join probes a
    distinct set of claimed food_ids, so repeated claims never cross the shuffle twice.
    """
    rows = unclaimed_rows(t)
    if as_of is not None:
        rows = rows.where(F.col("expiry_date") < as_date(as_of))
    return rows.select("food_id", "food_name", "expiry_date", "quantity")


def unclaimed_listings(t: Tables) -> DataFrame:
    return expired_unclaimed(t, None)


# ---------------------------------------------------------------------------------------------
# Chart data


def top_ten(df: DataFrame, measure: str, *keys: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a ranking, as a chart shows them."""
    return ranked(df, measure, *keys, limit=n)


def top_ten_claimed_items(t: Tables) -> DataFrame:
    return claims_per_food_item(t, limit=10)


def top_ten_providers(t: Tables) -> DataFrame:
    return quantity_by_provider(t, limit=10)


def top_ten_unclaimed(t: Tables) -> DataFrame:
    """The ten largest unclaimed lots by quantity, ties to the smaller food_id."""
    return (
        unclaimed_listings(t)
        .orderBy(
            F.desc_nulls_last("quantity"),
            F.asc_nulls_last("food_id"),
            F.asc_nulls_last("food_name"),
            F.asc_nulls_last("expiry_date"),
        )
        .limit(10)
    )


def provider_type_share(t: Tables) -> DataFrame:
    """Each listing provider type's quantity and its share of all listed quantity, as the
    pie chart shows it. Null when the group or the whole has no quantity or the whole is 0."""
    per_type = t.food_listings.groupBy("provider_type").agg(F.sum("quantity").alias("total_quantity"))
    whole = t.food_listings.agg(F.sum("quantity")).scalar()
    return per_type.select(
        "provider_type",
        "total_quantity",
        round_percentage("total_quantity", whole).alias("percentage"),
    )
