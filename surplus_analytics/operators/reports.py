"""Reports that follow from the same data model: supply against demand per city, provider
and receiver scorecards, waste, fulfilment and time series.

Like the analyses, each one reduces claims to per-food_id (or per-receiver) aggregates before
any join, so the largest table is shuffled once, after a map-side combine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_claim_time, parse_expiry, ranked, round_percentage, round_ratio
from ..schema import CANCELLED, COMPLETED, PENDING
from ..sources.tables import Tables
from .analyses import TODAY, DateLike, as_date, claim_counts_by_food, unclaimed_rows


def city_supply_demand(t: Tables) -> DataFrame:
    """Per city (provider cities, receiver cities and listing locations, exact text): providers,
    receivers, listings, listed quantity and claims (all and completed) on listings there.

    Each side is aggregated per city on its own and the small per-city results are stacked
    and merged in one aggregation, instead of chaining full outer joins.
    """
    zero = F.lit(0).cast("long")
    null_long = F.lit(None).cast("long")

    def side(df: DataFrame, city_col: str, **measures) -> DataFrame:
        cols = {
            "providers": zero,
            "receivers": zero,
            "listings": zero,
            "listed_quantity": null_long,
            "claims": zero,
            "completed_claims": zero,
        }
        cols.update(measures)
        return df.where(F.col(city_col).isNotNull()).groupBy(F.col(city_col).alias("city")).agg(
            *[expr.alias(name) for name, expr in cols.items()]
        )

    providers = side(t.providers, "city", providers=F.count(F.lit(1)))
    receivers = side(t.receivers, "city", receivers=F.count(F.lit(1)))
    listings = side(
        t.food_listings, "location", listings=F.count(F.lit(1)), listed_quantity=F.sum("quantity")
    )
    claims = side(
        t.food_listings.select("food_id", "location").join(claim_counts_by_food(t), "food_id"),
        "location",
        claims=F.sum("n_claims").cast("long"),
        completed_claims=F.sum("n_completed").cast("long"),
    )
    stacked = reduce(DataFrame.unionByName, [providers, receivers, listings, claims])
    return stacked.groupBy("city").agg(
        F.sum("providers").alias("providers"),
        F.sum("receivers").alias("receivers"),
        F.sum("listings").alias("listings"),
        F.sum("listed_quantity").alias("listed_quantity"),
        F.sum("claims").alias("claims"),
        F.sum("completed_claims").alias("completed_claims"),
    )


def provider_scorecard(t: Tables, as_of: DateLike = TODAY) -> DataFrame:
    """One row per provider row: listings, listed quantity, claims on them (all and completed)
    and the quantity that expired before ``as_of`` without any claim."""
    per_listing = (
        t.food_listings.where(F.col("provider_id").isNotNull())
        .select("food_id", "provider_id", "quantity", parse_expiry("expiry_date").alias("expiry"))
        .join(claim_counts_by_food(t), "food_id", "left")
    )
    wasted = F.col("n_claims").isNull() & (F.col("expiry") < as_date(as_of))
    per_provider = per_listing.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("quantity").alias("total_quantity"),
        F.coalesce(F.sum("n_claims"), F.lit(0)).cast("long").alias("claims"),
        F.coalesce(F.sum("n_completed"), F.lit(0)).cast("long").alias("completed_claims"),
        F.sum(F.when(wasted, F.col("quantity"))).alias("wasted_quantity"),
    )
    return t.providers.select("provider_id", "name").join(per_provider, "provider_id", "left").select(
        "provider_id",
        "name",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        "total_quantity",
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.coalesce("completed_claims", F.lit(0)).cast("long").alias("completed_claims"),
        "wasted_quantity",
    )


def receiver_claim_summary(t: Tables) -> DataFrame:
    """One row per receiver row: claims by status and the first and last readable claim time."""
    status = F.col("status")
    per_receiver = (
        t.claims.where(F.col("receiver_id").isNotNull())
        .withColumn("claim_time", parse_claim_time("timestamp"))
        .groupBy("receiver_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(status == PENDING).alias("pending"),
            F.count_if(status == COMPLETED).alias("completed"),
            F.count_if(status == CANCELLED).alias("cancelled"),
            F.min("claim_time").alias("first_claim_at"),
            F.max("claim_time").alias("last_claim_at"),
        )
    )
    counts = ["claims", "pending", "completed", "cancelled"]
    out = t.receivers.select("receiver_id", "name").join(per_receiver, "receiver_id", "left")
    return out.select(
        "receiver_id",
        "name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        (F.coalesce("claims", F.lit(0)) - F.coalesce("pending", F.lit(0))
         - F.coalesce("completed", F.lit(0)) - F.coalesce("cancelled", F.lit(0))).cast("long").alias("other_status"),
        "first_claim_at",
        "last_claim_at",
    )


def waste_by_location(t: Tables, as_of: DateLike = TODAY) -> DataFrame:
    """Per listing location, unclaimed lots that expired before ``as_of`` and their quantity."""
    out = (
        unclaimed_rows(t)
        .where(F.col("expiry_date") < as_date(as_of))
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("wasted_lots"), F.sum("quantity").alias("wasted_quantity"))
    )
    return ranked(out, "wasted_quantity", "location")


def fulfilment_rate_by_provider_type(t: Tables) -> DataFrame:
    """Per listing provider type: (claim, listing) pairs, completed pairs and their share."""
    return (
        t.food_listings.select("food_id", "provider_type")
        .join(claim_counts_by_food(t), "food_id")
        .groupBy("provider_type")
        .agg(
            F.sum("n_claims").cast("long").alias("claims"),
            F.sum("n_completed").cast("long").alias("completed"),
        )
        .withColumn("completed_pct", round_percentage("completed", "claims"))
    )


def daily_claims_by_status(t: Tables) -> DataFrame:
    """Claim rows per calendar day of readable claim time and stored status."""
    return (
        t.claims.select(F.to_date(parse_claim_time("timestamp")).alias("claim_date"), "status")
        .where(F.col("claim_date").isNotNull())
        .groupBy("claim_date", "status")
        .agg(F.count(F.lit(1)).alias("claims"))
    )


def expiring_soon_unclaimed(t: Tables, as_of: DateLike = TODAY, days: int = 3) -> DataFrame:
    """Unclaimed lots expiring between ``as_of`` and ``as_of + days`` (both included), with the
    provider's contact, soonest first, for urgent redistribution."""
    start = as_date(as_of)
    rows = unclaimed_rows(t).where(
        (F.col("expiry_date") >= start) & (F.col("expiry_date") <= F.date_add(start, days))
    )
    contacts = t.providers.select("provider_id", F.col("contact").alias("provider_contact"))
    return (
        rows.join(contacts, "provider_id", "left")
        .select(
            "food_id", "food_name", "quantity", "expiry_date", "location", "provider_id", "provider_contact"
        )
        .orderBy(F.asc_nulls_last("expiry_date"), F.desc_nulls_last("quantity"), F.asc_nulls_last("food_id"))
    )


def over_claimed_listings(t: Tables) -> DataFrame:
    """Lots with two or more distinct completed claims; completing a claim never reduces a
    lot's quantity, so these may have been promised twice."""
    out = (
        t.claims.where((F.col("status") == COMPLETED) & F.col("food_id").isNotNull())
        .select("food_id", "claim_id")
        .distinct()
        .groupBy("food_id")
        .agg(F.count("claim_id").alias("completed_claims"))
        .where(F.col("completed_claims") >= 2)
    )
    return ranked(out, "completed_claims", "food_id")


def monthly_supply_by_food_type(t: Tables) -> DataFrame:
    """Lots and quantity per month of readable expiry and stored food type."""
    return (
        t.food_listings.select(
            F.trunc(parse_expiry("expiry_date"), "month").alias("expiry_month"), "food_type", "quantity"
        )
        .where(F.col("expiry_month").isNotNull())
        .groupBy("expiry_month", "food_type")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("quantity").alias("total_quantity"))
    )


def receiver_type_demand(t: Tables) -> DataFrame:
    """Per receiver type as stored (null a group): receivers, their claim rows, completed
    claim rows and the completed share, to see which kinds of receivers the food reaches."""
    per_receiver = (
        t.claims.where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.count_if(F.col("status") == COMPLETED).alias("n_completed"),
        )
    )
    return (
        t.receivers.select("receiver_id", "type")
        .join(per_receiver, "receiver_id", "left")
        .groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("receivers"),
            F.coalesce(F.sum("n_claims"), F.lit(0)).cast("long").alias("claims"),
            F.coalesce(F.sum("n_completed"), F.lit(0)).cast("long").alias("completed"),
        )
        .withColumn("completed_pct", round_percentage("completed", "claims"))
        .orderBy(F.desc("claims"), F.asc_nulls_last("type"))
    )


def claim_timing_by_food_type(t: Tables) -> DataFrame:
    """How close to expiry food is rescued, per listing food type (null a group).

    Over (completed claim, listing) pairs of equal food_id where both the claim time and the
    expiry are readable: completed_claims = pairs, avg_days_to_expiry = mean of expiry date
    minus claim date in days (rounded from the exact fraction), after_expiry = pairs claimed
    after the lot's expiry date. Claims are first counted per (food_id, claim date), so the
    join carries one row per lot and day instead of one per claim.
    """
    per_day = (
        t.claims.where((F.col("status") == COMPLETED) & F.col("food_id").isNotNull())
        .select("food_id", F.to_date(parse_claim_time("timestamp")).alias("claim_date"))
        .where(F.col("claim_date").isNotNull())
        .groupBy("food_id", "claim_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lots = t.food_listings.select("food_id", "food_type", parse_expiry("expiry_date").alias("expiry")).where(
        F.col("expiry").isNotNull()
    )
    days = F.datediff("expiry", "claim_date")
    return (
        per_day.join(lots, "food_id")
        .groupBy("food_type")
        .agg(
            F.sum("n").cast("long").alias("completed_claims"),
            F.sum(F.col("n") * days).alias("_day_sum"),
            F.sum(F.when(days < 0, F.col("n")).otherwise(0)).cast("long").alias("after_expiry"),
        )
        .select(
            "food_type",
            "completed_claims",
            round_ratio("_day_sum", "completed_claims").alias("avg_days_to_expiry"),
            "after_expiry",
        )
    )


def provider_retention(t: Tables) -> DataFrame:
    """Per month of readable expiry, the known providers with a lot in it and how many of them had
    one the month before; retention_pct is their share of the providers active then."""
    month = F.trunc(parse_expiry("expiry_date"), "month").alias("listing_month")
    active = (
        t.food_listings.select("provider_id", month)
        .where(F.col("listing_month").isNotNull())
        .distinct()
        .join(t.providers.select("provider_id"), "provider_id", "left_semi")
    )
    following = active.select("provider_id", F.add_months("listing_month", 1).alias("listing_month"), F.lit(1).alias("before"))
    months = active.join(following, ["provider_id", "listing_month"], "left").groupBy("listing_month").agg(
        F.count(F.lit(1)).alias("active_providers"), F.count("before").alias("retained_providers"))
    earlier = months.select(F.add_months("listing_month", 1).alias("listing_month"), F.col("active_providers").alias("earlier"))
    return months.join(earlier, "listing_month", "left").select(
        "listing_month", "active_providers", "retained_providers",
        round_percentage("retained_providers", "earlier").alias("retention_pct"))


def rescued_quantity_by_month(t: Tables) -> DataFrame:
    """Per month of expiry (null if unreadable), the listed quantity, the part on lots with a
    completed claim, and the part on lots without any claim."""
    lots = t.food_listings.select(
        "food_id", "quantity", F.trunc(parse_expiry("expiry_date"), "month").alias("expiry_month"))
    part = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("quantity"))), F.lit(0)).cast("long")
    months = lots.join(claim_counts_by_food(t), "food_id", "left").groupBy("expiry_month").agg(
        part(F.lit(True)).alias("listed_quantity"),
        part(F.col("n_completed") > 0).alias("rescued_quantity"),
        part(F.col("n_claims").isNull()).alias("unclaimed_quantity"))
    return months.select("*", round_percentage("rescued_quantity", "listed_quantity").alias("rescued_pct"))


def receiver_reach(t: Tables) -> DataFrame:
    """Per receiver and month of claim, the lots it received, how many known providers they came
    from, and the most lots from any one of them. Lots without a known provider are left out."""
    received = (
        t.claims.where(F.col("status") == COMPLETED)
        .select("receiver_id", "food_id", F.trunc(parse_claim_time("timestamp"), "month").alias("month"))
        .dropna()
        .distinct()
        .join(t.receivers.select("receiver_id"), "receiver_id", "left_semi")
    )
    # A lot listed more than once may name several providers; the first of them counts the lot.
    sources = t.food_listings.select("food_id", "provider_id").join(
        t.providers.select("provider_id"), "provider_id", "left_semi").groupBy("food_id").agg(
        F.collect_set("provider_id").alias("providers"))
    from_each = received.join(sources, "food_id").select(
        "receiver_id", "month", F.posexplode("providers").alias("place", "provider_id")).groupBy(
        "receiver_id", "month", "provider_id").agg(
        F.count(F.lit(1)).alias("from_one"), F.count_if(F.col("place") == 0).alias("counted"))
    return from_each.groupBy("receiver_id", "month").agg(
        F.sum("counted").alias("lots"), F.count(F.lit(1)).alias("providers"), F.max("from_one").alias("main_provider_lots"))


def implausible_quantities(t: Tables, spread: float = 3.0) -> DataFrame:
    """Listings whose quantity lies more than ``spread`` times the distance between the quartiles
    outside of them, among the listings of the same food name."""
    # Equal quantities are counted first, so a common food has no more rows than different quantities.
    counts = t.food_listings.where(F.col("quantity").isNotNull()).groupBy("food_name", "quantity").agg(
        F.count(F.lit(1)).alias("rows"))
    quartiles = counts.groupBy("food_name").agg(F.percentile("quantity", [0.25, 0.75], F.col("rows")).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    usual = quartiles.select(
        F.col("food_name").alias("food"), (low - spread * (high - low)).alias("usual_min"), (high + spread * (high - low)).alias("usual_max"))
    return t.food_listings.join(usual, F.col("food_name").eqNullSafe(F.col("food"))).where(
        (F.col("quantity") < F.col("usual_min")) | (F.col("quantity") > F.col("usual_max"))
    ).select("food_id", "food_name", "provider_id", "quantity", "usual_min", "usual_max")
