"""Scheduled report jobs: each reads the stored tables from a folder and returns one report.

These are the entry points a scheduler calls with ``(spark, data_dir)``. Dated reports use
``REPORT_DATE`` unless ``as_of`` says otherwise ("today" for the current date), so that a rerun
over the same data returns the same rows. Searches take their filters as further parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analyses as A
from ..operators import names as N
from ..operators import redistribution as D
from ..operators import reports as R
from ..operators import search as L
from ..operators.analyses import DateLike
from ..sources.tables import read_tables

# The date the dated reports are computed for: expired before it, available on or after it.
REPORT_DATE = dt.date(2024, 7, 1)

# Days ahead that count as "expiring soon".
EXPIRING_SOON_DAYS = 3


def providers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.providers_per_city(read_tables(spark, data_dir))


def receivers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.receivers_per_city(read_tables(spark, data_dir))


def listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.listings_per_city(read_tables(spark, data_dir))


def top_city_by_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.listings_per_city(read_tables(spark, data_dir), limit=1)


def food_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.food_type_counts(read_tables(spark, data_dir))


def quantity_by_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.quantity_by_provider_type(read_tables(spark, data_dir))


def top_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.quantity_by_provider_type(read_tables(spark, data_dir), limit=1)


def top_receiver_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_receiver_by_claims(read_tables(spark, data_dir), limit=1)


def total_available(spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    return A.total_available(read_tables(spark, data_dir), as_of)


def total_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.total_listed(read_tables(spark, data_dir))


def claims_per_food_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.claims_per_food_item(read_tables(spark, data_dir))


def successful_claims_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.successful_claims_by_provider(read_tables(spark, data_dir))


def top_provider_by_successful_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.successful_claims_by_provider(read_tables(spark, data_dir), limit=1)


def claim_status_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.claim_status_percentages(read_tables(spark, data_dir))


def avg_quantity_per_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_quantity_per_receiver(read_tables(spark, data_dir))


def claims_by_meal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.claims_by_meal_type(read_tables(spark, data_dir))


def top_meal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.claims_by_meal_type(read_tables(spark, data_dir), limit=1)


def quantity_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.quantity_by_provider(read_tables(spark, data_dir))


def top_ten_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_ten_providers(read_tables(spark, data_dir))


def expired_unclaimed(spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    return A.expired_unclaimed(read_tables(spark, data_dir), as_of)


def unclaimed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unclaimed_listings(read_tables(spark, data_dir))


def top_ten_unclaimed(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_ten_unclaimed(read_tables(spark, data_dir))


def top_ten_claimed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_ten_claimed_items(read_tables(spark, data_dir))


def provider_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.provider_type_share(read_tables(spark, data_dir))


def city_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_supply_demand(read_tables(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    return R.provider_scorecard(read_tables(spark, data_dir), as_of)


def receiver_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.receiver_claim_summary(read_tables(spark, data_dir))


def waste_by_location(spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    return R.waste_by_location(read_tables(spark, data_dir), as_of)


def fulfilment_rate_by_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fulfilment_rate_by_provider_type(read_tables(spark, data_dir))


def daily_claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_claims_by_status(read_tables(spark, data_dir))


def expiring_soon_unclaimed(
    spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE, days: int = EXPIRING_SOON_DAYS
) -> DataFrame:
    return R.expiring_soon_unclaimed(read_tables(spark, data_dir), as_of, int(days))


def over_claimed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.over_claimed_listings(read_tables(spark, data_dir))


def receiver_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.receiver_type_demand(read_tables(spark, data_dir))


def claim_timing_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.claim_timing_by_food_type(read_tables(spark, data_dir))


def monthly_supply_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_supply_by_food_type(read_tables(spark, data_dir))


def provider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.provider_retention(read_tables(spark, data_dir))


def rescued_quantity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rescued_quantity_by_month(read_tables(spark, data_dir))


def receiver_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.receiver_reach(read_tables(spark, data_dir))


def implausible_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.implausible_quantities(read_tables(spark, data_dir))


def redistribution_plan(spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    return D.redistribution_plan(read_tables(spark, data_dir), as_of)


def waste_risk(spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    return D.waste_risk(read_tables(spark, data_dir), as_of)


# ---------------------------------------------------------------------------------------------
# Search and filter lists


def city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.city_options(read_tables(spark, data_dir))


def provider_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.provider_options(read_tables(spark, data_dir))


def unify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.unify_names(read_tables(spark, data_dir))


def food_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.food_type_options(read_tables(spark, data_dir))


def meal_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.meal_type_options(read_tables(spark, data_dir))


def filtered_listings(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    provider: str | None = None,
    food_type: str | None = None,
    meal_type: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """The listing search; without parameters as first opened, with every filter at "(All)"."""
    return L.filtered_listings(
        read_tables(spark, data_dir), city=city, provider=provider, food_type=food_type, meal_type=meal_type, as_of=as_of)


def filtered_listings_unexpired(spark: SparkSession, data_dir: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    """The search with every filter at "(All)", hiding lots expired before ``as_of``."""
    return L.filtered_listings(read_tables(spark, data_dir), as_of=as_of)


def contacts_in_view(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    provider: str | None = None,
    food_type: str | None = None,
    meal_type: str | None = None,
) -> DataFrame:
    """Contacts of the providers behind a listing search."""
    return L.contacts_in_view(
        read_tables(spark, data_dir), city=city, provider=provider, food_type=food_type, meal_type=meal_type)


def busiest_provider_city(t) -> DataFrame:
    """The non-null provider city with the most providers (ties: smallest), as a one-row
    DataFrame; it parameterises the city contact list without a round trip to the driver."""
    counts = t.providers.where(F.col("city").isNotNull()).groupBy("city").count()
    return counts.orderBy(F.desc("count"), F.asc("city")).limit(1).select("city")


def provider_contacts_in_city(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Contacts of the providers in ``city``, by default the one with the most providers."""
    t = read_tables(spark, data_dir)
    return L.provider_contacts_in_city(t, city or busiest_provider_city(t))
