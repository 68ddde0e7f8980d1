"""Listing search and the filter lists that feed it.

Filters are plain equalities on stored text, so Catalyst pushes them into the Parquet scans.
An absent filter is simply not applied (no ``1=1`` placeholder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_expiry
from ..sources.tables import Tables
from .analyses import DateLike, as_date


def _options(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    c = F.col(column).alias(alias or column)
    return df.select(c).where(F.col(alias or column).isNotNull()).distinct().orderBy(alias or column)


def city_options(t: Tables) -> DataFrame:
    """Provider cities and listing locations together, distinct, non-null, sorted by code
    point. One distinct over the union (not one per side) means one shuffle."""
    both = t.providers.select("city").unionByName(t.food_listings.select(F.col("location").alias("city")))
    return _options(both, "city")


def provider_options(t: Tables) -> DataFrame:
    return _options(t.providers, "name")


def food_type_options(t: Tables) -> DataFrame:
    return _options(t.food_listings, "food_type")


def meal_type_options(t: Tables) -> DataFrame:
    return _options(t.food_listings, "meal_type")


def _matching_listings(
    t: Tables,
    city: str | None,
    food_type: str | None,
    meal_type: str | None,
    as_of: DateLike | None,
) -> DataFrame:
    listings = t.food_listings.withColumn("expiry_date", parse_expiry("expiry_date"))
    if city is not None:
        listings = listings.where(F.col("location") == city)
    if food_type is not None:
        listings = listings.where(F.col("food_type") == food_type)
    if meal_type is not None:
        listings = listings.where(F.col("meal_type") == meal_type)
    if as_of is not None:
        listings = listings.where(F.col("expiry_date") >= as_date(as_of))
    return listings


def _matching_providers(t: Tables, provider: str | None) -> DataFrame:
    providers = t.providers.select(
        "provider_id", F.col("name").alias("provider_name"), F.col("contact").alias("provider_contact")
    )
    if provider is not None:
        providers = providers.where(F.col("provider_name") == provider)
    return providers


def filtered_listings(
    t: Tables,
    city: str | None = None,
    provider: str | None = None,
    food_type: str | None = None,
    meal_type: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Listings with their provider under up to four exact filters, earliest expiry first,
    then largest quantity, then food_id. ``None`` means "(All)". Claimed lots stay in.

    ``as_of`` additionally keeps only lots whose expiry is on or after that date.
    """
    pairs = _matching_listings(t, city, food_type, meal_type, as_of).join(
        _matching_providers(t, provider), "provider_id"
    )
    return pairs.select(
        "food_id",
        "food_name",
        "quantity",
        "expiry_date",
        F.col("location").alias("city"),
        "food_type",
        "meal_type",
        "provider_id",
        "provider_name",
        "provider_contact",
    ).orderBy(F.asc_nulls_first("expiry_date"), F.desc_nulls_last("quantity"), F.asc_nulls_last("food_id"))


def contacts_in_view(
    t: Tables,
    city: str | None = None,
    provider: str | None = None,
    food_type: str | None = None,
    meal_type: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Distinct (provider_name, provider_contact) pairs behind a listing search.

    Providers are semi-joined to the matching listings, so the result never materialises one
    row per listing before the distinct.
    """
    listings = _matching_listings(t, city, food_type, meal_type, as_of).select("provider_id")
    providers = _matching_providers(t, provider)
    return providers.join(listings, "provider_id", "left_semi").select(
        "provider_name", "provider_contact"
    ).distinct()


def provider_contacts_in_city(t: Tables, city: str | DataFrame) -> DataFrame:
    """Name and contact of every provider whose own city equals ``city`` exactly; rows repeat
    when providers share both. ``city`` may also be a one-column DataFrame of cities."""
    if isinstance(city, DataFrame):
        wanted = city.select(F.col(city.columns[0]).alias("city")).distinct()
        return t.providers.join(wanted, "city", "left_semi").select("name", "contact")
    return t.providers.where(F.col("city") == city).select("name", "contact")
