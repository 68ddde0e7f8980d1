"""Table layouts, keys, references and the value lists the entry forms allow.

Every module that validates, cascades or reads tables takes its facts from here,
so the data model is stated once.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROVIDERS = "providers"
RECEIVERS = "receivers"
FOOD_LISTINGS = "food_listings"
CLAIMS = "claims"

# The four working tables, parents before children (the load order).
CORE_TABLES = (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS)

PROVIDER_CHANGES = "provider_changes"
LISTING_CHANGES = "listing_changes"
CLAIM_CHANGES = "claim_changes"
RECEIVER_DELETIONS = "receiver_deletions"
ALLOWED_VALUES = "allowed_values"

CHANGE_TABLES = (PROVIDER_CHANGES, LISTING_CHANGES, CLAIM_CHANGES, RECEIVER_DELETIONS)


_TYPES = {
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """A flat schema from "name TYPE, ..." text; built without a running session."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw tables as the cleaning and load jobs receive them: dates and times are text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    PROVIDERS: _struct(
        "provider_id BIGINT, name STRING, type STRING, address STRING, city STRING, contact STRING"
    ),
    RECEIVERS: _struct("receiver_id BIGINT, name STRING, type STRING, city STRING, contact STRING"),
    FOOD_LISTINGS: _struct(
        "food_id BIGINT, food_name STRING, quantity BIGINT, expiry_date STRING, provider_id BIGINT, "
        "provider_type STRING, location STRING, food_type STRING, meal_type STRING"
    ),
    CLAIMS: _struct(
        "claim_id BIGINT, food_id BIGINT, receiver_id BIGINT, status STRING, timestamp STRING"
    ),
    PROVIDER_CHANGES: _struct(
        "seq BIGINT, op STRING, provider_id BIGINT, name STRING, type STRING, address STRING, "
        "contact STRING, city STRING"
    ),
    LISTING_CHANGES: _struct(
        "seq BIGINT, op STRING, food_id BIGINT, food_name STRING, quantity BIGINT, "
        "expiry_date STRING, provider_id BIGINT, provider_type STRING, location STRING, "
        "food_type STRING, meal_type STRING"
    ),
    CLAIM_CHANGES: _struct(
        "seq BIGINT, op STRING, claim_id BIGINT, food_id BIGINT, receiver_id BIGINT, "
        "status STRING, timestamp STRING"
    ),
    RECEIVER_DELETIONS: _struct("seq BIGINT, receiver_id BIGINT"),
    ALLOWED_VALUES: _struct("rule_id BIGINT, column_name STRING, value STRING"),
}

# Typed tables after cleaning: expiry is a DATE and claim time a zone-less timestamp.
TYPED_SCHEMAS: dict[str, T.StructType] = {
    PROVIDERS: RAW_SCHEMAS[PROVIDERS],
    RECEIVERS: RAW_SCHEMAS[RECEIVERS],
    FOOD_LISTINGS: _struct(
        "food_id BIGINT, food_name STRING, quantity BIGINT, expiry_date DATE, provider_id BIGINT, "
        "provider_type STRING, location STRING, food_type STRING, meal_type STRING"
    ),
    CLAIMS: _struct(
        "claim_id BIGINT, food_id BIGINT, receiver_id BIGINT, status STRING, "
        "timestamp TIMESTAMP_NTZ"
    ),
}

PRIMARY_KEYS: dict[str, str] = {
    PROVIDERS: "provider_id",
    RECEIVERS: "receiver_id",
    FOOD_LISTINGS: "food_id",
    CLAIMS: "claim_id",
}

# (child table, referring column, parent table); the parent column is the parent's key.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    (FOOD_LISTINGS, "provider_id", PROVIDERS),
    (CLAIMS, "food_id", FOOD_LISTINGS),
    (CLAIMS, "receiver_id", RECEIVERS),
)

# Columns holding ids, per table: keys and references. An id below 1 is invalid.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    PROVIDERS: ("provider_id",),
    RECEIVERS: ("receiver_id",),
    FOOD_LISTINGS: ("food_id", "provider_id"),
    CLAIMS: ("claim_id", "food_id", "receiver_id"),
}

# Categorical columns checked against allowed_values: (table, column, list name).
DOMAIN_COLUMNS: tuple[tuple[str, str, str], ...] = (
    (PROVIDERS, "type", "provider_type"),
    (FOOD_LISTINGS, "provider_type", "provider_type"),
    (FOOD_LISTINGS, "food_type", "food_type"),
    (FOOD_LISTINGS, "meal_type", "meal_type"),
    (CLAIMS, "status", "status"),
)

# The value lists of the entry forms, exact case. The allowed_values table carries the same
# lists; these are the defaults when no such table is given.
DEFAULT_ALLOWED_VALUES: dict[str, tuple[str, ...]] = {
    "provider_type": ("Restaurant", "Grocery Store", "Supermarket", "Bakery", "Caterer", "Other"),
    "food_type": ("Vegetarian", "Non-Vegetarian", "Vegan", "Other"),
    "meal_type": ("Breakfast", "Lunch", "Dinner", "Snacks", "Other"),
    "status": ("Pending", "Completed", "Cancelled"),
}

COMPLETED = "Completed"
PENDING = "Pending"
CANCELLED = "Cancelled"

# File names of the CSV exports, per table (raw and cleaned).
RAW_CSV_NAMES: dict[str, str] = {t: f"{t}_data.csv" for t in CORE_TABLES}
CLEAN_CSV_NAMES: dict[str, str] = {
    PROVIDERS: "providers_clean_dataset.csv",
    RECEIVERS: "receivers_clean_dataset.csv",
    FOOD_LISTINGS: "food_listing_clean_dataset.csv",
    CLAIMS: "claims_clean_dataset.csv",
}


def columns_of(table: str) -> list[str]:
    return RAW_SCHEMAS[table].fieldNames()
