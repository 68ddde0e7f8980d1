"""End-to-end workflows: the analyst script, the dashboard refresh and ad-hoc queries.

Each step's result is written under a fresh run folder, so a dashboard or a reader of the
script's results serves files instead of recomputing plans, and the workflow returns a
summary of what each step produced (rows per result), computed from the written files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import analyses as A
from ..operators import changes as M
from ..operators import profiling as P
from ..operators import search as L
from ..operators.adhoc import run_query
from ..operators.cleaning import clean_table
from ..session import new_run_folder
from ..sources.snapshots import SnapshotStore
from ..sources.tables import Tables, read_allowed_values, read_table, read_tables
from .loading import load_cleaned
from .reporting import REPORT_DATE, busiest_provider_city

# The provider that the sample edits insert, move to another city and delete again.
SAMPLE_PROVIDER = {
    "name": "Sample Deli",
    "type": "Supermarket",
    "address": "7 Harbour Row",
    "city": "Sampleton",
    "contact": "+12025550199",
}
SAMPLE_CITY_UPDATE = "Newsample"

# Result writes submitted at the same time.
WRITERS = 4


def _write_all(spark: SparkSession, folder: str, step: str, results: dict[str, DataFrame]) -> DataFrame:
    """Write every result to ``folder/<name>`` and summarise rows per result.

    The results are independent, so their write jobs are submitted a few at a time; Spark
    schedules their tasks side by side.
    """

    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        df.write.parquet(f"{folder}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        written = list(pool.map(write, results.items()))
    summaries = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(name).alias("name"), "rows"
        )
        for name in written
    ]
    return reduce(DataFrame.unionByName, summaries)


def sample_edits(t: Tables) -> DataFrame:
    """The script's sample edits as a provider change batch: insert a test provider under the
    next free id, change its city, delete it. The id comes from the table, in the plan."""
    next_id = t.providers.agg((F.coalesce(F.max("provider_id"), F.lit(0)) + 1).alias("provider_id"))
    steps = [
        (1, "insert", SAMPLE_PROVIDER["city"]),
        (2, "set_city", SAMPLE_CITY_UPDATE),
        (3, "delete", None),
    ]
    rows = []
    for seq, op, city in steps:
        full = op == "insert"
        rows.append(
            next_id.select(
                F.lit(seq).cast("long").alias("seq"),
                F.lit(op).alias("op"),
                "provider_id",
                *[F.lit(SAMPLE_PROVIDER[c] if full else None).cast("string").alias(c) for c in ("name", "type", "address", "contact")],
                F.lit(city).cast("string").alias("city"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def script_queries(t: Tables) -> dict[str, DataFrame]:
    """The script's fifteen fixed questions, dated ones on ``REPORT_DATE``."""
    return {
        "providers_per_city": A.providers_per_city(t),
        "receivers_per_city": A.receivers_per_city(t),
        "top_provider_type": A.quantity_by_provider_type(t, limit=1),
        "provider_contacts_in_city": L.provider_contacts_in_city(t, busiest_provider_city(t)),
        "top_receiver_by_claims": A.top_receiver_by_claims(t, limit=1),
        "total_available": A.total_available(t, REPORT_DATE),
        "top_city_by_listings": A.listings_per_city(t, limit=1),
        "food_type_counts": A.food_type_counts(t),
        "claims_per_food_item": A.claims_per_food_item(t),
        "top_provider_by_successful_claims": A.successful_claims_by_provider(t, limit=1),
        "claim_status_percentages": A.claim_status_percentages(t),
        "avg_quantity_per_receiver": A.avg_quantity_per_receiver(t),
        "top_meal_type": A.claims_by_meal_type(t, limit=1),
        "quantity_by_provider": A.quantity_by_provider(t),
        "expired_unclaimed": A.expired_unclaimed(t, REPORT_DATE),
    }


def run_script_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed tables, apply the sample edits (which leave providers as loaded), count
    rows and answer the fifteen questions; returns rows per step result."""
    folder = new_run_folder(spark, "script")
    cleaned = {t: clean_table(t, read_table(spark, data_dir, t)) for t in S.CORE_TABLES}
    store = SnapshotStore(spark, f"{folder}/tables")
    load = load_cleaned(spark, cleaned, store)
    typed = Tables(*(store.read(t) for t in S.CORE_TABLES))

    edits = sample_edits(typed)
    inserted = M.insert_providers(typed, edits, read_allowed_values(spark, data_dir)).tables[S.PROVIDERS]
    read_back = inserted.join(edits.where(F.col("op") == "insert").select("provider_id"), "provider_id", "left_semi")
    edited = M.apply_provider_changes(typed, edits, read_allowed_values(spark, data_dir)).tables[S.PROVIDERS]
    store.commit({S.PROVIDERS: edited})
    after = typed.replace(providers=store.read(S.PROVIDERS))

    summary = [
        load.select(F.lit("load").alias("step"), F.col("table_name").alias("name"), F.col("rows_loaded").alias("rows")),
        _write_all(spark, f"{folder}/edits", "sample_edits", {"inserted_provider": read_back}),
        P.table_shapes(dict(after.items())).select(
            F.lit("row_counts").alias("step"), F.col("table_name").alias("name"), F.col("row_count").alias("rows")
        ),
        _write_all(spark, f"{folder}/queries", "query", script_queries(after)),
    ]
    return reduce(DataFrame.unionByName, summary)


def dashboard_views(t: Tables) -> dict[str, DataFrame]:
    """Everything the dashboard shows with its filters at "(All)": the filter lists, the
    listing search and its contacts, the fourteen analyses (undated, as the dashboard shows
    them) and the chart data."""
    return {
        "city_options": L.city_options(t),
        "provider_options": L.provider_options(t),
        "food_type_options": L.food_type_options(t),
        "meal_type_options": L.meal_type_options(t),
        "filtered_listings": L.filtered_listings(t),
        "contacts_in_view": L.contacts_in_view(t),
        "providers_per_city": A.providers_per_city(t),
        "receivers_per_city": A.receivers_per_city(t),
        "quantity_by_provider_type": A.quantity_by_provider_type(t),
        "top_receiver_by_claims": A.top_receiver_by_claims(t, limit=1),
        "total_listed": A.total_available(t, None),
        "listings_per_city": A.listings_per_city(t),
        "food_type_counts": A.food_type_counts(t),
        "claims_per_food_item": A.claims_per_food_item(t),
        "successful_claims_by_provider": A.successful_claims_by_provider(t),
        "claim_status_percentages": A.claim_status_percentages(t),
        "avg_quantity_per_receiver": A.avg_quantity_per_receiver(t),
        "claims_by_meal_type": A.claims_by_meal_type(t),
        "quantity_by_provider": A.quantity_by_provider(t),
        "unclaimed_listings": A.unclaimed_listings(t),
        "top_ten_claimed_items": A.top_ten_claimed_items(t),
        "top_ten_providers": A.top_ten_providers(t),
        "top_ten_unclaimed": A.top_ten_unclaimed(t),
        "provider_type_share": A.provider_type_share(t),
    }


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and write every dashboard view; returns rows per view.

    The claims are counted per lot once and written first; the views that need claim counts
    read those files instead of scanning and aggregating the claims again.
    """
    folder = new_run_folder(spark, "dashboard")
    t = read_tables(spark, data_dir)
    A.claim_counts_by_food(t).write.parquet(f"{folder}/_claims_by_food")
    t = t.with_claims_by_food(spark.read.parquet(f"{folder}/_claims_by_food"))
    return _write_all(spark, folder, "dashboard", dashboard_views(t))


# An example of a parameterised question: listings and quantity per location for one food
# type and meal type.
LISTINGS_BY_LOCATION_SQL = """
SELECT location AS city, count(*) AS listings, sum(quantity) AS total_quantity
FROM food_listings
WHERE food_type = :food_type AND meal_type = :meal_type
GROUP BY location
"""
LISTINGS_BY_LOCATION_PARAMS = {"food_type": "Vegetarian", "meal_type": "Dinner"}


def run_parameterized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_query(spark, read_tables(spark, data_dir), LISTINGS_BY_LOCATION_SQL, LISTINGS_BY_LOCATION_PARAMS)
