"""Cleaning, loading and seeding jobs.

The cleaning jobs read a raw table by its declared schema, clean it in one projection and
publish the clean copy as the newest version of the ``clean`` store; a rerun publishes a new
version, which replaces the earlier output for every reader. The load job turns the four
cleaned tables into typed, keyed tables, quarantining rejected rows with the broken rule, and
publishes the four tables together once all are written.
"""

from __future__ import annotations

import uuid
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.cleaning import clean_table, off_list_values, standardised
from ..operators.loading import LOADED, checked_rows, with_doubt
from ..session import new_run_folder, work_root
from ..sources.catalog import ensure_database, seed_if_empty
from ..sources.csv_io import load_typed_csv, profile_text_columns, read_csv_text, with_types, write_clean_csv
from ..sources.snapshots import SnapshotStore
from ..sources.tables import read_allowed_values, read_table


def clean_store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """Where the clean copies of one data folder are published, under the shared work folder."""
    return SnapshotStore(spark, f"{work_root(spark)}/surplus/clean/{sha256(data_dir.encode()).hexdigest()[:16]}")


def _clean(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = clean_store(spark, data_dir)
    store.commit({table: clean_table(table, read_table(spark, data_dir, table))})
    return store.read(table)


def clean_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, S.PROVIDERS)


def clean_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, S.RECEIVERS)


def clean_food_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, S.FOOD_LISTINGS)


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, S.CLAIMS)


def load_cleaned(spark: SparkSession, cleaned: dict[str, DataFrame], store: SnapshotStore) -> DataFrame:
    """Load cleaned tables parents first into ``store`` and report counts per table.

    Rows whose ids are in order are written as they are read. The others are checked whole and
    written apart by the rule they break. Those that break none join the loaded table, which its
    children are checked against. The four tables are published together.
    """
    stage = store.begin()
    loaded: dict[str, DataFrame] = {}
    reports = []
    for table in S.CORE_TABLES:
        rows = with_doubt(cleaned[table], table, loaded)
        sound = stage.write_kept(table, rows.where(~F.col("_doubt")).drop("_doubt"), "rule", LOADED)
        folder = new_run_folder(spark, "doubtful_rows")
        rows.where("_doubt").drop("_doubt").write.parquet(folder)
        doubtful = spark.read.schema(sound.schema).parquet(folder)
        rows_read = F.lit(sound.count() + doubtful.count())
        checked = stage.write_checked(table, checked_rows(doubtful, table, loaded), "rule")
        loaded[table] = checked.where(F.col("rule") == LOADED).drop("rule")
        counts = checked.agg(
            F.count_if(F.col("rule") == LOADED).alias("rows_loaded"),
            F.count_if(F.col("rule") != LOADED).alias("rows_rejected"),
        )
        reports.append(
            counts.select(
                F.lit(table).alias("table_name"),
                rows_read.alias("rows_read"),
                (rows_read - F.col("rows_rejected") - F.col("rows_loaded")).alias("duplicates_removed"),
                "rows_rejected",
                "rows_loaded",
            )
        )
    stage.commit()
    return reduce(DataFrame.unionByName, reports)


def rejected_rows(store: SnapshotStore, table: str) -> DataFrame:
    """The rows that the newest load of ``table`` left out, with the rule each breaks."""
    return store.read(f"checked/{table}").where(F.col("rule") != LOADED)


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four raw tables, load them into typed keyed tables, report counts."""
    cleaned = {t: clean_table(t, read_table(spark, data_dir, t)) for t in S.CORE_TABLES}
    store = SnapshotStore(spark, new_run_folder(spark, "typed"))
    return load_cleaned(spark, cleaned, store)


def seed_tables_if_empty(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the four source tables into ``database``, each only if it is missing or empty there.

    Run again with the same database, it loads nothing twice. Without one, a fresh database is made.
    """
    database = database or f"surplus_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database, new_run_folder(spark, "catalog"))
    sources = {t: read_table(spark, data_dir, t) for t in S.CORE_TABLES}
    return seed_if_empty(spark, sources, database)


def export_clean_csv(cleaned: dict[str, DataFrame], store: SnapshotStore) -> dict[str, str]:
    """Write each cleaned table as CSV under its exchange name; returns the paths by table.

    An export is a new version of ``store``: the next one replaces it for every reader, and its
    files stay whole for those who are still reading.
    """
    stage = store.begin()
    for table, df in cleaned.items():
        path = f"{store.root}/exports/{stage.tag}/{S.CLEAN_CSV_NAMES[table]}"
        write_clean_csv(df, path)
        stage.paths[table] = path
    stage.commit()
    return stage.paths


def exchange_clean_csv(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Export the four cleaned tables as CSV, load typed, keyed tables from these files alone, and
    report counts per table. ``run_dir`` keeps the exports and the loaded tables."""
    root = run_dir or new_run_folder(spark, "csv_exchange")
    exports, typed = SnapshotStore(spark, f"{root}/csv"), SnapshotStore(spark, f"{root}/typed")
    paths = export_clean_csv({t: clean_table(t, read_table(spark, data_dir, t)) for t in S.CORE_TABLES}, exports)
    report = load_cleaned(spark, {t: load_typed_csv(spark, t, path) for t, path in paths.items()}, typed)
    filled = [
        typed.read(t).agg(sum(F.count(c) for c in S.columns_of(t)).alias("filled_values")).select(
            F.lit(t).alias("table_name"), "filled_values")
        for t in S.CORE_TABLES
    ]
    return report.withColumnRenamed("rows_read", "rows_exported").join(
        reduce(DataFrame.unionByName, filled), "table_name"
    ).select("table_name", "rows_exported", "duplicates_removed", "rows_rejected", "rows_loaded", "filled_values")


def ingest_raw_csv(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Load users' raw CSV files into typed tables, and report each column's type and missing fields.

    ``folder`` holds one file, or folder of files, for each table (``<table>_data.csv``). Nobody
    declares their types: each column gets the first that fits all its fields. The four tables are
    published together, in ``run_dir`` if given.
    """
    stage = SnapshotStore(spark, run_dir or new_run_folder(spark, "ingested")).begin()
    report = []
    for table in S.CORE_TABLES:
        raw = read_csv_text(spark, f"{folder.rstrip('/')}/{S.RAW_CSV_NAMES[table]}")
        profiles = profile_text_columns(raw)
        stage.write(table, with_types(raw, profiles))
        report += [(table, n, p.name, p.data_type, p.filled, p.missing) for n, p in enumerate(profiles, 1)]
    stage.commit()
    return spark.createDataFrame(
        report, "table_name string, position int, column_name string, data_type string, filled_values long, missing_values long")


def standardise_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables with categories and statuses in their allowed spelling, and report every
    value that was not on its list."""
    allowed = read_allowed_values(spark, data_dir)
    tables = {t: read_table(spark, data_dir, t) for t in (S.PROVIDERS, S.FOOD_LISTINGS, S.CLAIMS)}
    store = SnapshotStore(spark, new_run_folder(spark, "standardised"))
    store.commit({t: standardised(df, t, allowed) for t, df in tables.items()})
    return reduce(DataFrame.unionByName, [off_list_values(df, t, allowed) for t, df in tables.items()])
