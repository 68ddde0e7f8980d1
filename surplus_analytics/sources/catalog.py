"""Seeding catalog tables from source tables, once.

A table is loaded only when it is missing or holds no rows, so the job can be rerun, or
restarted after a stop, without loading any table twice. The rows are written to a fresh folder
first, and the table is created over it in one step. A write that stopped part-way leaves files
that no table shows, and the next run loads the table from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import lowercase_columns
from ..session import new_run_folder


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def seed_if_empty(spark: SparkSession, sources: dict[str, DataFrame], database: str) -> DataFrame:
    """Load each source into ``database.<name>`` when that table is missing or empty.

    Returns one row per table: table_name and rows_loaded (0 when the table already held
    rows). Rows are loaded as they stand, with lower-case column names.
    """
    loaded = []
    for name, df in sources.items():
        target, rows = f"`{database}`.`{name}`", lowercase_columns(df)
        exists = spark.catalog.tableExists(f"{database}.{name}")
        if exists and not spark.table(target).isEmpty():
            loaded.append((name, 0))
            continue
        if exists:
            rows.write.insertInto(target)
        else:
            folder = new_run_folder(spark, f"seeded_{name}")
            rows.write.parquet(folder)
            spark.catalog.createTable(f"{database}.{name}", folder, "parquet")
        loaded.append((name, spark.table(target).count()))
    return spark.createDataFrame(loaded, "table_name STRING, rows_loaded BIGINT")
