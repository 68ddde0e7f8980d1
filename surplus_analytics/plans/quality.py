"""Data-quality jobs: profiles of the raw tables and integrity checks with quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import integrity as V
from ..operators import profiling as P
from ..session import new_run_folder
from ..sources.tables import read_allowed_values, read_table, read_tables


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(read_tables(spark, data_dir).items())


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_shapes(_raw(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_info(_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_count(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(_raw(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts(_raw(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts(_raw(spark, data_dir), approximate=True)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_columns(_raw(spark, data_dir))


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_columns(_raw(spark, data_dir), exact=False)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five claims rows by claim_id, then every other column, nulls first."""
    return P.preview(read_table(spark, data_dir, S.CLAIMS), n=5)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the four raw tables; the per-table row counts and repeated rows
    are written beside it as ``tables``."""
    tables = _raw(spark, data_dir)
    folder = new_run_folder(spark, "profile_raw_tables")
    summary = P.table_shapes(tables).join(P.duplicate_count(tables), "table_name")
    summary.write.parquet(f"{folder}/tables")
    P.profile_columns(tables).write.parquet(f"{folder}/columns")
    return spark.read.parquet(f"{folder}/columns")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys; every row holding one is quarantined for review."""
    t = read_tables(spark, data_dir)
    folder = new_run_folder(spark, "primary_key_violations")
    violations = V.primary_key_violations(t)
    violations.write.parquet(f"{folder}/violations")
    found = spark.read.parquet(f"{folder}/violations")
    for name in S.CORE_TABLES:
        key = S.PRIMARY_KEYS[name]
        bad = found.where(F.col("table_name") == name).select(F.col("key_value").alias(key))
        rows = t.get(name).join(bad, t.get(name)[key].eqNullSafe(bad[key]), "left_semi")
        rows.write.parquet(f"{folder}/quarantine/{name}")
    return found


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.foreign_key_violations(read_tables(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-domain values; the stored rows that hold them are quarantined for review."""
    allowed = read_allowed_values(spark, data_dir)
    folder = new_run_folder(spark, "domain_violations")
    found = []
    for name, df in read_tables(spark, data_dir).items():
        path = f"{folder}/quarantine/{name}"
        V.out_of_domain_rows(df, name, allowed).write.parquet(path)
        found.append(V.listed_violations(spark.read.parquet(path), name))
    return reduce(DataFrame.unionByName, found)
