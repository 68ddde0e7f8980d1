"""Streaming jobs of ``(spark, data_dir, run_dir)``: each streams a stored table to its end
(``availableNow``) and returns the published result.

``run_dir`` holds a job's checkpoint and output. Running a job again with the same folder resumes
where it stopped and adds what has arrived since. Without one, the job starts over in a fresh
folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..session import new_run_folder
from ..sources.tables import read_allowed_values, read_table, read_tables
from . import changes as SC
from . import claims as SS


def stream_claim_status_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    claims = SS.read_table_stream(spark, data_dir, S.CLAIMS)
    return SS.run_status_counts(claims, run_dir or new_run_folder(spark, "stream_claim_status_counts"))


def stream_hourly_claim_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    claims = SS.read_table_stream(spark, data_dir, S.CLAIMS)
    return SS.run_hourly_counts(claims, run_dir or new_run_folder(spark, "stream_hourly_claim_counts"))


def stream_distinct_claims(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    claims = SS.read_table_stream(spark, data_dir, S.CLAIMS)
    return SS.run_distinct_claims(claims, run_dir or new_run_folder(spark, "stream_distinct_claims"))


def stream_successful_claims_by_provider(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    return SS.run_completed_by_provider(
        SS.read_table_stream(spark, data_dir, S.CLAIMS),
        read_table(spark, data_dir, S.FOOD_LISTINGS),
        read_table(spark, data_dir, S.PROVIDERS),
        run_dir or new_run_folder(spark, "stream_successful_claims_by_provider"),
    )


def stream_listing_changes_merge(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    feed = SS.read_table_stream(spark, data_dir, S.LISTING_CHANGES)
    root = run_dir or new_run_folder(spark, "stream_listing_changes_merge")
    store = SC.merge_listing_changes(feed, read_tables(spark, data_dir), read_allowed_values(spark, data_dir), root)
    return store.read(S.FOOD_LISTINGS)


def stream_claim_changes_merge(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    feed = SS.read_table_stream(spark, data_dir, S.CLAIM_CHANGES)
    root = run_dir or new_run_folder(spark, "stream_claim_changes_merge")
    store = SC.merge_claim_changes(feed, read_tables(spark, data_dir), read_allowed_values(spark, data_dir), root)
    return store.read(S.CLAIMS)
