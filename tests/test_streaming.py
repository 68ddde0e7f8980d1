"""Streaming jobs over tables stored as a file, as a folder of parts, and over arriving files."""

import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sql_check import spark_rows
from surplus_analytics import schema as S
from surplus_analytics.functions import parse_claim_time
from surplus_analytics.operators import analyses as A
from surplus_analytics.operators import changes as M
from surplus_analytics.sources.snapshots import SnapshotStore
from surplus_analytics.sources.tables import read_allowed_values, read_tables
from surplus_analytics.streaming import changes as SC
from surplus_analytics.streaming import claims as SS
from surplus_analytics.streaming import jobs

FEEDS = {
    jobs.stream_claim_status_counts: S.CLAIMS,
    jobs.stream_hourly_claim_counts: S.CLAIMS,
    jobs.stream_distinct_claims: S.CLAIMS,
    jobs.stream_successful_claims_by_provider: S.CLAIMS,
    jobs.stream_listing_changes_merge: S.LISTING_CHANGES,
    jobs.stream_claim_changes_merge: S.CLAIM_CHANGES,
}


def same_rows(a, b):
    return sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def hourly_expected(claims):
    timed = claims.withColumn("t", parse_claim_time("timestamp")).where("t IS NOT NULL")
    return timed.groupBy(F.date_trunc("hour", "t").cast("timestamp_ntz").alias("window_start")).agg(
        F.count("*").alias("claims"), F.count_if(F.col("status") == "Completed").alias("completed")
    )


def batch_result(spark, job, data_dir):
    """What the stream has to end with, from the whole tables."""
    t, allowed = read_tables(spark, data_dir), read_allowed_values(spark, data_dir)
    if job is jobs.stream_claim_status_counts:
        return t.claims.groupBy("status").agg(F.count("*").alias("claims"))
    if job is jobs.stream_hourly_claim_counts:
        return hourly_expected(t.claims)
    if job is jobs.stream_distinct_claims:
        return t.claims.distinct()
    if job is jobs.stream_successful_claims_by_provider:
        return A.successful_claims_by_provider(t)
    changes = spark.read.parquet(f"{data_dir}/{FEEDS[job]}.parquet")
    if job is jobs.stream_listing_changes_merge:
        return M.apply_listing_changes(t, changes, allowed).tables[S.FOOD_LISTINGS]
    return M.apply_claim_changes(t, changes, allowed).tables[S.CLAIMS]


def copy_tables(data_dir, table, parts):
    """A copy of the tables in which ``table`` is a folder of ``parts``, lists of row numbers."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(data_dir):
        if name != f"{table}.parquet":
            shutil.copy(f"{data_dir}/{name}", folder)
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    os.mkdir(f"{folder}/{table}.parquet")
    for n, own in enumerate(parts(rows.num_rows)):
        pq.write_table(rows.take(pa.array(own, pa.int64())), f"{folder}/{table}.parquet/part-{n}.parquet")
    return folder, rows


@pytest.mark.parametrize("job", FEEDS, ids=lambda j: j.__name__)
def test_file_folder_and_later_parts_give_the_batch_result(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    expected = batch_result(spark, job, data_dir)
    assert same_rows(job(spark, data_dir), expected)

    # The later half arrives first; the rest after the job has stopped, and the same run goes on.
    folder, rows = copy_tables(data_dir, FEEDS[job], lambda n: [range(n // 2, 3 * n // 4), range(3 * n // 4, n)])
    run_dir = tempfile.mkdtemp(prefix="run-")
    job(spark, folder, run_dir)
    pq.write_table(rows.slice(0, rows.num_rows // 2), f"{folder}/{FEEDS[job]}.parquet/part-9.parquet")
    assert same_rows(job(spark, folder, run_dir), expected)
    assert same_rows(job(spark, folder, run_dir), expected)


@pytest.mark.parametrize("job", FEEDS, ids=lambda j: j.__name__)
def test_an_empty_table_gives_the_batch_result(spark, data_root, job):
    folder, _ = copy_tables(f"{data_root}/odd", FEEDS[job], lambda n: [[]])
    found, expected = job(spark, folder), batch_result(spark, job, folder)
    assert found.columns == expected.columns
    assert same_rows(found, expected)


def test_hourly_counts_keep_rows_however_late(spark):
    # Made-up claims: one far in the future first, then rows that are days and years behind it.
    folder = tempfile.mkdtemp(prefix="late-feed-")
    os.mkdir(f"{folder}/claims.parquet")
    parts = [[(1, 1, 1, "Completed", "2042-06-20 10:15:00")], [(2, 1, 1, "Pending", "2024-06-18 10:30:00")],
             [(3, 1, 1, "Completed", "6/18/2024 10:59"), (4, 1, 1, "Completed", "soon")]]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, S.RAW_SCHEMAS[S.CLAIMS]).toPandas().to_parquet(f"{folder}/claims.parquet/{i}.parquet")
        time.sleep(1.1)  # distinct modification times keep the arrival order
    stream = SS.read_table_stream(spark, folder, S.CLAIMS, files_per_trigger=1)
    found = SS.run_hourly_counts(stream, tempfile.mkdtemp(prefix="stream-"))
    hours = {(r.window_start.year, r.window_start.hour): (r.claims, r.completed) for r in found.collect()}
    assert hours == {(2042, 10): (1, 1), (2024, 10): (2, 1)}


def test_a_replayed_micro_batch_counts_once(spark, data_root):
    root, checkpoint_only = tempfile.mkdtemp(prefix="replay-"), tempfile.mkdtemp(prefix="replay-")
    stream = SS.read_table_stream(spark, f"{data_root}/odd", S.CLAIMS)
    first = SS.run_status_counts(stream, root)
    expected = sorted(spark_rows(first), key=str)
    # Only the output survives: the stream starts over and delivers its first micro-batch again.
    shutil.copytree(f"{root}/output", f"{checkpoint_only}/output")
    assert sorted(spark_rows(SS.run_status_counts(stream, checkpoint_only)), key=str) == expected


def test_rejected_changes_equal_the_batch_job(spark, data_root):
    # Parts arrive out of seq order, one micro-batch each.
    data_dir = f"{data_root}/odd"
    t, allowed = read_tables(spark, data_dir), read_allowed_values(spark, data_dir)
    folder, rows = copy_tables(
        data_dir, S.LISTING_CHANGES, lambda n: [range(n // 2, 3 * n // 4), range(0, n // 2), range(3 * n // 4, n)])
    feed = SS.read_table_stream(spark, folder, S.LISTING_CHANGES, files_per_trigger=1)
    store = SC.merge_listing_changes(feed, t, allowed, tempfile.mkdtemp(prefix="merge-"))
    expected = M.apply_listing_changes(t, spark.read.parquet(f"{data_dir}/listing_changes.parquet"), allowed)
    assert store.version() == 3
    assert store.history(SC.LOG).count() == rows.num_rows
    for name in SC.S.FOOD_LISTINGS, SC.S.CLAIMS:
        assert same_rows(store.read(name), expected.tables[name])
    columns = expected.rejected.columns
    assert same_rows(store.read(SC.REJECTED).select(columns), expected.rejected)


def test_quarantine_shows_committed_attempts_only(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="quarantine-"))
    store.begin().quarantine("rejected", spark.range(5))  # never committed
    store.commit({"t": spark.range(1)}, {"rejected": spark.range(2)})
    assert store.quarantined("rejected").count() == 2
