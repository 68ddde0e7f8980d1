"""Streaming jobs over arriving claims.

Claims files land in a table's folder and are read with Structured Streaming. Every job keeps its
progress in a checkpoint, so a restart resumes where it stopped without losing or double
counting rows:

* running totals (claims per status, per hour, completed claims per lot) are counted inside each
  micro-batch and added to the totals so far, which are published as the next snapshot
  (``SnapshotStore``). There is no streaming state and no watermark, so a row counts however late
  it arrives, and a micro-batch already committed is skipped when it is replayed;
* the de-duplicated feed is a streaming ``dropDuplicates`` written by the Parquet file sink,
  whose own log makes each file visible exactly once. Its state holds all distinct rows and is
  best kept in the RocksDB state store, which the recommended session settings select.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from .. import schema as S
from ..functions import parse_claim_time
from ..sources.snapshots import SnapshotStore
from ..sources.tables import table_path


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table as a stream, with the table's declared schema.

    The table may be one Parquet file or a folder of them, to which files are added over time.
    ``files_per_trigger`` caps the files of one micro-batch (no cap by default).
    """
    reader = spark.readStream.schema(S.RAW_SCHEMAS[table])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only from a pattern; this one matches the table's path alone.
    path = table_path(data_dir, table)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_totals(
    feed: DataFrame, root: str, table: str, keys: list[str], count: Callable[[DataFrame], DataFrame]
) -> SnapshotStore:
    """Add up what ``count`` returns for each micro-batch, per ``keys``, in the snapshot ``table``.

    All other columns that ``count`` returns are summed as whole numbers.
    """
    spark = feed.sparkSession
    nothing = count(spark.createDataFrame([], feed.schema))
    store = SnapshotStore(spark, f"{root}/output", base={table: nothing})
    sums = [F.sum(c).cast("long").alias(c) for c in nothing.columns if c not in keys]

    def add(batch: DataFrame, batch_id: int) -> None:
        _, last_batch, _ = store.head()
        if last_batch is None or batch_id > last_batch:
            totals = store.read(table).unionByName(count(batch)).groupBy(*keys).agg(*sums)
            store.commit({table: totals}, batch_id=batch_id)

    run_to_end(feed.writeStream.foreachBatch(add), f"{root}/checkpoint")
    return store


def status_counts(claims: DataFrame) -> DataFrame:
    """Claim rows per stored status (exact text; null is a group)."""
    return claims.groupBy("status").agg(F.count(F.lit(1)).alias("claims"))


def hourly_counts(claims: DataFrame) -> DataFrame:
    """Claim rows and completed claim rows per hour of readable claim time, which has no zone."""
    time = parse_claim_time("timestamp")
    hour = F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))
    return (
        claims.select(hour.alias("window_start"), "status")
        .where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("claims"), F.count_if(F.col("status") == S.COMPLETED).alias("completed"))
    )


def completed_by_lot(claims: DataFrame) -> DataFrame:
    """Completed claims per food_id."""
    completed = claims.where((F.col("status") == S.COMPLETED) & F.col("food_id").isNotNull())
    return completed.groupBy("food_id").agg(F.count(F.lit(1)).alias("n"))


def run_status_counts(claims: DataFrame, root: str) -> DataFrame:
    return run_totals(claims, root, "claim_status_counts", ["status"], status_counts).read("claim_status_counts")


def run_hourly_counts(claims: DataFrame, root: str) -> DataFrame:
    return run_totals(claims, root, "hourly_claim_counts", ["window_start"], hourly_counts).read("hourly_claim_counts")


def run_distinct_claims(claims: DataFrame, root: str) -> DataFrame:
    """Append each distinct claim row once to a Parquet table; returns the table."""
    out = f"{root}/output"
    writer = claims.dropDuplicates(claims.columns).writeStream.outputMode("append").format("parquet").option(
        "path", out
    )
    run_to_end(writer, f"{root}/checkpoint")
    try:
        return claims.sparkSession.read.schema(claims.schema).parquet(out)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return claims.sparkSession.createDataFrame([], claims.schema)  # nothing has arrived yet


def run_completed_by_provider(claims: DataFrame, listings: DataFrame, providers: DataFrame, root: str) -> DataFrame:
    """Completed claims per (provider_id, name).

    The stream adds up claims per lot. Lots are matched to listings and providers once, when the
    result is read, so the joins carry one row per claimed lot and don't run for each micro-batch.
    """
    per_lot = run_totals(claims, root, "completed_by_lot", ["food_id"], completed_by_lot).read("completed_by_lot")
    per_provider = (
        listings.select("food_id", "provider_id")
        .where(F.col("provider_id").isNotNull())
        .join(per_lot, "food_id")
        .groupBy("provider_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_provider.join(providers.select("provider_id", "name"), "provider_id")
        .groupBy("provider_id", "name")
        .agg(F.sum("n").cast("long").alias("successful_claims"))
    )
