"""A draw of documents whose wording follows a target corpus.

Every run of one to three words falls into one of a fixed number of buckets. How much more often a
bucket occurs in the target than in the documents, as a logarithm, is its gain, and a document's
weight is the sum of its gains. With Gumbel noise added to the weights, the highest scores are a
draw without replacement in proportion to the exponential of the weights.

The lowest score that is still drawn is found without sorting all of them. A quantile sketch gives
values around it, exact counts above each of these pick the two nearest that enclose it, and only
the rows between them are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, stored

BUCKETS = 10_000
# Added columns; given ones of these names are replaced.
RESULTS = ["n_features", "weight", "score", "rank"]

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

# Distances from the wanted quantile at which the sketch is asked for values.
AROUND = [0.0003, 0.001, 0.01, 0.1]


def word_run_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one, two and three words."""
    words = WORDS.findall(text.lower())
    spaced = [b" " + w for w in words]
    # The checksum of a longer run goes on from that of the run without its last word.
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced[1:], ones))
    threes = map(crc32, spaced[2:], twos)
    return len(words), np.array([*ones, *twos, *threes], np.int64) % buckets


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. A null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(word_run_buckets(text.as_py() or b"", buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    size, target_size = int(counts.sum()) + len(counts), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * target_size)))
                     for s, t in zip(counts.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str, keep: list[str]) -> DataFrame:
    """(row, n_words, n_features, weight) for each document, row holding the ``keep`` columns."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                words, places = word_run_buckets(text.as_py() or b"", len(gains))
                found.append((words, len(places), int(gains[places].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["row", "n_words", "n_features", "weight"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row_type}, n_words long, n_features long, weight long")


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel value, rounded down; it depends on seed and id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def numbered(rows: DataFrame, order: Column, name: str) -> DataFrame:
    """``rows`` with their place in the given order, from 1 on.

    They are sorted in ranges, and each range counts on from those before it.
    """
    ranges = rows.repartitionByRange(order).sortWithinPartitions(order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    # One row for each range, however many rows there are.
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn(
        name, F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).select(*rows.columns, name)


def last_drawn(rows: DataFrame, drawn: int, total: int) -> Row:
    """The row in place ``drawn`` by ``key``, a struct of the falling score and the id."""
    wanted = 1 - drawn / total
    at = sorted({min(1.0, max(0.0, wanted + side * x)) for x in AROUND for side in (-1, 1)})
    ends = rows.agg(F.min("score"), F.max("score"), F.percentile_approx("score", at, 10_000)).first()
    values = sorted({ends[0], ends[1], *ends[2]})
    counts = rows.agg(*[F.count_if(F.col("score") > v) for v in values], *[F.count_if(F.col("score") >= v) for v in values]).first()
    above = dict(zip(values, counts))
    high = min(v for v in values if above[v] < drawn)
    low = max(v for v, n in zip(values, counts[len(values):]) if n >= drawn)
    bracket = rows.where(F.col("score").between(low, high)).select("key")
    return numbered(bracket, F.col("key"), "place").where(F.col("place") == drawn - above[high]).first().key


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS,
             keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) with n_features, weight, score and rank.

    ``percent`` of the documents with ``min_words`` or more are drawn, rounded down, and ranked from 1
    on by score, ties by id. All others have a null rank. Null and empty texts have no features and
    weight 0; a null id comes first among ties. Rows that repeat each other are drawn one by one.
    Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z lowered.
    Columns with the names of the four results are replaced.
    """
    keep = [c for c in keep or docs.columns if c not in RESULTS]
    if id_col not in keep:
        raise ValueError(f"{id_col} must be kept")
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    weighed = weigh(docs, gains, text_col, keep)
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("row")[id_col], seed))
    scored = stored(scored.withColumn("key", F.struct((-F.col("score")).alias("order"), F.col("row")[id_col].alias("id"))), "scored")

    enough = scored.where(F.col("n_words") >= min_words)
    total = enough.count()
    drawn = total * percent // 100
    results = [*[F.col("row")[c].alias(c) for c in keep], *RESULTS]
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(results)
    last = last_drawn(enough, drawn, total)
    id_type = scored.schema["key"].dataType["id"].dataType
    inside = (F.col("n_words") >= min_words) & (
        F.col("key") <= F.struct(F.lit(last.order).cast("long").alias("order"), F.lit(last.id).cast(id_type).alias("id")))
    ranked = numbered(scored.where(inside), F.col("key"), "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.union(scored.where(~inside).withColumn("rank", F.lit(None).cast("long"))).select(results)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of one in twenty documents that read like the benchmark items."""
    docs = corpus_table(spark, data_dir, "documents")
    return resample(docs, corpus_table(spark, data_dir, "benchmark"), keep=["doc_id"])
