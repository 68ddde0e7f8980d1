"""Packing of tokenized documents into training sequences of a fixed length.

How many sequences get which lengths depends on nothing but the number of pieces of each length.
So the plan is made from this histogram, whose size the sequence length bounds, and Spark then
gives each piece its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import corpus_table, stored
from .tokenizer import DEFAULT_FILE, encode

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces of one length that are ranked in one task.
RANK_ROWS = 2000


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, tokenizer_file: str = DEFAULT_FILE) -> DataFrame:
    """(id_col, piece, start, length, ids): the tokens of each document and ``end_id``, in pieces.

    Documents up to ``capacity`` tokens are one piece. Longer ones are cut so that every piece
    but the first is full. ids holds little-endian unsigned 32-bit numbers. The
    string of an added token, such as <|endoftext|>, is one token. A null text counts as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cuts, ids = [], [], []
            for n, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or "", tokenizer_file, added_tokens=True), end_id).astype("<u4")
                first = (len(tokens) - 1) % capacity + 1
                starts = [0, *range(first, len(tokens), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(tokens)])):
                    rows.append(n)
                    cuts.append((piece, a, b - a))
                    ids.append(tokens[a:b].tobytes())
                if len(rows) >= 2000 or n == len(batch) - 1:
                    piece, start, length = np.array(cuts).reshape(-1, 3).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start),
                         pa.array(length), pa.array(ids, pa.binary())],
                        names=[id_col, "piece", "start", "length", "ids"])
                    rows, cuts, ids = [], [], []

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


def _fullest_pair(left: np.ndarray, most: int, least: int) -> tuple[int, int] | None:
    """Two lengths still to be had whose sum is as near to ``most`` as can be, and over ``least``."""
    for total in range(most, least, -1):
        a = np.arange(1, total // 2 + 1)
        fits = (left[a] > 0) & (left[total - a] > 0) & ((a != total - a) | (left[a] > 1))
        if fits.any():
            small = int(a[np.argmax(fits)])
            return total - small, small
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Which lengths go together, and in how many sequences, as (lengths, sequences).

    A sequence is filled greedily with the longest pieces that fit. Its smallest piece then gives
    way to two others if they fill the gap that this leaves more tightly. The sequence is repeated
    for as long as its lengths last, so the work depends on the capacity and not on the counts.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        lengths: list[int] = []
        gap = capacity
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            lengths.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= lengths[-1]
        if gap and len(lengths) > 1 and (pair := _fullest_pair(left, lengths[-1] + gap, lengths[-1])):
            left[lengths.pop()] += 1
            lengths += pair
            np.subtract.at(left, list(pair), 1)
        need = Counter(lengths)
        more = min(left[length] // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= more * n
        plan.append((lengths, int(more) + 1))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, list[int]]]:
    """The plan by length: (length, first rank, rank after, first sequence, offsets in each)."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offsets: dict[int, list[int]] = {}
        at = 0
        for length in lengths:
            offsets.setdefault(length, []).append(at)
            at += length
        for length, own in offsets.items():
            first = ranks[length]
            ranks[length] += times * len(own)
            rows.append((length, first, ranks[length], sequence, own))
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: their places in as few sequences as can be had.

    Lengths must be between 1 and ``capacity``. Pieces with equal columns are interchangeable.
    ``pieces`` is read twice, so it should be a stored table. Columns called sequence_id and
    offset are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    plan = spark.createDataFrame(
        _places(packing_plan(counts, capacity)),
        "plan_length long, first long, after long, sequence long, offsets array<int>")

    buckets = 1 + max(counts.values(), default=0) // RANK_ROWS
    rows = pieces.select(F.struct(*kept).alias("row"), F.col(length_col).cast("long").alias("size"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = rows.groupBy("size", "bucket").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("size").orderBy("bucket")) - F.col("count"))
    within = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("row")) - 1
    ranked = rows.withColumn("within", within).join(before.drop("count"), ["size", "bucket"]).withColumn(
        "rank", F.col("before") + F.col("within"))

    each = F.size("offsets")
    nth = F.col("rank") - F.col("first")
    # The plan has a few rows for each length up to the capacity, however many pieces there are.
    return ranked.join(
        F.broadcast(plan), (F.col("size") == F.col("plan_length")) & F.col("rank").between(F.col("first"), F.col("after") - 1)
    ).select(
        *[F.col("row")[c].alias(c) for c in kept],
        (F.col("sequence") + F.floor(nth / each)).alias("sequence_id"),
        F.col("offsets")[(nth % each).cast("int")].cast("long").alias("offset"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Places of all token pieces of ``docs`` in sequences, with a checksum of each piece's ids."""
    pieces = token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token_pieces"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark, corpus_table(spark, data_dir, "documents"))
