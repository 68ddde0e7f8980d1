"""Near-duplicate groups by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import corpus_table, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Rows of one grid cell that are compared in one task; a fuller cell is split into blocks.
BLOCK_ROWS = 16384
# Groups up to this size are compared side by side, larger ones one row against the rest.
SMALL_GROUP = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if more than half of the shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_digest
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) per row of ``docs``; fp holds the 64 bits of the fingerprint as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["id", "fp"])

    kept = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, "id long, fp long")


def embedded(fp):
    """Bit counts of the 32 two-bit segments of a fingerprint (a Column), each written in unary.

    The Manhattan distance of two such vectors is the number of bits in which the words differ.
    It is never more than the Hamming distance of the fingerprints.
    """
    high = F.shiftrightunsigned(fp, 1)
    low_bits = F.lit(0x5555555555555555)
    return fp.bitwiseOR(high).bitwiseAND(low_bits).bitwiseOR(
        F.shiftleft(fp.bitwiseAND(high).bitwiseAND(low_bits), 1)
    )


def cell_masks(max_bits: int) -> list[int]:
    """Which segments make up the cells of the grid, one mask for each set of cells.

    The segments fall into max_bits + 2 groups. Vectors at a distance of max_bits or less agree
    in at least two whole groups, so they share a cell under at least one mask.
    """
    edges = [32 * k // (max_bits + 2) for k in range(max_bits + 3)]
    groups = [((1 << 2 * (b - a)) - 1) << 2 * a for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(a | b) for a, b in combinations(groups, 2)]


def _near(a, b, unary_a, unary_b, max_bits: int) -> np.ndarray:
    """Manhattan distance of the segment counts first, then the exact distance."""
    return (np.bitwise_count(unary_a ^ unary_b) <= max_bits) & (np.bitwise_count(a ^ b) <= max_bits)


def links_in_groups(bounds: np.ndarray, fp: np.ndarray, unary: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all near rows of each group ``bounds[k]:bounds[k + 1]``."""
    sizes = np.diff(bounds)
    end_of = np.repeat(bounds[1:], sizes)
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for shift in range(1, SMALL_GROUP):
        rows = rows[rows + shift < end_of[rows]]
        if not len(rows):
            break
        near = rows[_near(fp[rows], fp[rows + shift], unary[rows], unary[rows + shift], max_bits)]
        found.append((near, near + shift))
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        left, reached = np.arange(bounds[k], bounds[k + 1]), []
        while len(left):
            if reached:
                row = reached.pop()
            else:
                row, left = left[0], left[1:]
            near = _near(fp[row], fp[left], unary[row], unary[left], max_bits)
            if near.any():
                reached.extend(left[near])
                found.append((np.full(near.sum(), row), left[near]))
                left = left[~near]
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def near_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids of ``points`` (id, fp) that connect all fingerprints in reach.

    Fingerprints must be distinct. Each one goes to its grid cell under every mask, and cells
    are searched on their own. A cell links its near rows by a spanning forest, so that a
    crowded cell does not return all its pairs. A cell with more than BLOCK_ROWS rows is split
    into blocks, and each pair of blocks is searched separately.
    """
    unary = embedded(F.col("fp"))
    masks = F.array(*[F.struct(F.lit(k).alias("mask"), unary.bitwiseAND(F.lit(m)).alias("cell"))
                      for k, m in enumerate(cell_masks(max_bits))])
    cells = points.select("id", "fp", unary.alias("unary"), F.inline(masks))
    full = cells.groupBy("mask", "cell").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (
        cells.join(full, ["mask", "cell"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0)))))
        .withColumn("other", F.when(F.col("other") >= F.col("own"), F.col("other") + 1).otherwise(F.col("other")))
        .select("id", "fp", "unary",
                F.xxhash64("mask", "cell", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = [batch.column(k).to_numpy(zero_copy_only=False).view(np.uint64) for k in range(4)]
            if rest is not None:
                table = [np.concatenate(x) for x in zip(rest, table)]
            starts = np.flatnonzero(np.diff(table[3])) + 1
            cut = starts[-1] if len(starts) else 0
            rest = [x[cut:] for x in table]
            if cut:
                yield from search([x[:cut] for x in table], np.concatenate([[0], starts]))
        if rest is not None and len(rest[0]):
            yield from search(rest, np.array([0, len(rest[0])]))

    def search(table: list[np.ndarray], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = links_in_groups(bounds, table[1], table[2], max_bits)
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(table[0][x].view(np.int64)) for x in (a, b)], names=["a", "b"])

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id_col, fingerprint, component_id) per row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is the
    smallest id that links reach, the row's own included. Null texts count as empty, and texts
    without words have fingerprint zero and are linked like any others. Rows that repeat an id
    are kept. Rows with a null id join their group but never name it; a group of such rows only
    has a null component_id. Other columns are ignored.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    points = stored(prints.groupBy("fp").agg(F.min("id").alias("id")), "distinct_fingerprints")
    # Fingerprints stand for themselves in the graph, so rows without an id still connect others.
    links = near_links(points.select(F.col("fp").alias("id"), "fp"), max_bits)
    reached = connected_components(links)
    joined = points.join(reached, points.fp == reached.node, "left").select(
        "fp", "id", F.coalesce("component", "fp").alias("component"))
    names = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = joined.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with one row left of each near-duplicate group: the smallest id.

    Rows that repeat an id count as one document, of which one row stays. Rows with a null id
    are kept, as nothing tells them apart.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits).where(F.col(id_col).isNotNull())
    ids = stored(
        groups.groupBy(id_col).agg(F.max(F.col(id_col) == F.col("component_id")).alias("stays"), F.count("*").alias("rows")),
        "near_duplicates")
    kept = docs.join(ids.where("not stays").select(id_col), id_col, "left_anti").select(docs.columns)
    if ids.where("rows > 1").isEmpty():
        return kept
    return kept.where(F.col(id_col).isNull()).union(kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
