"""Exact nearest vectors by inner product, from KD-trees over shards of the table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import corpus_table

NEIGHBOURS = 20
QUERY_STEP = 20
SCALE = 64
# Vectors in one tree, queries that are searched with it at a time, and vectors in a leaf.
SHARD_ROWS = 16384
BLOCK_QUERIES = 4096
LEAF_ROWS = 256


def leaves_of(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of each leaf of a KD-tree, split at the median of the widest side of the bounding box."""
    done, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= leaf_rows:
            done.append(rows)
            continue
        own = vectors[rows]
        side = own[:, np.argmax(own.max(axis=0) - own.min(axis=0))]
        order, half = np.argpartition(side, len(rows) // 2), len(rows) // 2
        open_ += [rows[order[:half]], rows[order[half:]]]
    return done


def lowest(kind: np.dtype) -> float:
    """A number below any score, whose negative can still be stored."""
    return -np.iinfo(np.int64).max if kind == np.int64 else -np.inf


def search_tree(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors for each query, its own id left out.

    The best score that a leaf's bounding box allows decides when a query visits it: most
    promising leaves first, and none that can't reach the query's k-th score so far. Where there
    are fewer than ``k`` vectors, the rest of the scores is the lowest number.
    """
    leaves = leaves_of(vectors, leaf_rows)
    low = np.array([vectors[rows].min(axis=0) for rows in leaves])
    high = np.array([vectors[rows].max(axis=0) for rows in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)

    worst = lowest(vectors.dtype)
    scores = np.full((len(queries), k), worst, vectors.dtype)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    open_ = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = visits[open_, turn]
        promising = bounds[open_, leaf] >= scores[open_, -1]
        open_, leaf = open_[promising], leaf[promising]
        for n in np.unique(leaf):
            own, rows = open_[leaf == n], leaves[n]
            new = queries[own] @ vectors[rows].T
            new[query_ids[own][:, None] == ids[rows]] = worst
            useful = new.max(axis=1) >= scores[own, -1]
            own, new = own[useful], new[useful]
            both = np.concatenate([scores[own], new], axis=1)
            names = np.concatenate([found[own], np.broadcast_to(ids[rows], new.shape)], axis=1)
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[own], found[own] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return found, scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones with zeros at the end."""
    lists = column.combine_chunks()
    out = np.zeros((len(lists), width))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best matches of each row for which ``is_query`` holds.

    Components become whole numbers, floor(scale * x), so that scores are exact. Every other row
    is a candidate; equal scores go to the smaller id. Rows with a null id, a null vector, or a
    component that is null or not finite take no part. Shorter vectors count as ending in zeros.
    Of rows that repeat an id, one with the smallest vector is used. Scores must fit a long.
    """
    number = lambda x: F.floor(x.cast("double") * scale).cast("double")
    sound = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"),
        F.transform(vector_col, number).alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("vector", "query")).alias("row")).select("id", "row.*")
    total = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = 1 + total[0] // SHARD_ROWS, 1 + total[1] // BLOCK_QUERIES

    shard, block = (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(parts)) for n, parts in enumerate((shards, blocks)))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    dealt = rows.select("id", "vector", F.lit(False).alias("query"), shard.alias("shard"), every(blocks).alias("block")).union(
        rows.where("query").select("id", "vector", "query", every(shards).alias("shard"), block.alias("block")))

    def search(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        ids = table["id"].to_numpy()
        width = max(table["vector"].combine_chunks().value_lengths().to_pylist())
        matrix = _matrix(table["vector"], width)
        if width * np.abs(matrix).max(initial=0) ** 2 >= 2**53:  # floats would round
            matrix = matrix.astype(np.int64)
        if query.all() or not query.any():
            return pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
        found, scores = search_tree(ids[query], matrix[query], ids[~query], matrix[~query], k)
        real = found != np.iinfo(np.int64).max
        real &= scores > lowest(scores.dtype)
        return pa.table(
            [np.repeat(ids[query], real.sum(axis=1)), found[real], scores[real].astype(np.int64)],
            names=["query_id", "vec_id", "score"])

    best = dealt.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth id."""
    return nearest_vectors(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
