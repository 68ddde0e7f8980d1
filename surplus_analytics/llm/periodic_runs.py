"""Stretches of a text that say the same words over and over, and their removal.

A run is a stretch of words with period p (words p apart are the same), at least two periods
long, that no neighbouring word extends. All runs of a text come from an enhanced suffix array:

1. Prefix doubling ranks the suffixes; its rank tables also give common prefixes of any two.
2. The last square of a run is two neighbouring suffixes, p apart, that share exactly p words. So
   they part ways at a boundary of the suffix array whose common prefix is p. For each boundary,
   the suffixes on its smaller side look p words back and ahead, and the inverse suffix array tells
   whether the suffix there is on the other side. Trees are never built.
3. Each square is rotated to the left for as long as the words agree, which gives the run. Squares
   of a multiple of the period give the same run, which keeps its smallest period.

Many texts are searched together, each ended by a sign of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_chunks, word_hashes, word_spans

MIN_WORDS = 12


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Rank tables of prefix doubling: equal ranks in table k mean 2**k equal codes from there on.

    The last code must be unique. In the last table every rank is, so it is the inverse suffix array.
    """
    order = np.argsort(codes)
    fresh = np.append(True, np.diff(codes[order]) != 0)
    ranks = np.empty(len(codes), np.int64)
    ranks[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    tables = [ranks]
    while True:
        tied = np.bincount(ranks, minlength=len(ranks))[ranks] > 1
        open_ = np.flatnonzero(tied)
        if not len(open_):
            return tables
        # A tied suffix never reaches past the end, as the last code is unique.
        pairs = ranks[open_] * len(ranks) + ranks[open_ + (1 << len(tables) - 1)]
        order = np.argsort(pairs)
        open_, pairs = open_[order], pairs[order]
        old = ranks[open_]
        place = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(np.append(True, np.diff(old) != 0), place, 0))
        part = np.maximum.accumulate(np.where(np.append(True, np.diff(pairs) != 0), place, 0))
        ranks = ranks.copy()
        ranks[open_] = old + part - group
        tables.append(ranks)


def common_prefixes(tables: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal codes from ``a`` and from ``b`` on; the two must differ."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(tables) - 1, -1, -1):
        length += (tables[k][a + length] == tables[k][b + length]).astype(np.int64) << k
    return length


def rotations(tables: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Number of equal codes just before ``at`` and just before ``at + period``."""
    length = np.zeros(len(at), np.int64)
    for k in range(len(tables) - 1, -1, -1):
        before = at - length - (1 << k)
        inside = np.maximum(before, 0)
        same = (before >= 0) & (tables[k][inside] == tables[k][inside + period])
        length += same.astype(np.int64) << k
    return length


def boundary_sides(prefixes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary in ``at``, where its left side begins and its right side ends.

    Boundary k lies before suffix k and has the common prefix ``prefixes[k]``, which is above 0 for
    those in ``at``. Its sides reach to the next boundary that is shorter, or as short on the left.
    """
    widest = int(np.diff(np.flatnonzero(np.append(prefixes, 0) == 0)).max(initial=1))
    lows = [prefixes]  # the shortest of 2**k boundaries from each on
    while 2 << len(lows) - 1 <= widest:
        step = 1 << len(lows) - 1
        lows.append(np.minimum(lows[-1][:-step], lows[-1][step:]))
    height = prefixes[at]
    left, right = at - 1, at + 1
    for k in range(len(lows) - 1, -1, -1):
        ahead = lows[k][np.minimum(right, len(lows[k]) - 1)] >= height
        right += (ahead & (right < len(lows[k]))).astype(np.int64) << k
        before = left - (1 << k) + 1
        left -= ((before >= 0) & (lows[k][np.maximum(before, 0)] > height)).astype(np.int64) << k
    return left, right


def find_runs(codes: np.ndarray, min_length: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of ``min_length`` or more, in order of start.

    The last code must be unique.
    """
    tables = suffix_ranks(codes)
    inverse = tables[-1]
    suffixes = np.empty(len(codes), np.int64)
    suffixes[inverse] = np.arange(len(codes))
    prefixes = np.zeros(len(codes), np.int64)
    prefixes[1:] = common_prefixes(tables, suffixes[:-1], suffixes[1:])

    at = np.flatnonzero(prefixes)
    left, right = boundary_sides(prefixes, at)
    depth = prefixes[at]
    small_left = at - left <= right - at
    first, size = np.where(small_left, left, at), np.where(small_left, at - left, right - at)
    low, high = np.where(small_left, at, left), np.where(small_left, right, at)
    own = np.repeat(np.arange(len(at)), size)
    member = suffixes[np.arange(len(own)) + np.repeat(first - (np.cumsum(size) - size), size)]
    squares, periods = [], []
    for sign in (1, -1):
        other = member + sign * depth[own]
        inside = (other >= 0) & (other < len(codes))
        place = inverse[np.where(inside, other, 0)]
        hit = np.flatnonzero(inside & (place >= low[own]) & (place < high[own]))
        squares.append(np.minimum(member[hit], other[hit]))
        periods.append(depth[own[hit]])
    square, period = np.concatenate(squares), np.concatenate(periods)

    end = square + 2 * period
    start = square - rotations(tables, square, period)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    keep = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)] & (end - start >= min_length)
    return start[keep], (end - start)[keep], period[keep]


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every run of ``min_words`` or more words cut down to its first period.

    A word goes if any run holds it after that run's first period. White space goes with the word
    before it. Adds n_words, the words of the given text, and runs, an array of (start, length,
    period) in words, by start and period; columns of these names are replaced. Words are runs of
    bytes other than the six ASCII white-space characters. A null text stays null, and null and
    empty texts have no runs. Rows that repeat each other are treated alike. A text is searched in
    one piece, which takes some hundred bytes of memory for each of its words.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "runs")]
    rows = docs.select(F.struct(*[c for c in kept if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_chunks(batch.column(1), 1 << 18):
                begins, ends, first = word_spans(data, bounds)
                texts = len(bounds) - 1
                doc = np.repeat(np.arange(texts), np.diff(first))
                # A word's code is its hash with the top bit set; the sign after each text is a small number.
                codes = np.empty(len(begins) + texts, np.uint64)
                codes[np.arange(len(begins)) + doc] = word_hashes(data, begins, ends) | np.uint64(1 << 63)
                codes[first[1:] + np.arange(texts)] = np.arange(texts)
                start, length, period = find_runs(codes, min_words)
                owner = np.searchsorted(first[1:] + np.arange(texts), start)
                start -= owner  # now a word of the chunk

                edges = np.zeros(len(begins) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                gone = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                after = np.minimum(np.append(begins, len(data))[gone + 1], bounds[doc[gone] + 1])
                cuts = np.zeros(len(data) + 1, np.int64)
                np.add.at(cuts, begins[gone], 1)
                np.add.at(cuts, after, -1)
                stays = np.cumsum(cuts[:-1]) == 0
                offsets = np.append(0, np.cumsum(stays))[bounds]
                text = pa.Array.from_buffers(
                    pa.large_string(), texts, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])])
                given = batch.column(1).slice(row, end - row)
                fields = [pa.array(x) for x in (start - first[owner], length, period)]
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays(fields, fields=list(run_type)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row),
                     pc.if_else(given.is_valid(), text.cast(pa.string()), pa.scalar(None, pa.string())),
                     pa.array(np.diff(first)), runs],
                    names=["row", "text", "n_words", "runs"])

    row_type = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(
        run, f"row {row_type}, text string, n_words long, runs array<struct<start: long, length: long, period: long>>")
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept], "n_words", "runs")


def run_digests(collapsed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``collapse_runs`` found in each text, in figures and digests.

    n_runs counts the runs. start, length, period and exponent_milli (a thousand times length by
    period) describe the longest run, the first and then shortest in period if several are; they
    are null if there is none. runs_sha256 is a digest of all runs, a line each, and
    collapsed_sha256 one of the words that stay, joined by single spaces.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    space = " \t\n\x0b\f\r"
    words = F.regexp_replace(F.btrim(F.coalesce(text_col, F.lit("")), F.lit(space)), f"[{space}]+", " ")
    best = F.when(F.size("runs") > 0, longest)
    return collapsed.select(id_col, "runs", best.alias("best"), F.sha2(words, 256).alias("collapsed_sha256")).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), "collapsed_sha256")
