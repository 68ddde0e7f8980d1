"""Removal of passages that repeat anywhere in a corpus.

A passage counts as repeated if a window of ``window`` consecutive words starts more than once.
Repeats are found in three steps, none of which compares documents with each other:

1. Each window is named by an anchor, the smallest hash of the short word runs inside it. Equal
   windows have equal anchors. Neighbouring windows with one anchor form a segment.
2. Anchors that occur once are dropped, unless a window repeats inside their segment, as in a
   word said over and over. Segments that occur as a whole more than once are repeated as a whole.
3. What is left are segments that may share some windows. They are dealt by anchor to reference
   shards of bounded size. Each shard gets a suffix automaton, and its segments stream through
   it for the number of times that each window occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, stored
from .suffix_automaton import SuffixAutomaton
from .words import mixed, sequence_hashes, sequence_sums, text_chunks, word_hashes, word_spans

WINDOW_WORDS = 35
# Segments in one reference shard. An anchor with more segments than this has its windows dealt
# to the shards one by one.
SHARD_SEGMENTS = 2000

KEYS = ["key_a", "key_b"]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with a 128-bit key of id and text; rows that share it are exact repeats."""
    return docs.withColumn("key_a", F.xxhash64(id_col, text_col)).withColumn(
        "key_b", F.xxhash64(text_col, F.lit(1), id_col))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def segments(docs: DataFrame, window: int) -> DataFrame:
    """(key_a, key_b, start, windows, anchor, segment, periodic): neighbouring windows with one anchor.

    periodic tells that a window occurs more than once in the segment.
    """
    short = max(1, window // 3)
    most = window - short + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in text_chunks(batch.column(2)):
                begins, ends, first = word_spans(data, bounds)
                if len(begins) < window:
                    continue
                sums = sequence_sums(word_hashes(data, begins, ends))
                runs = np.arange(len(begins) - short + 1)
                anchors = sliding_min(sequence_hashes(sums, runs, runs + short), most)
                last = np.repeat(first[1:], np.diff(first))[: len(anchors)]
                at = np.flatnonzero(np.arange(len(anchors)) + window <= last)
                if not len(at):
                    continue
                anchors = anchors[at]
                fresh = np.ones(len(at), bool)
                fresh[1:] = (np.diff(at) != 1) | (anchors[1:] != anchors[:-1])
                place = np.arange(len(at))
                fresh |= (place - np.maximum.accumulate(np.where(fresh, place, 0))) % most == 0
                cut = np.flatnonzero(fresh)
                windows = np.diff(np.append(cut, len(at)))
                start = at[cut]
                doc = np.searchsorted(first, start, "right") - 1
                keys = [batch.column(k).to_numpy()[row + doc] for k in (0, 1)]
                hashes = sequence_hashes(sums, start, start + windows + window - 1)
                each = sequence_hashes(sums, at, at + window)
                owner = np.repeat(np.arange(len(cut)), windows)
                periodic = np.zeros(len(cut), bool)
                for apart in range(1, min(most, len(at))):
                    same = np.flatnonzero(each[apart:] == each[:-apart])
                    periodic[owner[same[owner[same] == owner[same + apart]]]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (*keys, (start - first[doc]).astype(np.int32), windows.astype(np.int32),
                                           anchors[cut].view(np.int64), hashes.view(np.int64), periodic)],
                    names=[*KEYS, "start", "windows", "anchor", "segment", "periodic"])

    return docs.select(*KEYS, "text").mapInArrow(
        run, "key_a long, key_b long, start int, windows int, anchor long, segment long, periodic boolean")


def _sample_words(picked: DataFrame, window: int, shards: int) -> DataFrame:
    """The words of the picked segments of each text, as hashes, with the shard they go to."""
    shards = np.uint64(shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            for row, end, data, bounds in text_chunks(batch.column(0)):
                begins, ends, first = word_spans(data, bounds)
                hashes = word_hashes(data, begins, ends)
                sums = sequence_sums(hashes)
                out = []
                for k in range(row, end):
                    for s in lists[k].as_py():
                        at = first[k - row] + s["start"]
                        if s["alone"]:
                            places = np.arange(at, at + s["windows"])
                            dealt = sequence_hashes(sums, places, places + window) % shards
                            out += [(int(g), s["anchor"], s["segment"], s["copies"], n, hashes[p : p + window].tobytes())
                                    for n, (g, p) in enumerate(zip(dealt, places))]
                        else:
                            shard = mixed(np.array([s["anchor"]]).view(np.uint64))[0] % shards
                            words = hashes[at : at + s["windows"] + window - 1]
                            out.append((int(shard), s["anchor"], s["segment"], s["copies"], 0, words.tobytes()))
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                        names=["shard", "anchor", "segment", "copies", "first", "words"])

    # The row is not needed here. With it, the shuffled texts are the same as in the join that cuts
    # the passages out, so Spark shuffles them once.
    return picked.select("text", "picked", "row").mapInArrow(
        run, "shard long, anchor long, segment long, copies long, first int, words binary")


def _shared_windows(window: int):
    """For the segments of a shard: which of their windows occur more than once."""

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        automaton = SuffixAutomaton()
        texts = [np.frombuffer(w, np.uint64).tolist() for w in shard["words"]]
        for words, copies in zip(texts, shard["copies"]):
            automaton.add(words, copies)
        automaton.finish()
        found = [
            (anchor, segment, first + n)
            for words, copies, anchor, segment, first in zip(
                texts, shard["copies"], shard["anchor"], shard["segment"], shard["first"])
            if copies == 1
            for n, times in enumerate(automaton.occurrences(words, window))
            if times > 1
        ]
        return pd.DataFrame(found, columns=["anchor", "segment", "offset"])

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(key_a, key_b, spans) for texts with repeated windows; a span is (first word, word after).

    ``docs`` has columns row, text, key_a and key_b.
    """
    found = stored(segments(docs, window), "segments")
    # Stored before the join, so that Spark can split the rows of an anchor that is very common.
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"))
    anchors = stored(anchors.where("n > 1 or periodic").select("anchor"), "anchors")
    found = stored(found.join(anchors, "anchor"), "repeated_anchors")

    distinct = found.groupBy("anchor", "segment", "windows").agg(
        F.count("*").alias("copies"), F.max("periodic").alias("periodic"),
        F.min(F.struct(*KEYS, "start")).alias("sample"))
    distinct = stored(distinct, "distinct_segments")
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least"), F.max("periodic").alias("periodic")).where(
        "least = 1 and (n > 1 or periodic)").select("anchor", (F.col("n") > SHARD_SEGMENTS).alias("alone"))
    unsure = distinct.join(shared, "anchor")
    shards = 1 + distinct.where("copies = 1").count() // SHARD_SEGMENTS
    picked = unsure.groupBy(*[F.col(f"sample.{k}").alias(k) for k in KEYS]).agg(
        F.collect_list(F.struct("sample.start", "windows", "anchor", "segment", "copies", "alone")).alias("picked"))
    words = _sample_words(docs.join(picked, KEYS), window, shards)
    partly = words.groupBy("shard").applyInPandas(
        _shared_windows(window), "anchor long, segment long, offset int")

    span = lambda first, after: F.struct(first.cast("int").alias("first"), after.cast("int").alias("after"))
    partly = partly.groupBy("anchor", "segment").agg(
        F.collect_set(span(F.col("offset"), F.col("offset") + window)).alias("spans"))
    wholly = distinct.where("copies > 1").select(
        "anchor", "segment", F.array(span(F.lit(0), F.col("windows") + (window - 1))).alias("spans"))
    moved = F.transform("spans", lambda s: span(s["first"] + F.col("start"), s["after"] + F.col("start")))
    spans = found.join(partly.union(wholly), ["anchor", "segment"]).select(*KEYS, moved.alias("spans"))
    return spans.groupBy(*KEYS).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _cut(data: np.ndarray, spans: list[dict]) -> tuple[bytes, int, int]:
    """The text without the words of the spans, its number of words before, and of those removed.

    White space goes with the word before it, so the words that stay are kept apart.
    """
    begins, _, _ = word_spans(data, np.array([0, len(data)]))
    edges = np.zeros(len(begins) + 1, np.int32)
    np.add.at(edges, [s["first"] for s in spans], 1)
    np.add.at(edges, [s["after"] for s in spans], -1)
    covered = np.cumsum(edges[:-1]) > 0
    if not covered.any():
        return data.tobytes(), len(begins), 0
    stays = np.repeat(np.append(True, ~covered), np.diff(np.concatenate([[0], begins, [len(data)]])))
    return data[stays].tobytes(), len(begins), int(covered.sum())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every word cut out that lies in a repeated window, each copy included.

    Adds n_words and n_removed, the words of the given text and those cut out; columns of these
    names are replaced. Words are runs of bytes other than the six ASCII white-space characters.
    Repeats are judged on the given texts, not on what is left of them. Rows that repeat each
    other count as separate texts. A null text stays null and counts as having no words.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(F.struct(*[c for c in kept if c != text_col]).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    rows = _keyed(rows, "id", "text").drop("id")
    joined = rows.join(repeated_spans(rows, window), KEYS, "left").select("row", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for row, end, data, bounds in text_chunks(batch.column(1)):
                _, _, first = word_spans(data, bounds)
                for k in range(row, end):
                    spans = batch.column(2)[k].as_py()
                    a, b = bounds[k - row], bounds[k - row + 1]
                    text, words, removed = _cut(data[a:b], spans) if spans else (
                        data[a:b].tobytes(), int(first[k - row + 1] - first[k - row]), 0)
                    texts.append(text if batch.column(1)[k].is_valid else None)
                    counts.append((words, removed))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array([w for w, _ in counts], pa.int64()), pa.array([r for _, r in counts], pa.int64())],
                names=["row", "text", "n_words", "n_removed"])

    row_type = rows.schema["row"].dataType.simpleString()
    cut = joined.mapInArrow(run, f"row {row_type}, text string, n_words long, n_removed long")
    return cut.select(
        *[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept], "n_words", "n_removed")


def document_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the words that stay."""
    cut = remove_repeated_passages(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    space = " \t\n\x0b\f\r"
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(space)), f"[{space}]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
