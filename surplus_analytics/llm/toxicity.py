"""Toxicity scores from a sparse logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import labelled_texts
from .storage import corpus_table, fold
from .words import ALNUM_BYTES, mixed, text_chunks, word_hashes, word_spans

# Labelled texts that the model is fitted on; they are picked by a hash of their id.
TRAINING_TEXTS = 12_000
ROUNDS = 12

# Follow-the-regularised-leader: step size and its damping, and the two penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 5.0, 0.01


def ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word, pair of neighbours, and pair with one word between."""
    begins, ends, first = word_spans(data, bounds, ALNUM_BYTES)
    words = word_hashes(data, begins, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    texts, found = [text], [words]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        texts.append(text[:-gap][same])
        found.append(mixed(words[:-gap] * np.uint64(2 * gap + 1) + (words[gap:] ^ np.uint64(gap)))[same])
    return np.concatenate(texts), np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the n-grams with a weight, in ascending order, their weights, and the base rate."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic; an n-gram counts once, however often it occurs."""
        total = np.full(len(texts), self.bias)
        low = np.uint64(0xFFFF)
        known = np.zeros(1 << 16, bool)
        known[self.hashes & low] = True
        for row, _, data, bounds in text_chunks(texts):
            if not len(self.hashes):
                break
            text, grams = ngrams(data, bounds)
            maybe = known[grams & low]
            text, grams = text[maybe], grams[maybe]
            at = np.minimum(np.searchsorted(self.hashes, grams), len(self.hashes) - 1)
            hit = self.hashes[at] == grams
            pairs = np.unique(text[hit] * len(self.hashes) + at[hit])
            np.add.at(total, row + pairs // len(self.hashes), self.weights[pairs % len(self.hashes)])
        return 1 / (1 + np.exp(-total))


def fit(batches: Iterable[tuple[pa.Array, np.ndarray]]) -> ToxicityModel:
    """Fit the model to texts and their 0/1 labels, in the order given.

    All n-grams take part; the penalty L1 leaves those without a weight that tell little.
    """
    batches = list(batches)
    texts: list[np.ndarray] = []
    for column, _ in batches:
        for _, _, data, bounds in text_chunks(column):
            text, grams = ngrams(data, bounds)
            parts = np.split(grams[np.argsort(text, kind="stable")], np.cumsum(np.bincount(text, minlength=len(bounds) - 1))[:-1])
            texts += map(np.unique, parts)
    labels = np.concatenate([y for _, y in batches]) if batches else np.empty(0)
    if not len(labels):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)

    hashes, ids = np.unique(np.concatenate(texts), return_inverse=True)
    rows = np.split(ids, np.cumsum([len(t) for t in texts])[:-1])
    z, n = np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1)
    l1 = np.append(np.full(len(hashes), L1), 0.0)  # the last weight is the bias

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(ROUNDS):
        for own, label in zip(rows, labels):
            at = np.append(own, len(hashes))
            w = weights(at)
            gradient = 1 / (1 + np.exp(-w.sum())) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    found = weights(np.arange(len(hashes) + 1))
    used = np.flatnonzero(found[:-1])
    return ToxicityModel(hashes[used], found[used], float(found[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model to about ``training_texts`` of the texts with a label, or to all if fewer.

    The fit runs in one task, which this bound keeps small. Rows with a null id, text or label
    are left out.
    """
    picked = labelled_texts(docs, labels, label_col, training_texts, id_col, text_col).withColumn("text", F.lower("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit((b.column(1), b.column(2).to_numpy()) for b in batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()], pa.binary()) for x in (model.hashes, model.weights, np.float64(model.bias))],
            names=["hashes", "weights", "bias"])

    found = picked.repartition(1).sortWithinPartitions("place", "text", "label").mapInArrow(
        run, "hashes binary, weights binary, bias binary").first()
    if found is None:
        return fit([])
    return ToxicityModel(
        np.frombuffer(found.hashes, np.uint64), np.frombuffer(found.weights), float(np.frombuffer(found.bias)[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7,
                   keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) with score and predicted.

    score is the probability that the text is toxic, and predicted is 1 from ``threshold`` on.
    Null and empty texts get the score of a text without any known n-gram. Columns with these two
    names are replaced.
    """
    keep = [c for c in keep or docs.columns if c not in ("score", "predicted")]
    rows = docs.select(F.lower(text_col).alias("text"), F.struct(*keep).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(model.scores(batch.column(0)))], names=["row", "score"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row_type}, score double").select(
        *[F.col("row")[c].alias(c) for c in keep], "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of those with a label."""
    docs = corpus_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = learn_toxicity(docs.where("not held_out"), corpus_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1))
    return score_toxicity(docs, model, keep=["doc_id", "held_out"])
