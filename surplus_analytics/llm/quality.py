"""Quality scores by a vote of the nearest labelled texts.

Junk shows in how a text is written more than in what it says. So a text's terms are the shapes of
its words (``Ab,`` and ``Cd,`` are alike), pairs of neighbouring shapes, and whether each run of
three words was there before. Terms are weighted by how few texts have them and projected onto the
main axes of a labelled sample, its latent-semantic space. A text's neighbours are the sample's
texts with the largest cosine there, all of which are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import labelled_texts
from .storage import corpus_table, fold
from .words import mixed, sequence_hashes, sequence_sums, text_chunks, word_hashes, word_spans

# Labelled texts that are kept to vote; they are picked by a hash of their id.
TRAINING_TEXTS = 8_000
NEIGHBOURS = 15
TERMS = 4096
AXES = 16
# Texts compared with the sample at once.
BLOCK_TEXTS = 512

# Letters are alike within each case, and so are digits; every other sign stands for itself.
SHAPES = np.array([ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper()
                   else ord("0") if chr(b).isdigit() else b for b in range(256)], np.uint8)


def term_shares(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, share) for the terms of each text; share is the root of the term's part of them."""
    begins, ends, first = word_spans(data, bounds)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    shapes = SHAPES[data]
    kept = np.append(True, shapes[1:] != shapes[:-1])[: len(data)]
    kept[begins] = True
    at = np.append(0, np.cumsum(kept))
    words = word_hashes(shapes[kept], at[begins], at[ends])
    pairs = np.flatnonzero(text[:-1] == text[1:])
    runs = np.flatnonzero(text[:-2] == text[2:])
    run = sequence_hashes(sequence_sums(word_hashes(data, begins, ends)), runs, runs + 3)
    run = mixed(run ^ mixed(text[runs].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(run)
    seen = np.zeros(len(run), np.uint64)
    seen[order[1:]] = run[order[1:]] == run[order[:-1]]

    texts = np.concatenate([text, text[pairs], text[runs]])
    terms = np.concatenate([words, mixed(words[pairs] * np.uint64(3) + words[pairs + 1]), mixed(seen + np.uint64(1))])
    found, n = np.unique(texts * TERMS + (terms % np.uint64(TERMS)).astype(np.int64), return_counts=True)
    owner = found // TERMS
    return owner, found % TERMS, np.sqrt(n / np.bincount(owner, n)[owner]) if len(n) else np.empty(0)


@dataclass(frozen=True)
class QualityModel:
    """The weighted axes (a row for each term), and the sample's unit vectors with their labels."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The unit vector of each text, or zeros for texts without words."""
        text, term, share = term_shares(data, bounds)
        vectors = np.stack([np.bincount(text, share * axis[term], len(bounds) - 1) for axis in self.axes.T], axis=1)
        return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def scores(self, texts: pa.Array, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 among the nearest texts, each counting as much as it is similar.

        A text with no similar one gets the share of label 1 in the whole sample.
        """
        base = self.labels.mean() if len(self.labels) else 0.5
        found = np.full(len(texts), base)
        nearest = min(neighbours, len(self.labels))
        for row, _, data, bounds in text_chunks(texts):
            vectors = self.place(data, bounds) if nearest else np.empty((0, AXES))
            for start in range(0, len(vectors), BLOCK_TEXTS):
                cosines = vectors[start : start + BLOCK_TEXTS] @ self.vectors.T
                at = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
                weight = np.maximum(np.take_along_axis(cosines, at, axis=1), 0).astype(np.float64)
                total = weight.sum(axis=1)
                voted = np.flatnonzero(total)
                found[row + start + voted] = (weight * self.labels[at]).sum(axis=1)[voted] / total[voted]
        return found


def fit(batches: Iterable[tuple[pa.Array, np.ndarray]]) -> QualityModel:
    """The latent-semantic space of the given texts, with their 0/1 labels."""
    batches = list(batches)
    labels = np.concatenate([y for _, y in batches]).astype(np.float64) if batches else np.empty(0)
    counts = np.zeros((len(labels), TERMS), np.float32)
    done = 0
    for column, _ in batches:
        for row, _, data, bounds in text_chunks(column):
            text, term, share = term_shares(data, bounds)
            counts[done + row + text, term] = share
        done += len(column)
    rarity = np.log(1 + len(labels) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32)
    counts *= rarity
    # Subspace iteration: the axes turn towards those along which the texts differ most.
    axes = np.random.default_rng(1).standard_normal((TERMS, AXES)).astype(np.float32)
    for _ in range(10 if len(labels) else 0):
        axes, _ = np.linalg.qr(counts.T @ (counts @ axes))
    vectors = counts @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return QualityModel(rarity[:, None] * axes, vectors, labels)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Fit the model to about ``training_texts`` of the texts with a label, or to all if fewer.

    The fit runs in one task, which this bound keeps small. Rows with a null id, text or label
    are left out.
    """
    picked = labelled_texts(docs, labels, label_col, training_texts, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit((b.column(1), b.column(2).to_numpy()) for b in batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()], pa.binary()) for x in (model.axes, model.vectors, model.labels)],
            names=["axes", "vectors", "labels"])

    found = picked.repartition(1).sortWithinPartitions("place", "text", "label").mapInArrow(
        run, "axes binary, vectors binary, labels binary").first()
    if found is None:
        return fit([])
    axes, vectors = (np.frombuffer(x, np.float32).reshape(-1, AXES) for x in (found.axes, found.vectors))
    return QualityModel(axes, vectors, np.frombuffer(found.labels))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.7,
                  keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) with score and predicted.

    score runs from 0 to 1, higher for texts nearer to those labelled 1, and predicted is 1 from
    ``threshold`` on. Null and empty texts get the share of label 1 in the sample, or 0.5 if there is
    none. Columns with these two names are replaced.
    """
    keep = [c for c in keep or docs.columns if c not in ("score", "predicted")]
    rows = docs.select(F.col(text_col).alias("text"), F.struct(*keep).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(model.scores(batch.column(0)))], names=["row", "score"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row_type}, score double").select(
        *[F.col("row")[c].alias(c) for c in keep], "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of those with a label."""
    docs = corpus_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = learn_quality(docs.where("not held_out"), corpus_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2))
    return score_quality(docs, model, keep=["doc_id", "held_out"])
