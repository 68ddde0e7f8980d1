"""Languages of documents, as a mixture inferred from n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, fold
from .words import text_chunks, word_spans

# Texts that a language is learned from; they are picked by a hash of the text.
TRAINING_TEXTS = 3000
UNDETERMINED = "und"

BUCKET_BITS = 16
NGRAM_BYTES = 4
# Words that are taken to be in one language.
UNIT_WORDS = 4
ROUNDS = 12

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_signs = np.where(_LETTERS, np.arange(256), 0x20).astype(np.uint32)


def _ngram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte but the last few."""
    signs = _signs[data]
    code = np.zeros(max(0, len(signs) - NGRAM_BYTES + 1), np.uint32)
    for k in range(NGRAM_BYTES):
        code = code * np.uint32(257) + signs[k : k + len(code)]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and the log-likelihood of each n-gram bucket in them."""

    languages: list[str]
    weights: np.ndarray


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Count n-grams of up to about ``training_texts`` different texts of every language in ``lang_col``.

    Copies of a text count once, so a common one does not outweigh the others. Rows with a null text
    or language are left out.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    code = F.xxhash64("text")
    # There are as many counts as languages, so they can go through the driver.
    sizes = known.select("lang", code.alias("code")).distinct().groupBy("lang").count().collect()
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r[0], (training_texts << 30) // r[1])] or [F.lit(""), F.lit(0)])
    picked = known.where(F.pmod(code, F.lit(1 << 30)) < shares[F.col("lang")]).distinct()

    def count(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.full(1 << BUCKET_BITS, 0.5)
        for _, _, data, _ in text_chunks(pa.array(group["text"], pa.large_string())):
            counts += np.bincount(_ngram_buckets(data), minlength=len(counts))
        return pd.DataFrame({"lang": group["lang"][:1], "weights": [np.log(counts / counts.sum()).astype("<f4").tobytes()]})

    lowered = picked.select("lang", F.lower("text").alias("text"))
    rows = sorted(lowered.groupBy("lang").applyInPandas(count, "lang string, weights binary").collect())
    weights = np.array([np.frombuffer(r.weights, "<f4") for r in rows]).reshape(len(rows), 1 << BUCKET_BITS)
    return LanguageModel([r.lang for r in rows], np.ascontiguousarray(weights.T))


def _unit_likelihoods(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each run of words in each language, and the first run of each text."""
    starts, _, first = word_spans(data, bounds, _LETTERS)
    place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    units = np.flatnonzero(place % UNIT_WORDS == 0)
    if not len(units):
        return np.empty((0, weights.shape[1])), np.zeros(len(bounds), int)
    grams = np.zeros((len(data), weights.shape[1]), np.float32)
    buckets = _ngram_buckets(data)
    grams[: len(buckets)] = weights[buckets]
    for k in range(1, NGRAM_BYTES):  # n-grams that reach into the next text
        grams[np.maximum(bounds[1:] - k, 0)[bounds[1:] > bounds[:-1]]] = 0
    return np.add.reduceat(grams, starts[units], axis=0).astype(np.float64), np.searchsorted(units, first)


def mixture(likelihoods: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, by expectation-maximisation, and the fit.

    ``first`` holds the first row of each text in ``likelihoods``, and the total; every text has
    rows.
    """
    top = likelihoods.max(axis=1)
    scaled = np.exp(likelihoods - top[:, None])
    sizes = np.diff(first)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = scaled * np.repeat(shares, sizes, axis=0)
        parts /= parts.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(parts, first[:-1], axis=0) / sizes[:, None]
    total = (scaled * np.repeat(shares, sizes, axis=0)).sum(axis=1) + 1e-300
    return shares, np.add.reduceat(np.log(total) + top, first[:-1])


def language_shares(likelihoods: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages that each text is best explained by.

    Starting from all languages, the one with the smallest share goes for as long as the fit,
    less half the logarithm of the text's length for each language, does not get worse.
    """
    penalty = 0.5 * np.log(np.diff(first) + 1)
    allowed = np.ones((len(first) - 1, likelihoods.shape[1]), bool)
    shares, fit = mixture(likelihoods, first, allowed)
    open_ = np.arange(len(shares))
    while len(open_ := open_[allowed[open_].sum(axis=1) > 1]):
        rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in open_])
        fewer = allowed[open_]
        fewer[np.arange(len(open_)), np.where(fewer, shares[open_], 2).argmin(axis=1)] = False
        starts = np.concatenate([[0], np.cumsum(np.diff(first)[open_])])
        new_shares, new_fit = mixture(likelihoods[rows], starts, fewer)
        better = new_fit + penalty[open_] >= fit[open_]
        open_, fewer, new_shares, new_fit = (x[better] for x in (open_, fewer, new_shares, new_fit))
        allowed[open_], shares[open_], fit[open_] = fewer, new_shares, new_fit
    return shares


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) with lang_pred, score and lang_shares.

    lang_pred is the language with the largest share of the text and score that share;
    lang_shares maps every language found in the text to its share. A null text or one without a
    letter is ``und`` with score 0, as is every text if the model knows no language. Columns with
    these three names are replaced.
    """
    keep = [c for c in keep or docs.columns if c not in ("lang_pred", "score", "lang_shares")]
    languages, weights = model.languages, model.weights
    rows = docs.select(
        F.lower(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"),
        F.struct(*keep).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[dict] = [{}] * len(batch)
            letters = batch.column(1).to_numpy(zero_copy_only=False)
            for row, end, data, bounds in text_chunks(batch.column(0), (1 << 22) // max(4, len(languages))):
                if not languages:
                    break
                likelihoods, first = _unit_likelihoods(data, bounds, weights)
                full = np.flatnonzero(np.diff(first))
                if len(full):
                    shares = language_shares(likelihoods, np.append(first[full], len(likelihoods)))
                    for k, own in zip(full, shares):
                        if letters[row + k]:
                            found[row + k] = {languages[n]: float(own[n]) for n in np.argsort(-own, kind="stable") if own[n] > 0}
            best = [next(iter(x.items()), (UNDETERMINED, 0.0)) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array([b[0] for b in best], pa.string()),
                 pa.array([min(1.0, b[1]) for b in best], pa.float64()),
                 pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64()))],
                names=["row", "lang_pred", "score", "lang_shares"])

    row_type = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(run, f"row {row_type}, lang_pred string, score double, lang_shares map<string, double>")
    return out.select(*[F.col("row")[c].alias(c) for c in keep], "lang_pred", "score", "lang_shares")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = corpus_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = learn_languages(docs.where("not held_out"))
    return predict_languages(docs, model, keep=["doc_id", "held_out"])
