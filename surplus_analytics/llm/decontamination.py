"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of some words of a short window, chosen by a fixed mask. Words that the mask
skips may differ, so copies with replaced words are still found. Around each seed that document
and benchmark share, the aligned words are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table

# 1: the word counts, 0: it may differ. Any three replaced words in 15, or four in 20, leave at
# least one seed of these masks whole.
MASKS = ("110101", "1010011")
SHORTEST = min(map(len, MASKS))
# Items shorter than a mask have masks of their own: one half each if a word may differ, else all words.
SHORT_MASKS = {1: ("1",), 2: ("11",), 3: ("111",), 4: ("1111",), 5: ("11000", "00111"), 6: ("111000", "000111")}
# Aligned words that are compared around a seed, and the share that has to be equal.
OVERLAP_WORDS = 20
MIN_EQUAL = 0.8
# Benchmark seeds that are broadcast at a time, about 200 bytes each.
BLOCK_SEEDS = 200_000


# Scripts written without spaces: Thai and Lao, Burmese, Khmer, Japanese kana, and Chinese signs.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
WORD = rf"[\p{{L}}\p{{N}}&&[{UNSPACED}]]|[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+"


def word_codes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, without regard to case.

    In scripts without spaces, each letter counts as a word.
    """
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), lambda w: F.xxhash64(w))


def _seeds(codes: Column, at: Column, masks: tuple[str, ...]) -> Column:
    """The seeds of all ``masks`` that fit between word ``at`` and the end."""
    found = []
    for mask in masks:
        words = [F.get(codes, at + k) for k, flag in enumerate(mask) if flag == "1"]
        found.append(F.when(at + len(mask) <= F.size(codes), F.xxhash64(F.lit(mask), *words)))
    return F.array(*found)


def benchmark_seeds(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(seed, item, lead, overlap) for every word and mask of the benchmark.

    overlap holds the item's words around the seed, and lead the number of them before it.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_codes(F.col(text_col)).alias("codes")).where("size(codes) > 0")
    at = items.select("item", "codes", F.posexplode("codes").alias("at", "code"))
    size = F.least(F.size("codes"), F.lit(OVERLAP_WORDS))
    first = F.greatest(F.lit(0), F.least(F.col("at") + (SHORTEST - OVERLAP_WORDS) // 2, F.size("codes") - size))
    seeds = _seeds(F.col("codes"), F.col("at"), MASKS)
    for length, masks in SHORT_MASKS.items():
        seeds = F.when(F.size("codes") == length, _seeds(F.col("codes"), F.col("at"), masks)).otherwise(seeds)
    return at.select(
        F.explode(seeds).alias("seed"), "item",
        (F.col("at") - first).alias("lead"), F.slice("codes", first + 1, size).alias("overlap"),
    ).where("seed is not null").distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id_col, item_col, first_word, equal_words, overlap_words): benchmark items that texts repeat.

    An item counts as repeated if at least MIN_EQUAL of OVERLAP_WORDS aligned words are equal, or
    of all its words if it has fewer. first_word is where the closest overlap begins in the text,
    counted in words from 0. Null and empty texts repeat nothing, and nothing repeats an item without
    words. Rows that share an id, null included, count as one text.
    """
    seeds = benchmark_seeds(benchmark, item_col, item_text_col)
    blocks = 1 + seeds.count() // BLOCK_SEEDS
    # Texts only need the masks for short items if there are such items.
    short = benchmark.select(F.size(word_codes(F.col(item_text_col))).alias("n")).where(F.col("n").between(1, max(SHORT_MASKS)))
    lengths = sorted(r.n for r in short.distinct().collect())
    masks = (*MASKS, *[mask for n in lengths for mask in SHORT_MASKS[n]])
    codes = docs.select(F.col(id_col).alias("doc"), word_codes(F.col(text_col)).alias("codes"))
    last = F.greatest(F.lit(0), F.size("codes") - min(map(len, masks)))
    at = codes.select("doc", "codes", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    at = at.select("doc", "codes", "at", F.explode(_seeds(F.col("codes"), F.col("at"), masks)).alias("seed"))

    def hits(block: int) -> DataFrame:
        own = seeds.where(F.pmod("seed", F.lit(blocks)) == block)
        first = F.col("at") - F.col("lead")
        missing = F.greatest(F.lit(0), -first)
        size = F.size("overlap")
        # Each block of seeds is bounded by BLOCK_SEEDS; a larger benchmark takes more blocks.
        aligned = at.join(F.broadcast(own), "seed").select(
            "doc", "item", first.alias("first"), size.alias("size"),
            F.slice("codes", first + missing + 1, size).alias("text"), F.slice("overlap", missing + 1, size).alias("overlap"))
        equal = F.size(F.filter(F.zip_with("text", "overlap", lambda a, b: a == b), lambda x: x))
        # As a generated column, the count stays out of the join's condition and so out of its
        # generated code, which is compiled well only while it is small.
        return aligned.select("doc", "item", "first", "size", F.explode(F.array(equal)).alias("equal"))

    found = reduce(DataFrame.union, map(hits, range(blocks))).where(F.col("equal") >= F.col("size") * MIN_EQUAL)
    best = found.groupBy("doc", "item").agg(
        F.max(F.struct(F.col("equal") / F.col("size"), -F.col("first"), "equal", "size")).alias("best"))
    return best.select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col),
        F.greatest(F.lit(0), -F.col("best.col2")).alias("first_word"),
        F.col("best.equal").alias("equal_words"), F.col("best.size").alias("overlap_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text repeats no benchmark item."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    found = benchmark_overlaps(rows.select("key", "text"), benchmark, "key").select("key").distinct()
    return rows.drop("text").join(found, "key", "left_anti").select([F.col("row")[c].alias(c) for c in docs.columns])


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats."""
    return benchmark_overlaps(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
