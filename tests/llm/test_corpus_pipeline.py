"""What each stage of the corpus pipeline keeps, cuts and returns. All texts are made up."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, n_chars int, found string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["sch", "ung", "bel", "ber", "zwi"]}


def words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.choice([2, 3, 4]))) for _ in range(n)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, len(t or ""), "x") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def plain():
    rng = random.Random(5)
    return [(n, " ".join(words(rng, lang, 120)), lang) for n in range(60) for lang in [["aa", "bb"][n % 2]]]


def test_languages(spark, plain):
    rng = random.Random(6)
    unnamed = " ".join(words(rng, "bb", 100))
    rows = [*plain, (100, None, "aa"), (101, "", "aa"), (102, "12 34 ...", None), (103, unnamed, None), (103, unnamed, None)]
    docs = documents(spark, rows)
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in found.collect()) == sorted([*((i, lang) for i, _, lang in plain), (103, "bb"), (103, "bb")])
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_near_duplicates(spark, plain):
    near = plain[1][1] + " once more"
    docs = documents(spark, [*plain, (200, plain[0][1], "aa"), (201, near, "bb")])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = {r.doc_id for r in found.collect()}
    assert found.columns == docs.columns and found.count() == len(kept) == len(plain)
    assert len(kept & {0, 200}) == 1 and kept >= {n for n in range(2, 60)}


def test_repeated_passages(spark, plain):
    rng = random.Random(8)
    passage = " ".join(words(rng, "aa", 60))
    docs = documents(spark, [*plain, (300, f"one {passage} two", "aa"), (301, f"{passage} three", "aa"), (302, None, None)])
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    rows = {r.doc_id: (r.text, r.n_chars) for r in found.collect()}
    assert rows == {i: (t, len(t)) for i, t, _ in plain} | {300: ("one two", 7), 301: ("three", 5), 302: (None, None)}


def test_benchmark_leaks_and_packing(spark, plain, tmp_path):
    rng = random.Random(9)
    item = " ".join(words(rng, "bb", 30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [*plain, (400, f"so {item} then", "bb"), (401, None, None)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(60), 401]

    packed = corpus_pipeline.pack_sequences(spark, kept, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(60), 401}
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 1024 and len(filled) <= 1.1 * sum(filled.values()) / 1024 + 1
