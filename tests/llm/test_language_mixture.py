"""Predicted languages on texts held back from learning, and odd texts."""

import random

import numpy as np
from surplus_analytics.llm import language_mixture as lm

# Syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["sch", "ung", "äch", "ber", "zwi"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def model(spark):
    rng = random.Random(1)
    rows = [(lang, text(rng, lang, 50)) for lang in SYLLABLES for _ in range(40)]
    return lm.learn_languages(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))


def test_single_and_mixed_texts(spark):
    rng = random.Random(2)
    rows = [(n, text(rng, lang, size), lang) for n, (lang, size) in enumerate(
        (lang, size) for lang in SYLLABLES for size in (3, 40, 20000) for _ in range(5))]
    rows += [(100, text(rng, "aa", 300) + " " + text(rng, "bb", 100), "mixed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = lm.predict_languages(docs, model(spark))
    assert found.columns == ["doc_id", "text", "lang_pred", "score", "lang_shares"]
    for r in found.collect():
        expected = rows[min(r.doc_id, len(rows) - 1)][2]
        if expected == "mixed":
            assert r.lang_pred == "aa" and abs(r.score - 0.75) < 0.03 and set(r.lang_shares) == {"aa", "bb"}
        else:
            assert (r.lang_pred, r.score, set(r.lang_shares)) == (expected, 1.0, {expected})


def test_texts_without_letters_and_empty_tables(spark):
    rows = [(1, None), (2, ""), (3, "12 ... 7\n"), (4, "½ €"), (5, "kato")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in lm.predict_languages(docs, model(spark)).collect()}
    assert found == {**{n: ("und", 0.0) for n in range(1, 5)}, 5: ("aa", 1.0)}
    untaught = lm.learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in lm.predict_languages(docs, untaught).collect()} == {"und"}
    assert lm.predict_languages(docs.limit(0), model(spark)).count() == 0


def test_shares_fit_known_proportions():
    rng = np.random.RandomState(1)
    likelihoods = np.full((1000, 3), -20.0)
    likelihoods[np.arange(1000), rng.choice(3, 1000, p=[0.7, 0.3, 0])] = 0
    shares = lm.language_shares(likelihoods, np.array([0, 1000]))[0]
    assert np.allclose(shares, [0.7, 0.3, 0], atol=0.05) and shares[2] == 0


def test_copies_of_a_text_count_once(spark):
    rows = [(f"text {n} {'ab' * n}", "xx") for n in range(20)] + [("other words", "yy")]
    learn = lambda r: lm.learn_languages(spark.createDataFrame(r, "text string, lang string"))
    once, often = learn(rows), learn(rows + rows[:1] * 500)
    assert once.languages == often.languages == ["xx", "yy"]
    assert (once.weights == often.weights).all()
