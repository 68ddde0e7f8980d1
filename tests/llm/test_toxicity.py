"""Toxicity scores on texts held back from fitting. The texts and insults are made up."""

import random

import numpy as np
import pyarrow as pa
from surplus_analytics.llm import toxicity


def made_up_rows(seed, n, start=0):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = [rng.choice(["the", "and", "rain", f"w{rng.randrange(3000)}"]) for _ in range(rng.randint(5, 200))]
        label = int(rng.random() < 0.2)
        if label:
            for _ in range(rng.randint(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(["Blorfhead,", "snurk", "zamp you"]))
        elif rng.random() < 0.5:
            words += ["zamp", "the"]  # toxic only when followed by "you"
        rows.append((start + k, " ".join(words), label))
    return rows


def test_held_out_accuracy(spark):
    train, test = made_up_rows(1, 1500), made_up_rows(2, 500)
    docs = spark.createDataFrame(train, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(None, "snurk", 1), (9, None, 1)], docs.schema)
    model = toxicity.learn_toxicity(docs.drop("toxic").union(odd.drop("toxic")), docs.drop("text").union(odd.drop("text")))
    assert 0 < len(model.hashes) < 300
    found = toxicity.score_toxicity(spark.createDataFrame(test, "doc_id long, text string, score int"), model)
    assert found.columns == ["doc_id", "text", "score", "predicted"]
    right = [r.predicted == test[r.doc_id][2] for r in found.collect()]
    assert np.mean(right) > 0.97


def test_weights_equal_a_plain_fit():
    rows = made_up_rows(5, 300)
    z, n = {}, {}
    texts = []
    for _, text, label in rows:
        data = np.frombuffer(text.encode(), np.uint8)
        texts.append((sorted(set(toxicity.ngrams(data, np.array([0, len(data)]))[1].tolist())), label))
    damped = lambda k, l1: 0.0 if abs(z.get(k, 0)) <= l1 else -np.sign(z[k]) * (abs(z[k]) - l1) / (
        (toxicity.BETA + np.sqrt(n[k])) / toxicity.ALPHA + toxicity.L2)
    for _ in range(toxicity.ROUNDS):
        for own, label in texts:
            weights = {k: damped(k, toxicity.L1 if k != "bias" else 0) for k in [*own, "bias"]}
            g = 1 / (1 + np.exp(-sum(weights.values()))) - label
            for k, w in weights.items():
                before = n.get(k, 0.0)
                z[k] = z.get(k, 0.0) + g - (np.sqrt(before + g * g) - np.sqrt(before)) / toxicity.ALPHA * w
                n[k] = before + g * g
    expected = {k: w for k in z if k != "bias" and (w := damped(k, toxicity.L1))}
    model = toxicity.fit([(pa.array([t for _, t, _ in rows]), np.array([y for _, _, y in rows]))])
    assert model.hashes.tolist() == sorted(expected)
    assert np.allclose(model.weights, [expected[k] for k in sorted(expected)]) and abs(model.bias - damped("bias", 0)) < 1e-9


def test_odd_texts_get_the_base_score(spark):
    model = toxicity.ToxicityModel(np.array([5], np.uint64), np.array([3.0]), -2.0)
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "?! ")], "doc_id long, text string")
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 4 and {round(r.score, 6) for r in found} == {0.119203}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs)
    assert model.scores(pa.array(["some text", None])).tolist() == [0.5, 0.5]


def test_repeats_in_a_text_count_once():
    text = toxicity.ngrams(np.frombuffer(b"zamp", np.uint8), np.array([0, 4]))[1]
    model = toxicity.ToxicityModel(text, np.array([2.0]), 0.0)
    once, often = model.scores(pa.array(["zamp", "zamp. zamp zamp"]))
    assert once == often > 0.8
