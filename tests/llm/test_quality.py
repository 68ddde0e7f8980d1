"""Quality votes on texts held back from fitting. The texts are made up."""

import random

import numpy as np
import pyarrow as pa
from surplus_analytics.llm import quality


def made_up_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = [f"w{rng.choice('abcdefgh')}{rng.choice('xyz')}{rng.choice('mnopqr')}" for _ in range(rng.randint(20, 200))]
        label = int(rng.random() < 0.7)
        if not label:
            kind = rng.randrange(3)
            if kind == 0:
                words = [w.upper() + "!!" for w in words]
            elif kind == 1:
                words = [x for w in words for x in (w, "|")]
            else:
                words = words[:8] * 20
        rows.append((k, " ".join(words), label))
    return rows


def test_held_out_accuracy(spark):
    train, test = made_up_rows(1, 600), made_up_rows(2, 300)
    docs = spark.createDataFrame(train, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(None, "a | b", 0), (9, None, 1)], docs.schema)
    model = quality.learn_quality(docs.drop("quality").union(odd.drop("quality")), docs.drop("text").union(odd.drop("text")))
    assert len(model.labels) >= 600
    found = quality.score_quality(spark.createDataFrame(test, "doc_id long, text string, score int"), model)
    assert found.columns == ["doc_id", "text", "score", "predicted"]
    rows = found.collect()
    assert np.mean([r.predicted == test[r.doc_id][2] for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_votes_equal_a_plain_count():
    rows = made_up_rows(3, 700)
    model = quality.fit([(pa.array([t for _, t, _ in rows]), np.array([y for _, _, y in rows]))])
    texts = [t for _, t, _ in made_up_rows(4, 600)]
    found = model.scores(pa.array(texts), neighbours=5)
    for text, score in zip(texts[::40], found[::40]):
        data = np.frombuffer(text.encode(), np.uint8)
        own = model.place(data, np.array([0, len(data)]))[0]
        near = sorted(((float(own @ v), y) for v, y in zip(model.vectors, model.labels)), reverse=True)[:5]
        assert abs(score - sum(s * y for s, y in near) / sum(s for s, _ in near)) < 1e-3


def test_odd_texts_get_the_base_score(spark):
    rows = made_up_rows(5, 50)
    model = quality.fit([(pa.array([t for _, t, _ in rows]), np.array([y for _, _, y in rows]))])
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, " \n")], "doc_id long, text string")
    found = quality.score_quality(docs, model).collect()
    assert len(found) == 4 and {round(r.score, 9) for r in found} == {round(float(np.mean([y for _, _, y in rows])), 9)}
    assert quality.score_quality(docs.limit(0), model).count() == 0
    assert 0 <= model.scores(pa.array(["x" * 1_000_000]))[0] <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, quality int")
    model = quality.learn_quality(docs, docs)
    assert model.scores(pa.array(["some text", None])).tolist() == [0.5, 0.5]
