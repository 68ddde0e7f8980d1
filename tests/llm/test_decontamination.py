"""Benchmark passages planted in made-up documents, whole, altered and partial."""

import random

from surplus_analytics.llm import decontamination


def made_up_rows():
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    items = [(n, words(rng.choice([15, 30, 60]))) for n in range(30)]
    docs, expected = [], set()

    def plant(passage, item=None):
        docs.append((len(docs), " ".join([*words(rng.randrange(80)), *passage, *words(rng.randrange(80))])))
        if item is not None:
            expected.add((len(docs) - 1, item))

    for n, item in items:
        plant(item, n)
        plant([w.upper() + "," for w in item], n)
        changed = [words(1)[0] if k % 8 == 5 else w for k, w in enumerate(item)]
        plant(changed, n)
        plant(item[:7])
        plant([w for k, w in enumerate(item) if k % 3])
        if len(item) > 25:
            plant(item[5:27], n)
        docs.append((len(docs), " ".join(item)))
        expected.add((len(docs) - 1, n))
    return items, docs, expected


def test_altered_and_partial_copies_are_found(spark, monkeypatch):
    items, rows, expected = made_up_rows()
    benchmark = spark.createDataFrame(
        [*((n, " ".join(w)) for n, w in items), (90, None), (91, ""), (92, "...")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(*r, 1) for r in rows] + [(900, None, 1), (901, "", 1), (902, "...", 1), (903, "one two", 1), (904, "a b c d", 1)],
        "doc_id long, text string, found long")
    found = decontamination.benchmark_overlaps(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert found.count() == len(expected)

    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in expected}

    monkeypatch.setattr(decontamination, "BLOCK_SEEDS", 2000)
    found = decontamination.benchmark_overlaps(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_items_of_every_length(spark):
    """Items of 1 to 30 made-up words with one word replaced, against a comparison at every place."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("klmnopqrst", k=6))
    items = {n: [word() for _ in range(n)] for n in range(1, 31)}
    rows = []
    for own in items.values():
        for k in [None, *rng.sample(range(len(own)), min(6, len(own)))]:
            changed = [word() if n == k else w for n, w in enumerate(own)]
            rows.append((len(rows), [*(word() for _ in range(rng.randrange(5))), *changed, word()]))
    expected = set()
    for doc, text in rows:
        for item, own in items.items():
            size = min(len(own), 20)
            if any(sum(a == b for a, b in zip(text[at:], own[first : first + size])) >= 0.8 * size
                   for first in range(len(own) - size + 1) for at in range(len(text))):
                expected.add((doc, item))
    assert len(expected) > 150
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)


def test_scripts_without_spaces(spark):
    item = "今天天气很好我们一起去公园散步吧"
    docs = spark.createDataFrame([(1, f"他说:{item},然后走了"), (2, "今天我们走了"), (3, item[:5] + "不" + item[6:])], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.equal_words) for r in found) == [(1, 2, 16), (3, 0, 15)]


def test_plan_stays_native(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    plan = decontamination.benchmark_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text and "Cartesian" not in text


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    item = some.withColumnRenamed("doc_id", "item_id")
    assert decontamination.benchmark_overlaps(none, item).count() == 0
    assert decontamination.benchmark_overlaps(some, item.limit(0)).count() == 0
    assert decontamination.drop_contaminated(some, item.limit(0)).count() == 1
