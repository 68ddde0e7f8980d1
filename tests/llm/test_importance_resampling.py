"""Draws towards a target corpus compared with a plain computation. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from surplus_analytics.llm import importance_resampling


def runs(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [crc32(b" ".join(words[i : i + n])) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_result(rows, target, percent):
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(runs(text)[1])
    for text in target:
        t.update(runs(text)[1])
    total, target_total = s.total() + 10000, t.total() + 10000
    found = []
    for i, text in rows:
        words, own = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * target_total))) for b in own)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found.append((words, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in found if r[0] >= 20), key=lambda r: (-r[4], -1 if r[1] is None else r[1]))
    ranks = {}
    for n, r in enumerate(order[: len(order) * percent // 100], 1):
        ranks.setdefault(r, []).append(n)
    return sorted(((*r[1:], ranks[r].pop() if ranks.get(r) else None) for r in found), key=str)


def made_up_rows(n):
    rng = random.Random(n)
    vocabulary = ["the", "Food", "É", "bank,", "a-b", "x" * 50] + [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for k in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "?! "), (None, "food bank " * 30), (n + 3, "food " * 5000)] + rows[:20]


def test_equals_a_plain_computation(spark):
    target = ["the food bank", "Food w1 w2 w3", None, "food food"]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for n, percent in ((400, 5), (400, 100), (60, 33)):
        rows = made_up_rows(n)
        docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, rank string")
        found = importance_resampling.resample(docs, items, percent=percent)
        assert found.columns == ["doc_id", "text", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, found.drop("text").collect()), key=str) == plain_result(rows, target, percent)


def test_bracket_widens_for_tied_scores(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, 7, id % 11) as score", "id")
    rows = rows.selectExpr("score", "struct(-score as order, id) as key").cache()
    order = sorted((-(7 if i % 3 == 0 else i % 11), i) for i in range(5000))
    for drawn in (1, 250, 2500, 4999, 5000):
        assert tuple(importance_resampling.last_drawn(rows, drawn, 5000)) == order[drawn - 1]


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "too short"), (2, None)], "doc_id long, text string")
    assert {r.rank for r in importance_resampling.resample(docs, docs).collect()} == {None}
    assert importance_resampling.resample(docs.limit(0), docs.limit(0)).count() == 0
