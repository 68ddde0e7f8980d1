"""Runs of repeated words compared with a search of every period. All texts are made up."""

import hashlib
import random

import numpy as np
from surplus_analytics.llm import periodic_runs


def plain_runs(words, min_length):
    """(start, length, period) by walking along the text once for each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                if k - start >= period and k + period - start >= min_length:
                    found.setdefault((start, k + period - start), period)
                start = k + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return [w for k, w in enumerate(words) if k not in gone]


def test_equals_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(400):
        words = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randrange(40))]
        words += words[: rng.randrange(1, 6)] * rng.randrange(6)
        least = rng.choice([1, 5, 12])
        found = periodic_runs.find_runs(np.array([*words, 0]), least)
        assert sorted(zip(*[x.tolist() for x in found])) == plain_runs(words, least), words


def made_up_rows():
    rng = random.Random(2)
    rows = []
    for n in range(150):
        words = [rng.choice(["a", "the", "É", "x" * 30, f"w{rng.randrange(9)}"]) for _ in range(rng.randrange(80))]
        loop = words[: rng.randrange(1, 30)] * rng.randrange(5)
        at = rng.randrange(len(words) + 1)
        rows.append((n, rng.choice([" ", "\n", " \t "]).join(words[:at] + loop + words[at:])))
    return rows + [(200, None), (201, ""), (202, " \n"), (203, "la " * 3000), (None, "so " * 12), (204, "so " * 11),
                   (205, "b a " * 6), (205, "b a " * 6), (206, " ".join(f"u{k}" for k in range(12000)))]


def test_texts_and_digests(spark):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in made_up_rows()], "doc_id long, text string, row string, runs int")
    collapsed = periodic_runs.collapse_runs(docs)
    assert collapsed.columns == ["doc_id", "text", "row", "n_words", "runs"]
    expected, digests = [], []
    for i, text in made_up_rows():
        words = (text or "").encode().split()
        runs = plain_runs(words, 12) if len(set(words)) < 9999 else []
        kept = b" ".join(plain_collapsed(words, runs))
        expected.append((i, text is None, kept, len(words), runs))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join("%d,%d,%d\n" % r for r in runs).encode()
        digests.append((i, len(runs), *(best or (None,) * 3), best and best[1] * 1000 // best[2],
                        hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest()))
    found = [(r.doc_id, r.text is None, b" ".join((r.text or "").encode().split()), r.n_words, list(map(tuple, r.runs)))
             for r in collapsed.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, periodic_runs.run_digests(collapsed).collect()), key=str) == sorted(digests, key=str)


def test_white_space_goes_with_the_word_before(spark):
    docs = spark.createDataFrame([(1, " one\n" + "go \t" * 12 + "end "), (2, "  two")], "doc_id long, text string")
    assert [r.text for r in periodic_runs.collapse_runs(docs).collect()] == [" one\ngo \tend ", "  two"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).count() == 0
