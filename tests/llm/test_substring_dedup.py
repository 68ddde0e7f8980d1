"""Repeated passages compared with a count of all windows."""

import hashlib
import random
from collections import Counter

from surplus_analytics.llm import substring_dedup
from surplus_analytics.llm.suffix_automaton import SuffixAutomaton


def plain_result(rows, window):
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (doc, _), words in zip(rows, texts):
        gone = {k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1
                for k in range(i, i + window)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found_result(docs, window):
    out = []
    for r in substring_dedup.remove_repeated_passages(docs, window=window).collect():
        kept = b" ".join((r.text or "").encode().split())
        out.append((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(window):
    """Invented texts that share passages of lengths around the window, and odd cases."""
    rng = random.Random(window)
    words = lambda n: [rng.choice(["a", "b", "the", "É", "x" * 9, str(rng.randrange(10**6))]) for _ in range(n)]
    passages = [words(n) for n in (window - 1, window, window + 1, 2 * window, 5 * window)]
    rows = []
    for n in range(80):
        parts = words(rng.randrange(60))
        for p in rng.sample(passages, rng.randrange(3)):
            parts += p + words(rng.randrange(9))
        rows.append((n, rng.choice([" ", "\n", " \t"]).join(parts)))
    same = " ".join(words(3 * window))
    return rows + [(200, None), (201, ""), (202, "la " * 5000), (203, same), (203, same), (None, same), (None, None),
                   (204, " ".join(f"u{k}" for k in range(20000))), (205, "\x1f\x85 x " * window)]


def test_equals_a_count_of_all_windows(spark):
    for window in (5, 35):
        rows = made_up_rows(window)
        docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key_a string, n_words int")
        assert found_result(docs, window) == plain_result(rows, window)


def test_crowded_anchors_are_dealt_by_window(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_SEGMENTS", 3)
    rows = made_up_rows(8)
    assert found_result(spark.createDataFrame(rows, "doc_id long, text string"), 8) == plain_result(rows, 8)


def test_short_periodic_runs_that_occur_once(spark, monkeypatch):
    # Made-up texts: each repeats words of its own, for just over one window to just under two.
    rows = [(100 * period + n, " ".join(f"p{period}n{n}w{k % period}" for k in range(n)))
            for period in (1, 2, 7, 24) for n in range(34, 61)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain_result(rows, 35)
    assert (140, 40, 40) in [r[:3] for r in expected]
    assert found_result(docs, 35) == expected
    monkeypatch.setattr(substring_dedup, "SHARD_SEGMENTS", 1)
    assert found_result(docs, 35) == expected


def test_other_columns_and_white_space_stay(spark):
    shared = " ".join(f"w{k}" for k in range(6))
    rows = [(1, f"one\n two {shared}\nthree", "x"), (2, f"{shared} four", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = substring_dedup.remove_repeated_passages(docs, window=6)
    assert found.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    assert sorted(map(tuple, found.collect())) == [(1, "one\n two three", "x", 9, 6), (2, "four", None, 7, 6)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(docs).count() == 0


def test_automaton_counts_every_run():
    rng = random.Random(1)
    texts = [[rng.choice("ab") for _ in range(rng.randrange(3, 30))] for _ in range(20)]
    automaton = SuffixAutomaton()
    for k, text in enumerate(texts):
        automaton.add(text, k % 3 + 1)
    automaton.finish()
    for window in (1, 3, 7):
        seen = Counter()
        for k, text in enumerate(texts):
            for i in range(len(text) - window + 1):
                seen[tuple(text[i : i + window])] += k % 3 + 1
        for text in texts:
            expected = [seen[tuple(text[i : i + window])] for i in range(len(text) - window + 1)]
            assert list(automaton.occurrences(text, window)) == expected
