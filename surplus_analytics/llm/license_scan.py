"""Licence notices in texts, found by patience alignment with template wording.

Pairs of neighbouring words that are unique in a template show where a text may quote it. Only
these places are aligned, so the work on other text is one hash look-up for each word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_templates import LICENSE_TEMPLATES
from .storage import corpus_table
from .words import ALNUM_BYTES, sequence_hashes, sequence_sums, text_chunks, word_hashes, word_spans

MIN_COVERAGE = 0.8
# Share of a template's word pairs that a place has to hold to be aligned.
MIN_PAIRS = 0.3
# Words that may be inserted in the middle of a notice of at least so many words.
INSERTED_WORDS, LONG_TEMPLATE = 64, 25


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most pairs, given in order of their first number, whose second numbers rise too."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for n, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [b]
        at[pile : pile + 1] = [n]
    found, n = [], at[-1] if at else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


def patience_alignment(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Positions of words in ``text`` and ``template`` that are aligned, in order.

    Equal words at both ends are aligned first. Words that are unique in what is left of either
    side anchor the alignment where they come in the same order, and the gaps between them are
    aligned in the same way.
    """
    found = []
    open_ = [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once = [Counter(text[a:b]), Counter(template[c:d])]
        place = {w: n for n, w in enumerate(template[c:d], c) if once[1][w] == 1 and once[0].get(w) == 1}
        anchors = _longest_rising([(n, place[w]) for n, w in enumerate(text[a:b], a) if w in place])
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_ += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(found)


def _hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, _, data, bounds in text_chunks(texts):
        begins, ends, first = word_spans(data, bounds, ALNUM_BYTES)
        yield row, word_hashes(data, begins, ends), first


class LicenseFinder:
    """Finds quotes of (licence, text) templates; texts must be in lower case.

    Phrases in braces tell a licence apart from others with like wording. A quote has to hold each
    of them whole, with no other word in between.
    """

    def __init__(self, templates: list[tuple[str, str]], min_coverage: float = MIN_COVERAGE) -> None:
        self.names = [name for name, _ in templates]
        self.min_coverage = min_coverage
        self.words: list[list[int]] = []
        self.phrases: list[list[tuple[int, int]]] = []
        pairs = []
        for _, text in templates:
            ((_, words, first),) = _hashed_words(pa.array(re.split("[{}]", text.lower())))
            self.words.append(words.tolist())
            self.phrases.append(list(zip(first[1::2].tolist(), first[2::2].tolist())))
            own = self._pairs(words)
            once = np.flatnonzero(np.isin(own, [p for p, n in Counter(own.tolist()).items() if n == 1]))
            pairs += [(own[at], len(self.words) - 1, at) for at in once]
        pairs.sort()
        self.pairs = np.array([p for p, _, _ in pairs], np.uint64)
        self.owner, self.place = (np.array([p[k] for p in pairs]) for k in (1, 2))
        self.known = np.zeros(1 << 16, bool)
        self.known[self.pairs & np.uint64(0xFFFF)] = True

    @staticmethod
    def _pairs(words: np.ndarray) -> np.ndarray:
        at = np.arange(max(0, len(words) - 1))
        return sequence_hashes(sequence_sums(words), at, at + 2)

    def _told_apart(self, owner: int, aligned: list[tuple[int, int]]) -> bool:
        place = {b: a for a, b in aligned}
        return all(c in place and all(place.get(n) == place[c] + n - c for n in range(c, d)) for c, d in self.phrases[owner])

    def _places(self, words: np.ndarray, first: np.ndarray, in_order: bool) -> Iterator[tuple[int, int, int]]:
        """(template, first word, last word) of runs of pairs that lie close together.

        With ``in_order`` a run ends where the template's order does, which keeps quotes apart that
        follow each other. Without, it is one stretch also where a quote was edited.
        """
        pairs = self._pairs(words)
        at = np.flatnonzero(self.known[pairs & np.uint64(0xFFFF)])
        low, high = (np.searchsorted(self.pairs, pairs[at], side) for side in ("left", "right"))
        times = high - low
        at = np.repeat(at, times)
        hit = np.repeat(low, times) + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        order = np.lexsort((at, self.owner[hit]))
        at, hit = at[order], hit[order]
        if not len(at):
            return
        owner, place = self.owner[hit], self.place[hit]
        sizes = np.array([len(w) for w in self.words])
        text = np.searchsorted(first, at, "right")
        fresh = np.ones(len(at), bool)
        size = sizes[owner[1:]]
        gap = size // 2 + 3
        if not in_order:
            gap += np.where(size < LONG_TEMPLATE, 0, INSERTED_WORDS)
        fresh[1:] = (np.diff(owner) != 0) | (np.diff(text) != 0) | (np.diff(at) > gap) | (in_order & (np.diff(place) <= 0))
        start = np.flatnonzero(fresh)
        count = np.diff(np.append(start, len(at)))
        for n in np.flatnonzero(count >= np.maximum(1, MIN_PAIRS * (sizes[owner[start]] - 1))):
            yield owner[start[n]], at[start[n]], at[start[n] + count[n] - 1] + 1

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int, int, int]]:
        """(row, licence, coverage, first word, word after, aligned words) of each quote.

        Of quotes that overlap, the one with the most aligned words counts.
        """
        for row, words, first in _hashed_words(texts):
            found: dict[int, list] = {}
            runs, stretches = (list(self._places(words, first, in_order)) for in_order in (True, False))
            for places in (runs, sorted(set(stretches) - set(runs))):
                places = [(-1, 0, 0), *places, (-1, 0, 0)]
                for before, (owner, begin, end), after in zip(places, places[1:-1], places[2:]):
                    template = self.words[owner]
                    text = int(np.searchsorted(first, begin, "right")) - 1
                    slack = len(template) // 4 + 1
                    # Some words more on both sides, but none of the next quote of the same template.
                    begin = max(first[text], begin - slack, before[2] + 1 if before[0] == owner else 0)
                    end = min(first[text + 1], end + slack + 1, after[1] if after[0] == owner else len(words))
                    aligned = patience_alignment(words[begin:end].tolist(), template)
                    coverage = len(aligned) / len(template)
                    if coverage >= self.min_coverage and self._told_apart(owner, aligned):
                        start = int(begin - first[text])
                        found.setdefault(text, []).append(
                            (-len(aligned), -coverage, start + aligned[0][0], start + aligned[-1][0] + 1, self.names[owner]))
            for text, quotes in found.items():
                taken: list[tuple[int, int]] = []
                for aligned, coverage, begin, end, name in sorted(quotes):
                    if all(end <= a or begin >= b for a, b in taken):
                        taken.append((begin, end))
                        yield row + text, name, -coverage, begin, end, -aligned


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] = LICENSE_TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(id_col, license, coverage, first_word, word_after, aligned_words) of each licence notice.

    coverage is the share of the template's words that the text has in the same order. Phrases that
    a template has in braces, which tell its licence apart, must be there whole. Words are
    runs of letters and digits, without regard to case, and are counted from 0. Texts that are
    null, empty or without a notice give no row; repeated rows give theirs each time.
    """
    finder = LicenseFinder(templates, min_coverage)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "license", "coverage", "first_word", "word_after", "aligned_words"]
    kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(finder.find(batch.column(1))):
                rows, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *map(pa.array, columns, kinds)], names=names)

    return docs.select(id_col, F.lower(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {id_type}, license string, coverage double, first_word long, word_after long, aligned_words long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licenses(corpus_table(spark, data_dir, "documents"))
