"""Licence notices planted in made-up texts, whole and altered."""

import random
import re
from itertools import combinations

from surplus_analytics.llm import license_scan
from surplus_analytics.llm.license_templates import LICENSE_TEMPLATES


def made_up_rows():
    rng = random.Random(6)
    words = lambda n: [rng.choice(["of", "the", "to", "license", "under", "a", f"w{rng.randrange(999)}"]) for _ in range(n)]
    rows, expected = [], []
    for name, template in LICENSE_TEMPLATES:
        own = template.split()
        few = [w for k, w in enumerate(own) if len(own) < 12 or k % 10 != 4]
        quotes = [(own, 1), ([w.upper() for w in own], 1), (few, 1), ([*own, *words(3), *own], 2), ([*own, *own], 2),
                  (own[: len(own) // 2], 0)]
        for quote, times in quotes:
            rows.append((len(rows), " ".join([*words(rng.randrange(60)), "x", *quote, "y", *words(rng.randrange(60))])))
            expected += [(len(rows) - 1, name)] * times
    return rows, expected


def test_notices_are_found_once_each(spark):
    rows, expected = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(900, None, "x"), (901, "", "x"), (902, "license", "x")],
                                 "doc_id long, text string, license string")
    found = license_scan.scan_licenses(docs).collect()
    assert all(r.coverage >= 0.8 and r.word_after > r.first_word for r in found)
    halves = {n for n in range(5, len(rows), 6)}  # half of a long notice may be a short one of its own
    assert sorted((r.doc_id, r.license) for r in found if r.doc_id not in halves) == sorted(expected)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_like_wording_is_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    notices = [
        ("Released under the BSD License", ["BSD"]), ("Licensed under the Apache License", ["Apache"]),
        ("Licensed under the Apache License, Version 2.0", ["Apache-2.0"]), ("Released under the Foo License", []),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]), ("Licensed under the GNU General Public License v2", ["GPL-2.0"]),
        (gnu.format("General Public License", 3), ["GPL-3.0"]), (gnu.format("General Public License", 2), ["GPL-2.0"]),
        (gnu.format("Affero General Public License", 3), ["AGPL-3.0"]),
        (gnu.format("Lesser General Public License", 3), ["LGPL-3.0"]),
        (gnu.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]), (gnu.format("Other General Public License", 3), []),
        ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]), ("Licensed under CC BY 3.0", []),
        ("Licensed under the Mozilla Public License, version 2.0", ["MPL-2.0"]), ("Released under the Unlicense", ["Unlicense"]),
        ("SPDX-License-Identifier: MIT", ["MIT"]), ("SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]), ("SPDX-License-Identifier: Foo", []),
        ("Licensed under the GPL v3", ["GPL-3.0"]), ("Licensed under the GPLv2", ["GPL-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", ["GPL-3.0"]),
        ("Apache License\n Version 2.0, January 2004", ["Apache-2.0"])]
    docs = spark.createDataFrame([(n, f"x {text}. y") for n, (text, _) in enumerate(notices)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(n, name) for n, (_, names) in enumerate(notices) for name in names]


def test_edited_notices_are_found(spark):
    # Made-up edits in the middle of every notice of 30 words or more.
    rows, expected = [], []
    for name, template in LICENSE_TEMPLATES:
        words = re.sub("[{}]", "", template).split()
        if len(words) < 30:
            continue
        half = len(words) // 2
        while "{" in template and any(half - 4 < len(template[: m.start()].split()) < half + 5 for m in re.finditer("[{}]", template)):
            half += 1  # not within the phrase that names the licence
        edits = [
            words[:half] + words[half - 4 : half] + words[half:],
            words[:half] + [f"new{k}" for k in range(60)] + words[half:],
            words[: half - 3] + words[half:] + words[half - 3 : half],
        ]
        for edited in edits:
            expected.append((len(rows), name))
            rows.append((len(rows), " ".join(["x"] * 50 + edited + ["y"] * 50)))
    assert len(rows) > 20
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted({(r.doc_id, r.license) for r in found}) == expected


def test_alignment_is_in_order_and_finds_all_of_an_edited_text():
    rng = random.Random(2)
    for _ in range(200):
        template = [f"w{rng.randrange(40)}" for _ in range(30)]
        text = [w for w in template if rng.random() > 0.1]
        text.insert(rng.randrange(len(text)), "new")
        aligned = license_scan.patience_alignment(text, template)
        assert all(text[a] == template[b] for a, b in aligned)
        assert all(a < c and b < d for (a, b), (c, d) in zip(aligned, aligned[1:]))
    template = [f"u{n}" for n in range(30)]
    text = ["x", *template[:9], "y", *template[12:], "z"]
    assert len(license_scan.patience_alignment(text, template)) == 27


def test_longest_rising_pairs():
    rng = random.Random(1)
    for _ in range(50):
        pairs = list(enumerate(rng.sample(range(9), 8)))
        best = max(n for n in range(1, 9) for c in combinations(pairs, n) if all(a[1] < b[1] for a, b in zip(c, c[1:])))
        found = license_scan._longest_rising(pairs)
        assert len(found) == best and all(a < c and b < d for (a, b), (c, d) in zip(found, found[1:]))
