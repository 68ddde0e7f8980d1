"""Packed sequences put back together and compared with the tokenizer's own output."""

import os
import random
import zlib

import numpy as np
from surplus_analytics.llm import packing
from surplus_analytics.llm.tokenizer import encode
from tokenizers import Tokenizer


def made_up_rows():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["the", "Stück", "année 12", "...\n\n", "<|endoftext|>", "zq" * 4, "日本"]) for _ in range(n))
    rows = [(k, text(rng.choice([1, 5, 30, 90, 700, 3000]))) for k in range(150)]
    return rows + [(900, None), (901, ""), (902, "same"), (902, "same"), (None, "same"), (903, " " * 5000), (904, "x" * 30000),
                   (905, "far" + "\n" * 1_200_000 + "apart")]


def library_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_tokenizer_library():
    texts = [text or "" for _, text in made_up_rows()]
    texts += ["<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b", "<|endoftext|", "x<|endoftext|>y"]
    texts += [f"{a}{sign * 1_500_000}{b}" for sign, a, b in ((" ", "", "x"), ("\t", "a", ""), ("\n", "a <|endoftext|>", " b"))]
    for text, ids in zip(texts, library_ids(texts)):
        assert encode(text, added_tokens=True).tolist() == ids
    assert encode("<|endoftext|>", added_tokens=True).tolist() == [50256]
    assert len(encode("<|endoftext|>")) > 1 and len(encode("<|endoftext|>" + " " * 100_000)) > 100_001


def test_sequences_hold_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 5)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, offset int, length int")
    found = packing.pack_documents(spark, docs).collect()

    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    tokens = sum(r.length for r in found)
    assert len(places) <= 1.03 * tokens / 1024 + 1

    expected = []
    for (doc, _), own in zip(rows, library_ids([text for _, text in rows])):
        ids = np.array([*own, 2], "<u4")
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids), 1024), len(ids)]
        expected += [(doc, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)


def test_plan_uses_each_piece_once():
    rng = random.Random(1)
    for capacity in (1, 7, 64):
        counts = {n: rng.randrange(500) for n in range(1, capacity + 1)}
        used = dict.fromkeys(counts, 0)
        for lengths, times in packing.packing_plan(counts, capacity):
            assert sum(lengths) <= capacity and times > 0
            for n in lengths:
                used[n] += times
        assert used == counts


def test_smallest_piece_gives_way_to_two_that_fit_better():
    assert packing.packing_plan({60: 1, 30: 1, 25: 1, 15: 1}, 100) == [([60, 25, 15], 1), ([30], 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(spark, docs).count() == 0
