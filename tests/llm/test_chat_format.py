"""Formatted chats read back and compared with their turns. All turns are made up."""

import random
from hashlib import sha256

import numpy as np
from surplus_analytics.llm import chat_format as cf


def made_up_turns():
    rng = random.Random(8)
    parts = [*cf.CONTROLS, "<\\s>", "[\\\\INST]", "\\", "<", "[", "hi ", "é日\n", "<<s>>", "[</s>INST]", "user"]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(12)))
    turns = [(c, t, rng.choice(["user", "assistant", "system"]), text()) for c in range(60) for t in range(rng.randint(1, 9))]
    rng.shuffle(turns)
    long = [(100, t, "assistant", "la " * 2000) for t in range(300)]
    return turns + long + [(200, None, None, None), (200, 1, "assistant", None), (201, 0, "</s>", ""), (202, 5, "user", "x"),
                           (202, 5, "user", "x"), (202, 5, "assistant", "b"),
                           (203, 0, "assistant", "far" + " " * 1_200_000 + "</s>")]


def test_every_chat_is_read_back(spark):
    rows = made_up_turns()
    chats = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        chats.setdefault(c, []).append((role or "", text or ""))
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int")
    found = cf.chat_digests(cf.format_chats(turns)).collect()
    assert len(found) == len(chats)
    for r in found:
        own = chats[r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
        assert r.formatted_chars == sum(len(cf.escape(a)) + len(cf.escape(b)) + len("".join(cf.MARKERS)) for a, b in own)


def test_a_chat_without_id_is_a_chat(spark):
    schema = "conv_id long, turn long, role string, text string"
    unnamed = [(None, 0, "user", "a"), (None, 1, "assistant", "bc")]
    for others in ([], [(c, 0, "user", "x") for c in range(20)]):
        found = cf.chat_digests(cf.format_chats(spark.createDataFrame(unnamed + others, schema))).collect()
        assert len(found) == 1 + len(others)
        assert [(r.n_turns, r.loss_chars) for r in found if r.conv_id is None] == [(2, 2)]


def test_escaped_text_holds_no_control_string():
    for _, _, _, text in made_up_turns():
        escaped = cf.escape(text or "")
        assert not any(c in escaped for c in cf.CONTROLS)
        assert cf.unescape(escaped) == (text or "")


def test_mask_covers_assistant_text_only(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b"), (1, 1, "assistant", "c d")], "conv_id long, turn long, role string, text string")
    user, assistant = (np.frombuffer(r["mask"], np.int8) for r in cf.format_chats(turns).orderBy("place").collect())
    assert user.sum() == 0 and assistant.tolist() == [0, *[0] * (len(assistant) - 5), 0, 1, 1, 0]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cf.chat_digests(cf.format_chats(turns)).count() == 0
