"""Chats as token sequences with a loss mask, and back.

A turn becomes ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. The three markers are single ids
behind the tokenizer's own, spliced between the separately encoded role and text. Text can't
produce these ids. Control strings inside it are escaped as well, so that a template that is
applied to the decoded text later finds none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizer import DEFAULT_FILE, byte_level_encoding, encode

MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROLS = (*MARKERS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
LEARNED_ROLE = "assistant"

# A control string, with any backslashes after its first sign, is escaped by one more backslash.
_rests = "|".join(re.escape(c[1:]) for c in CONTROLS)
_plain = re.compile(rf"([<\[])(\\*)(?={_rests})")
_escaped = re.compile(rf"([<\[])\\(\\*)(?={_rests})")


def escape(text: str) -> str:
    return _plain.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1\2", text)


def format_chats(turns: DataFrame, tokenizer_file: str = DEFAULT_FILE) -> DataFrame:
    """(conv_id, place, ids, mask) for each row of ``turns`` (conv_id, turn, role, text).

    ids are the turn's tokens as little-endian unsigned 32-bit numbers, and mask has a byte for
    each: 1 for the text of an assistant turn, else 0. place counts the turns of a chat from 0, in
    the order of turn, then role and text, nulls first. Null roles and texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = byte_level_encoding(tokenizer_file).n_vocab
        turn_id, text_id, end_id = range(first_id, first_id + 3)
        chat, place = object(), 0
        for batch in batches:
            if not len(batch):
                continue
            stream: list[int] = []
            bounds, learned, places = [0], [], []
            for conv, role, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                place = place + 1 if conv == chat else 0
                chat = conv
                places.append(place)
                stream += [turn_id, *encode(escape(role or ""), tokenizer_file).tolist(), text_id]
                begin = len(stream)
                stream += [*encode(escape(text or ""), tokenizer_file).tolist(), end_id]
                bounds.append(len(stream))
                if role == LEARNED_ROLE:
                    learned.append((begin, len(stream) - 1))
            steps = np.zeros(len(stream) + 1, np.int8)
            for begin, end in learned:
                steps[begin] += 1
                steps[end] -= 1
            ids, mask = np.array(stream, "<u4"), np.cumsum(steps[:-1], dtype=np.int8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(places, pa.int64()),
                 *(pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()) for x in (ids, mask))],
                names=["conv_id", "place", "ids", "mask"])

    ordered = turns.select(F.col("conv_id").cast("long"), "role", "text", "turn").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn").mapInArrow(
        run, "conv_id long, place long, ids binary, mask binary")


def read_turns(ids: np.ndarray, mask: np.ndarray, tokenizer_file: str = DEFAULT_FILE) -> tuple[str, str, str, str]:
    """Role, text, text under the loss mask, and formatted text of one turn's tokens."""
    encoding = byte_level_encoding(tokenizer_file)
    marks = np.flatnonzero(ids >= encoding.n_vocab)
    decode = lambda part: encoding.decode_bytes(part.tolist()).decode()
    role, text = (decode(ids[a + 1 : b]) for a, b in zip(marks, marks[1:]))
    formatted = f"{MARKERS[0]}{role}{MARKERS[1]}{text}{MARKERS[2]}"
    return unescape(role), unescape(text), unescape(decode(ids[mask == 1])), formatted


def chat_digests(formatted: DataFrame, tokenizer_file: str = DEFAULT_FILE) -> DataFrame:
    """What formatted chats hold, read back from their tokens, one row per chat.

    turns_sha256 is over role, newline, text, newline of every turn; loss_sha256 and loss_chars
    are over the text under the loss mask; formatted_chars counts the text with its markers. The
    turns of a chat pass one by one, so a long chat needs no more memory than a short one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        chat = no_chat = object()

        def record(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

        def row() -> tuple:
            return chat, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done = []
            for conv, place, ids, mask in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if place == 0:
                    if chat is not no_chat:
                        done.append(row())
                    chat, count, loss_chars, chars, turns, loss = conv, 0, 0, 0, sha256(), sha256()
                role, text, learned, formatted = read_turns(
                    np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8), tokenizer_file)
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                count, loss_chars, chars = count + 1, loss_chars + len(learned), chars + len(formatted)
            if done:
                yield record(done)
        if chat is not no_chat:
            yield record([row()])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
