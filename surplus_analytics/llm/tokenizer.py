"""Byte-level BPE tokenizers read from a tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Read in each Python process; TOKENIZER_DIR names the folder there.
DEFAULT_FILE = "$TOKENIZER_DIR/byte_bpe_50k.json"

# How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# From about a million signs on, a run of white space overflows the stack of the faster library.
LONG_SPACE = 100_000
_long_space = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def _bytes_by_sign() -> dict[str, int]:
    """The printable stand-in for each byte: itself, or the next free sign from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoding(path: str = DEFAULT_FILE) -> tiktoken.Encoding:
    """The tokenizer in ``path``, several times faster than the library that wrote the file.

    Added tokens have their own ids, which ``encode`` gives for their strings if they are allowed.
    Ids must follow the order of the merges, as they do in files of this kind.
    """
    with open(os.path.expandvars(path), encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(t[rule] for t in spec["added_tokens"] for rule in ("lstrip", "rstrip", "single_word")):
        raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
    sign = _bytes_by_sign()
    ranks = {bytes(sign[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _file_tokenizer(path: str, added_tokens: bool) -> Tokenizer:
    """The tokenizer in ``path`` in the library that wrote it: slower, but for texts of any kind."""
    tokenizer = Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.encode_special_tokens = not added_tokens
    return tokenizer


def encode(text: str, path: str = DEFAULT_FILE, added_tokens: bool = False) -> np.ndarray:
    """The ids of ``text``, however long it or any white space in it is.

    With ``added_tokens``, the strings of added tokens become their ids; else they are text like any other.
    """
    if len(text) > LONG_SPACE and _long_space.search(text):
        return np.array(_file_tokenizer(path, added_tokens).encode(text, add_special_tokens=False).ids, np.uint32)
    encoding = byte_level_encoding(path)
    # With none allowed and none refused, added tokens are encoded as text.
    return encoding.encode_to_numpy(text, allowed_special="all" if added_tokens else set(), disallowed_special=())
