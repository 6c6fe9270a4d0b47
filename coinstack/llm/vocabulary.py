"""Load public tokenizer files on the driver and describe them to tasks."""

from __future__ import annotations

import json
import os

import tiktoken

GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (by default $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow, in
    order, from code point 256.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_encoding(text: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer of the same ids, several times faster to run.

    Its vocabulary must be numbered in merge order and split texts by the
    pattern above, as the public byte-level files do.
    """
    described = json.loads(text)
    kind = described["pre_tokenizer"]
    if described["normalizer"] or kind["type"] != "ByteLevel" or kind["add_prefix_space"] or not kind["use_regex"]:
        raise ValueError("not a plain byte-level tokenizer")
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    table = byte_of_character()
    ranks = {bytes(table[c] for c in k): v for k, v in described["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding("corpus", pat_str=GPT_SPLIT, mergeable_ranks=ranks, special_tokens=special)
