"""Byte-level word splitting and hashing shared by the corpus operators.

Both splitters work on UTF-8 bytes, lower-case only A-Z and never look at a
character's Unicode class, so every machine cuts a text the same way.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Digits, a-z and every byte of a non-ASCII character belong to a word.
_ALNUM_ONLY = bytes(
    b if b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 0x20 for b in _LOWER
)

# A word longer than this is hashed through its digest, which bounds the tables below.
_LONG_WORD = 1 << 16
_WORDS_AT_ONCE = 1 << 17
_SHINGLE_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters and digits; all other ASCII separates them."""
    return text.translate(_ALNUM_ONLY).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space (space and \\x09-\\x0D)."""
    return text.translate(_LOWER).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=None)  # sizes are powers of two
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, both modulo 2**64."""
    base = 0x5851F42D4C957F2D
    up = np.full(size, base, dtype=np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    parts = [_hash_block(words[i : i + _WORDS_AT_ONCE]) for i in range(0, len(words), _WORDS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def _hash_block(words: list[bytes]) -> np.ndarray:
    joined = b" ".join(words)
    if len(joined) > _LONG_WORD:
        joined = b" ".join(w if len(w) <= _LONG_WORD else hashlib.sha256(w).hexdigest().encode() for w in words)
    text = np.frombuffer(joined, dtype=np.uint8)
    size = 1 << max(16, (len(text) + 1).bit_length())
    up, down = _powers(size)
    # sums[i] is the polynomial hash of the first i bytes; a word's own hash is
    # the difference over its span, shifted back to the origin.
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], out=sums[1:])
    ends = np.append(np.flatnonzero(text == 0x20), len(text))
    starts = np.append(0, ends[:-1] + 1)
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(words: list[bytes], width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    Fewer words, but not none, form one shingle; no words give an empty set.
    """
    hashes = word_hashes(words)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        factor = _SHINGLE_FACTORS[place % 5] + np.uint64(2 * (place // 5))
        total += hashes[place : place + len(total)] * factor
    return np.unique(mix(total))
