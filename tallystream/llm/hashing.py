"""64-bit hashes of the words of a text, computed with whole-array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Its hash is a polynomial in its bytes, so all words
of a slice come from one running sum. Long words, for which equal
polynomials are easy to make up, are hashed one by one with BLAKE2.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np

#: Bytes hashed at once; a longer text is cut at the end of a word.
SLICE_BYTES = 1 << 18
#: Bytes of the longest word that is hashed as a polynomial.
SHORT_WORD = 256
_MULTIPLIER = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One random-looking value per byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@lru_cache(maxsize=4)
def powers(n: int, inverse: bool = False) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, or the same of the base's inverse."""
    base = pow(_MULTIPLIER, -1, 1 << 64) if inverse else _MULTIPLIER
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _round_up(n: int) -> int:
    return 1 << max(12, (n - 1).bit_length())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, one more than there are values, from 0."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_round_up(len(values) + 1))[: len(values)], dtype=np.uint64, out=out[1:])
    return out


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal ranges."""
    return mix((sums[end] - sums[start]) * powers(_round_up(len(sums)), inverse=True)[start])


def _hash_slice(data: np.ndarray) -> np.ndarray:
    space = np.concatenate(([True], _IS_SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    out = range_hashes(prefix_sums(BYTE_VALUES[data]), start, end)
    for i in np.flatnonzero(end - start > SHORT_WORD).tolist():
        out[i] = int.from_bytes(blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest())
    return out


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, in order."""
    if len(text) <= SLICE_BYTES:
        return _hash_slice(np.frombuffer(text, dtype=np.uint8))
    data, parts, at = np.frombuffer(text, dtype=np.uint8), [], 0
    while at < len(data):
        end, step = min(at + SLICE_BYTES, len(data)), SLICE_BYTES
        while end < len(data) and not _IS_SPACE[data[end]]:
            gap = np.flatnonzero(_IS_SPACE[data[end : end + step]])
            end = end + int(gap[0]) if len(gap) else min(end + step, len(data))
        parts.append(_hash_slice(data[at:end]))
        at = end
    return np.concatenate(parts)


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each ordered pair."""
    return mix(left * np.uint64(3) + mix(right))
