"""Hashed word shingles of texts, and signatures that similar shingle sets must share."""

from __future__ import annotations

from functools import cache

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
# Odd numbers that spread bits under multiplication modulo 2^64.
_BASE, _MIX1, _MIX2, _STEP = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93))


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of ``_BASE`` modulo 2^64 and of its inverse, as far as a text has needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, 1 << 17)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b)], dtype=np.uint64) for b in (_BASE, inverse))
        return cls.up, cls.down


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, in order."""
    chars = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[chars], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.to(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, A-Z lower-cased.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words = word_hashes((text or b"").lower())
    n = min(width, len(words))
    if not n:
        return words
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        runs = runs * _STEP + words[i:len(runs) + i]
    return np.unique(scramble(runs + np.uint64(n)))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit number for the whole set, as a signed integer."""
    total = scramble(shingles ^ _MIX1).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(scramble(np.array([total]))[0].astype(np.int64))


@cache
def _classes(percent: int, up_to: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    # Size classes: sets link only within a class or to the next one. For each class, the most
    # shingles in which two linked sets can differ, and the number of parts to compare.
    least = -(-percent // (100 - percent))  # smaller sets link only if equal
    bounds = [least]
    while bounds[-1] <= up_to:
        bounds.append(100 * bounds[-1] // percent + 1)
    bounds.append(100 * bounds[-1] // percent + 1)
    shapes = []
    for top in bounds[1:]:
        differ = 2 * (top - 1) * (100 - percent) // (100 + percent)
        shapes.append((differ, differ + 1 + max(2, differ // 4)))
    return np.array(bounds), shapes


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which any two different sets of at least ``percent`` Jaccard similarity share one.

    The shingles are dealt into more parts than two such sets can differ in shingles, so some parts
    are equal in both. Each part's content is one signature. There are a few parts to spare, and as
    many of the smallest parts, which say the least, are left out. Equal parts have the same order
    by size in both sets, so the largest of them is left out of neither.
    """
    n = len(shingles)
    bounds, shapes = _classes(percent, 1 << max(n, 1).bit_length())
    own = int(np.searchsorted(bounds, n, side="right")) - 1
    if own < 0:
        return np.zeros(0, np.uint64)
    mixed, found = scramble(shingles ^ _MIX2), []
    for k in (own, own + 1):
        differ, parts = shapes[k]
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        sizes = np.bincount(part.astype(np.int64), minlength=parts)
        kept = np.argsort(sizes, kind="stable")[parts - differ - 1:].astype(np.uint64)
        sums = np.zeros(parts, np.uint64)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        sums[part[starts]] = np.add.reduceat(mixed, starts)
        found.append(scramble(sums[kept] + np.array([k + 1], np.uint64) * _BASE + kept * _STEP))
    return np.concatenate(found)
