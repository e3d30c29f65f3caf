"""Texts as NumPy arrays: word spans and fingerprints of any run of bytes or words.

Several texts are laid end to end in one buffer with a space between them, so one
pass of array operations serves them all. A fingerprint is a polynomial over the
values of a run, modulo 2**64. It depends on the run's content alone, not on where
the run stands, and comes from two prefix sums in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_tables: dict[str, np.ndarray] = {}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, grown when a longer run needs it."""
    known = _tables.get(name)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`runs` reads fingerprints."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers("inverse", _INVERSE, len(values)), dtype=np.uint64, out=sums[1:])
    return sums


def runs(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each run ``[start, end)``."""
    return (sums[ends] - sums[starts]) * _powers("base", _BASE, len(sums))[starts]


def windows(sums: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` values, by start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return (sums[length:] - sums[:n]) * _powers("base", _BASE, n)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _VALUES[data]


class Texts:
    """Encoded texts in one buffer, with their words.

    ``first[i]`` and ``last[i]`` bound text ``i`` in ``data``; ``starts`` and
    ``ends`` bound the words, ``owner`` holds each word's text and ``bounds[i]``
    the number of words before text ``i``.
    """

    def __init__(self, texts: Sequence[bytes], separators: np.ndarray = SPACES):
        self.raw = b" ".join(texts) + b" "
        self.data = np.frombuffer(self.raw, dtype=np.uint8)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[1:] = ~separators[self.data]
        edges = np.diff(inside)
        self.starts = np.flatnonzero(edges == 1)
        self.ends = np.flatnonzero(edges == -1)
        self.bounds = np.append(np.searchsorted(self.starts, self.first), len(self.starts))
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def word_prints(self) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        sums = prefix(byte_values(self.data))
        return mix(runs(sums, self.starts, self.ends) ^ (self.ends - self.starts).astype(np.uint64))


def encoded(text) -> bytes:
    """UTF-8 bytes of a text; none for null. Lone surrogates keep their three bytes."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def grouped(texts: Sequence[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Split rows into runs of about ``most`` bytes, so that arrays stay small."""
    return by_size([len(text) for text in texts], most)


def by_size(sizes: Sequence[int], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Split rows of the given sizes into runs whose sizes add up to about ``most``."""
    at = size = 0
    for i, own in enumerate(sizes):
        if size and size + own > most:
            yield at, i
            at, size = i, 0
        size += own + 1
    if at < len(sizes):
        yield at, len(sizes)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``length`` from one of ``starts``."""
    edges = np.zeros(n + length + 1, dtype=np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:n]) > 0
