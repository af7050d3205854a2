"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstream.llm.tokens import groups

_random = np.random.default_rng(20_011)
#: A random number for each byte; A-Z share those of a-z.
BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of UTF-8 bytes, ignoring the case of A-Z, and where
    the words start."""
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    data = data[starts[0] :]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(starts, append=len(data) + starts[0]))
    longest = int((ends - starts).max())
    power = np.cumprod(np.full(longest + 1, FACTOR, np.uint64))
    values = BYTE[data] * power[np.minimum(place, longest)]
    values[SPACE[data]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0])), starts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its different ``size``-word shingles.
    Fewer words count as one shingle; no words, or null, as none."""
    for start, stop in groups(texts, 1 << 20):
        rows = pc.fill_null(texts.slice(start, stop - start), "").cast(pa.large_binary()).to_pylist()
        words, at = word_hashes(np.frombuffer(b"\n".join(rows), np.uint8))
        ends = np.searchsorted(at, np.cumsum([len(row) + 1 for row in rows]))
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for i in range(size):
            runs = mixed(runs * FACTOR + words[i : i + len(runs)])
        for first, end in zip(np.concatenate([[0], ends]), ends, strict=False):
            if end - first >= size:
                yield np.unique(runs[first : end - size + 1])
            else:  # a text of few words is one shingle, told apart by its length
                whole = np.full(min(end - first, 1), end - first, np.uint64)
                for word in words[first:end]:
                    whole = mixed(whole * FACTOR + word)
                yield whole
