"""Suffix arrays of byte strings by induced sorting, a whole bucket at a time."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def words_at(data: np.ndarray, depth: int) -> tuple[np.ndarray, list[int]]:
    """The eight bytes from every place as one number that sorts like them, and
    the steps at which such numbers cover ``depth`` bytes."""
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    words = np.zeros(len(padded) - 8, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(words)]
    return words, [*range(0, depth - 8, 8), max(depth - 8, 0)]


def sorted_places(places: np.ndarray, words: np.ndarray, steps: list[int]) -> np.ndarray:
    """``places`` by the bytes that follow; only ties are sorted again."""
    order = places[np.argsort(words[places], kind="stable")]
    start = np.zeros(len(order), bool)  # of a group of equals
    start[:1] = True
    start[1:] = words[order[1:]] != words[order[:-1]]
    for step in steps[1:]:
        tied = np.flatnonzero(~(start & np.append(start[1:], True)))
        if not len(tied):
            break
        group = np.cumsum(start)[tied]
        keys = words[order[tied] + step]
        again = np.lexsort((keys, group))
        order[tied], keys = order[tied][again], keys[again]
        start[tied[1:]] |= (keys[1:] != keys[:-1]) & (group[1:] == group[:-1])
    return order


def suffix_array(text: np.ndarray, data: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text``, ordered by at least the ``depth`` characters from
    there.

    ``text`` ends with 0 and has no two zeros in a row; ``data`` holds the same
    characters as bytes.  A suffix is smaller or larger than the next one.  The
    leftmost smaller ones are sorted first.  They induce the order of all larger
    suffixes in one pass over the buckets, and those the order of the smaller
    ones in a pass back.
    """
    size = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=1))
    change = np.where(step != 0, np.arange(size), size - 1)
    smaller = step[np.minimum.accumulate(change[::-1])[::-1]] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = sorted_places(leftmost, *words_at(data, depth))
    # A separator sorts before a zero byte, so the first character decides anew.
    leftmost = leftmost[np.argsort(text[leftmost], kind="stable")]
    bounds = np.searchsorted(text[leftmost], np.arange(258))

    def hand_out(places: np.ndarray, kind: bool, own: int, into: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Put the suffixes one place earlier into their buckets; return those
        that belong into the present one."""
        before = places[places > 0] - 1
        before = before[smaller[before] == kind]
        first = text[before]
        same = before[first == own]
        order = np.argsort(first, kind="stable")
        ends = np.cumsum(np.bincount(first, minlength=257))
        before = before[order]
        for c in np.flatnonzero(np.diff(ends, prepend=0)):
            if c != own:
                into[c].append(before[ends[c - 1] if c else 0 : ends[c]])
        return same

    larger: dict[int, list[np.ndarray]] = defaultdict(list)
    none = np.zeros(0, np.int64)
    for c in range(257):
        wave, done = np.concatenate([none, *larger[c]]), []
        while len(wave):
            done.append(wave)
            wave = hand_out(wave, False, c, larger)
        larger[c] = done
        hand_out(leftmost[bounds[c] : bounds[c + 1]], False, c, larger)
    less: dict[int, list[np.ndarray]] = defaultdict(list)
    less[0].append(np.array([size - 1]))
    result = []
    for c in range(256, -1, -1):
        wave, done = np.concatenate([none, *less[c]]), []
        if c == 0:  # nothing is smaller than a separator: their order is known
            wave = none
            done = [leftmost[bounds[0] : bounds[1]][::-1]]
        while len(wave):
            done.append(wave)
            wave = hand_out(wave, True, c, less)
        own = np.concatenate([none, *larger[c]])
        if c:
            hand_out(own[::-1], True, c, less)
        result.append(np.concatenate([own, np.concatenate([none, *done])[::-1]]))
    return np.concatenate(result[::-1])


def equal_windows(text: np.ndarray, data: np.ndarray, valid: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The valid places in suffix order, and where a new window of ``size`` bytes
    begins there.  Neighbours are compared in the text's order, in which the
    common prefixes are read almost in a row."""
    order = suffix_array(text, data, size)
    order = order[valid[order]]
    words, steps = words_at(data, size)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    common = np.zeros(len(text), bool)
    previous = before[places]
    equal = np.ones(len(places), bool)
    for step in steps:
        equal &= words[places + step] == words[previous + step]
    common[places] = equal
    return order, ~common[order]
