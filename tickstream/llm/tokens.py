"""Whole texts as token ids, in Arrow batches.

A tokenizer that drops white space treats the words between it one by one, so
each batch is split into words, every different word is encoded once, and the
ids are put together again with array operations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about so many bytes.
GROUP_BYTES = 4 << 20


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the unit of parallel work
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def groups(texts: pa.Array, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        reached = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, reached + most, side="right")))
        yield start, stop
        start = stop


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``flat[start : start + size]`` of all starts, one after another."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


class WordEncoder:
    """Ids of single words, remembered for up to ``most`` words at a time.

    A full stop or comma after a letter is a token of its own, so a word is looked
    up without it.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        self.tokenizer, self.most = load_tokenizer(path), most
        # Tokens that end a word or number; a word of letters has one, its last.
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {mark: self._ids([mark])[0][0] for mark in ".,"}
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.flat = np.zeros(1, np.uint32)  # ids of all known words, and one spare place
        self.starts = self.sizes = np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha()]
        rows = self._ids([" ".join(plain[i : i + 1000]) for i in range(0, len(plain), 1000)])
        flat = np.fromiter(chain.from_iterable(rows), np.uint32)
        ends = np.flatnonzero(self.final[flat]) + 1
        if len(ends) != len(plain):  # a letter whose lower case is no single letter
            plain, flat, ends = [], flat[:0], ends[:0]
        others = [w for w in words if not w.isalpha()] if plain else words
        rows = self._ids(others)
        more = np.fromiter(map(len, rows), np.int64, len(rows))
        sizes = np.concatenate([np.diff(ends, prepend=0), more])
        self.known = pa.concat_arrays([self.known, pa.array(plain + others, pa.large_string())])
        self.starts = np.concatenate([self.starts, len(self.flat) - 1 + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat[:-1], flat, np.fromiter(chain.from_iterable(rows), np.uint32), [0]]).astype(np.uint32)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        # The tokenizer ignores case, but for special tokens such as <|endoftext|>.
        plain = pc.and_not(pc.string_is_ascii(words), pc.match_substring(words, "<|"))
        words = pc.if_else(plain, pc.ascii_lower(words), words)
        marked = pc.match_substring_regex(words, r"\pL[.,]$")
        stop = pc.ends_with(words, ".").to_numpy(zero_copy_only=False)
        words = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words)
        at = pc.index_in(words, self.known)
        if at.null_count:
            unknown = words.filter(at.is_null())
            if len(self.known) + len(new := unknown.unique()) > self.most:
                self._forget()
                unknown, new = words, words.unique()
                at = pa.nulls(len(words), pa.int32())
            before = len(self.known)
            self._learn(new.to_pylist())
            found = pc.add(pc.index_in(unknown, self.known[before:]), pa.scalar(before, pa.int32()))
            at = pc.replace_with_mask(at, at.is_null(), found)
        at, marked = at.to_numpy(), marked.to_numpy(zero_copy_only=False)
        sizes = self.sizes[at] + marked
        flat = gathered(self.flat, self.starts[at], sizes)
        flat[np.cumsum(sizes)[marked] - 1] = np.where(stop[marked], self.marks["."], self.marks[","])
        return flat, sizes


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python process runs: most words of a task
    are known from those before it."""
    return WordEncoder(path, most=600_000)


def encode(encoder: WordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, and where each text's ids end.  Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    flat, sizes = encoder(coded.dictionary)
    at = coded.indices.to_numpy(zero_copy_only=False)
    ids = gathered(flat, (np.cumsum(sizes) - sizes)[at], sizes[at])
    before = np.concatenate([[0], np.cumsum(sizes[at])])
    offsets = words.offsets.to_numpy()
    return ids, before[offsets[1:] - offsets[0]]
