"""Language identification with a linear-chain conditional random field.

Every word of a text gets a label.  A word's score for a language sums learned
weights of its letter trigrams, its first and last three letters and, if the
lexicon holds it, the word itself; learned transitions between neighbouring
labels let a text switch languages without flickering.  Forward-backward gives
each word's probabilities, and a document's language is the one with the largest
share of its words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.common import WORD, uniform, with_outputs
from tickstream.llm.tokens import groups

#: Weights per kind of feature; features share them by hash.
HASHED = 1 << 17
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def hashed(*parts: np.ndarray) -> np.ndarray:
    h = np.zeros(len(parts[0]), np.uint32)
    for part in parts:
        h = (h ^ part.astype(np.uint32)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return h & np.uint32(HASHED - 1)


@dataclass
class Words:
    """The words of one long string; other characters part them."""

    trigrams: np.ndarray  # a feature for every letter
    first: np.ndarray  # each word's first letter, as a place in trigrams
    features: np.ndarray  # three more for every word: start, end, lexicon
    at: np.ndarray  # where each word starts in the string


def find_words(text: str) -> Words:
    codes = np.frombuffer(f"  {text.lower()}   ".encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    codes = np.where(is_letter, codes, 32)
    place = np.flatnonzero(is_letter)
    starts = np.flatnonzero(~is_letter[:-1] & is_letter[1:]) + 1
    ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:])
    trigrams = hashed(codes[place - 1], codes[place], codes[place + 1])
    first = np.searchsorted(place, starts)
    # The whole word as a sum of its letters, each times a power for its place.
    within = np.arange(len(place)) - np.repeat(first, np.diff(first, append=len(place)))
    power = np.uint32(0x01000193) ** np.minimum(within, 1 << 16).astype(np.uint32)
    whole = np.add.reduceat(codes[place] * power, first, dtype=np.uint32) if len(first) else first.astype(np.uint32)
    start = hashed(codes[starts], codes[starts + 1], codes[np.minimum(starts + 2, ends + 1)], np.full(len(starts), 1))
    end = hashed(codes[ends], codes[ends - 1], codes[np.maximum(ends - 2, starts - 1)], np.full(len(starts), 2))
    lexicon = hashed(whole, np.full(len(starts), 3))
    return Words(trigrams, first, np.stack([start, end, lexicon], 1), starts - 2)


@dataclass
class Model:
    labels: list[str]
    trigrams: np.ndarray  # weights by feature and label
    words: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.labels)), np.float32)
        own = self.words[words.features].sum(1)
        return own + np.add.reduceat(self.trigrams[words.trigrams], words.first)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected transitions.

    ``scores`` holds the chains one after another.  All chains advance together;
    the longest come first, so those still running are always the first rows.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, int(lengths.max(initial=0)) + 1), side="right")
    emit = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64) + 1e-30
    step = np.exp(transitions)
    ahead, back = np.empty_like(emit), np.empty_like(emit)
    for t, n in enumerate(running):
        now = emit[starts[:n] + t] if t == 0 else (ahead[starts[:n] + t - 1] @ step) * emit[starts[:n] + t]
        ahead[starts[:n] + t] = now / now.sum(1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(len(running) - 1, -1, -1):
        n, on = running[t], running[t + 1] if t + 1 < len(running) else 0
        now = np.ones((n, emit.shape[1]))
        if on:
            after = emit[starts[:on] + t + 1] * back[starts[:on] + t + 1]
            now[:on] = after @ step.T
            weight = 1 / (ahead[starts[:on] + t] * now[:on]).sum(1, keepdims=True)
            expected += (ahead[starts[:on] + t] * weight).T @ after * step
        back[starts[:n] + t] = now / now.sum(1, keepdims=True)
    both = ahead * back
    return both / both.sum(1, keepdims=True), expected


def train(texts: list[str], languages: list[str], epochs: int = 12, rate: float = 0.5, seed: int = 0) -> Model:
    """Fit the field to short passages that are each in one language.

    Passages are strung together in random order, so that neighbours switch
    languages as code-switched text does.
    """
    labels = sorted(set(languages))
    order = np.random.default_rng(seed).permutation(len(texts))
    found = [find_words(texts[i]) for i in order]
    truth = np.repeat([labels.index(languages[i]) for i in order], [len(w.first) for w in found])
    sizes = np.array([len(w.first) for w in found], np.int64)
    lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), 4))  # chains of four passages
    letters_before = np.cumsum([0] + [len(w.trigrams) for w in found])
    words = Words(
        np.concatenate([w.trigrams for w in found]),
        np.concatenate([w.first + n for w, n in zip(found, letters_before, strict=False)]),
        np.concatenate([w.features for w in found]),
        np.zeros(0),
    )
    k = len(labels)
    model = Model(labels, np.zeros((HASHED, k), np.float32), np.zeros((HASHED, k), np.float32), np.zeros((k, k)))
    inner = np.ones(max(len(truth) - 1, 0), bool)
    inner[np.cumsum(lengths)[:-1] - 1] = False
    observed = np.zeros((k, k))
    np.add.at(observed, (truth[:-1][inner], truth[1:][inner]), 1)
    word_of = np.repeat(np.arange(len(truth)), np.diff(words.first, append=len(words.trigrams)))
    past = [1e-3, 1e-3, 1e-3]
    for _ in range(epochs):
        chance, expected = forward_backward(model.scores(words), lengths, model.transitions)
        error = -chance
        error[np.arange(len(truth)), truth] += 1
        by_letter = np.stack([np.bincount(words.trigrams, error[word_of, j], HASHED) for j in range(k)], 1)
        by_word = sum(
            np.stack([np.bincount(words.features[:, f], error[:, j], HASHED) for j in range(k)], 1) for f in range(3)
        )
        slopes = [by_letter, by_word, observed - expected]
        for i, (weights, slope) in enumerate(zip((model.trigrams, model.words, model.transitions), slopes, strict=True)):
            past[i] = past[i] + slope**2
            weights += (rate * slope / np.sqrt(past[i])).astype(weights.dtype)
    return model


def training_passages(
    docs: DataFrame, language: str = "lang", text: str = "text", per_language: int = 400, words: int = 48
) -> tuple[list[str], list[str]]:
    """A bounded sample: one passage of ``words`` words, from a random place, of
    ``per_language`` random documents in each language."""
    split = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    drawn = (
        docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
        .select(F.col(language).alias("language"), F.col(text).alias("text"), uniform(F.lit(1), F.col(text)).alias("u"))
        .withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("u", "text")))
        .where(F.col("n") <= per_language)
        .select("language", "u", split.alias("words"))
    )
    start = F.floor(F.col("u") * 1000003 % 1 * F.greatest(F.size("words") - words, F.lit(1))).cast("int") + 1
    rows = drawn.select("language", F.array_join(F.slice("words", start, words), " ").alias("passage"))
    rows = sorted((r["language"], r["passage"]) for r in rows.collect())
    rows = [r for r in rows if any(c.isalpha() for c in r[1])]
    return [r[1] for r in rows], [r[0] for r in rows]


def label_documents(
    docs: DataFrame, learn_from: Column, language: str = "lang", text: str = "text", per_language: int = 400
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of words in that
    language; these replace columns of the same name.

    Only rows where ``learn_from`` holds, with a language and a text, train the
    field; predictions read the text alone.  A null text, one without letters,
    or any text when nothing could be learned is ``und`` with score 0.
    """
    texts, languages = training_passages(docs.where(learn_from), language, text, per_language)
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, languages) if texts else None)
    wrapped = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    schema = T.StructType(
        [wrapped.schema["doc"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in groups(batch.column(1), 2 << 20):
                names, score = classify(shared.value, batch.column(1).slice(start, stop - start).to_pylist())
                rows = batch.column(0).slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([rows, pa.array(names, pa.string()), pa.array(score)], names=schema.names)

    result = wrapped.mapInArrow(labelled, schema)
    return with_outputs(result, "doc", {"lang_pred": F.col("lang_pred"), "score": F.col("score")})


def classify(model: Model | None, texts: list[str | None], part: int = 1 << 21) -> tuple[list[str], np.ndarray]:
    """The main language and its share of words for each text.  Long strings are
    scored ``part`` characters at a time, cut between words."""
    names, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if model is None:
        return names, shares
    joined = "\n".join(t or "" for t in texts)
    ends = np.cumsum([len((t or "").lower()) + 1 for t in texts])
    joined = joined.lower()
    scores, at, start = [], [], 0
    while start < len(joined):
        stop = start + part
        while stop < len(joined) and joined[stop].isalpha():
            stop += 1
        words = find_words(joined[start:stop])
        scores.append(model.scores(words))
        at.append(words.at + start)
        start = stop
    if not at or not sum(map(len, at)):
        return names, shares
    doc = np.searchsorted(ends, np.concatenate(at), side="right")
    lengths = np.bincount(doc, minlength=len(texts))
    chance, _ = forward_backward(np.concatenate(scores), lengths[lengths > 0], model.transitions)
    found = np.flatnonzero(lengths)
    share = np.add.reduceat(chance, np.cumsum(lengths[found]) - lengths[found]) / lengths[found, None]
    for i, best in zip(found, share.argmax(1), strict=True):
        names[i] = model.labels[best]
    shares[found] = np.minimum(share.max(1), 1.0)
    return names, shares
