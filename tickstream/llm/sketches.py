"""Near-duplicate documents with DataFrame functions only.

The smallest hashes of a set of shingles are a sketch of it.  Similar sets have most
of their sketches in common, so documents that share two of the first hashes are
candidates; a link is confirmed on the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import WHITE_SPACE, ascii_lower


def shingle_set(words: str, size: int) -> Column:
    """The sorted hashes of the different ``size``-word shingles of the array column
    ``words``.  Fewer words count as one shingle; no words as none."""
    many = F.size(words)
    runs = F.arrays_zip(*[F.slice(words, 1 + at, many).alias(f"w{at}") for at in range(size)])
    # The last runs are shorter; they count only if there is no whole one.
    whole = F.slice(runs, 1, F.greatest(many - (size - 1), F.least(many, F.lit(1))))
    return F.sort_array(F.array_distinct(F.transform(whole, lambda run: F.xxhash64(run))))


def with_shingles(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with the set ``shingles`` in place of ``text``."""
    others = [c for c in rows.columns if c != "text"]
    parts = F.split(ascii_lower(F.coalesce("text", F.lit(""))), f"[{WHITE_SPACE}]+")
    words = rows.select(*others, F.filter(parts, lambda word: word != "").alias("words"))
    return words.select(*others, shingle_set("words", size).alias("shingles"))


def alike(one: str, other: str) -> Column:
    """Whether two sketches share at least 6 hashes, or half of a smaller set.  Fewer
    than 6 of 16 have a chance of 4e-5 at a similarity of 0.8."""
    return 2 * F.size(F.array_intersect(one, other)) >= F.least(F.size(one), F.size(other), F.lit(12))


def similar(one: str, other: str, percent: int) -> Column:
    """Whether two sets have a Jaccard similarity of ``percent`` or more."""
    joint = F.size(F.array_intersect(one, other))
    return 100 * joint >= percent * (F.size(one) + F.size(other) - joint)


@dataclass(frozen=True)
class Sketches:
    """The ``kept`` smallest hashes of each set; pairs of the first ``keyed`` are keys.
    Each of the union's smallest hashes is in both of two sets with the chance of their
    similarity s.  At 0.8 less than two of the first 8 are shared with a chance of 9e-5,
    and none of the first 6 with one of 7e-5."""

    kept: int = 16
    keyed: int = 8

    def summaries(self, docs: DataFrame, size: int) -> DataFrame:
        """``node`` and ``text`` as ``node``, ``n`` (set size), ``digest`` (128 bits of
        the set) and ``bands``, its sketch."""
        sets = with_shingles(docs.select("node", "text"), size)
        return sets.select(
            "node",
            F.size("shingles").cast("long").alias("n"),
            F.struct(F.xxhash64("shingles").alias("x"), F.xxhash64(F.lit(1), "shingles").alias("y")).alias("digest"),
            F.slice("shingles", 1, self.kept).alias("bands"),
        )

    def pair_keys(self) -> Column:
        """A key for each two of the first hashes."""
        return F.expr(
            f"flatten(transform(slice(bands, 1, {self.keyed}), (x, i) -> "
            f"transform(slice(slice(bands, 1, {self.keyed}), i + 2, {self.keyed}), y -> xxhash64(x, y))))"
        )

    def single_keys(self) -> Column:
        """The very first hashes."""
        return F.slice("bands", 1, self.keyed - 2)

    def alike(self, pairs: DataFrame, classes: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose sketches are alike."""
        bands = lambda side: classes.select(F.col("head").alias(side), F.col("bands").alias(f"bands_{side}"))
        return pairs.join(bands("a"), "a").join(bands("b"), "b").where(alike("bands_a", "bands_b")).select("a", "b")

    def confirmed(self, pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
        """The pairs ``a``, ``b`` whose full shingle sets are similar enough.  Each text
        that is in a pair is made a set once, before the pairs are joined."""
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = with_shingles(texts.join(nodes, "node", "left_semi"), size)
        side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("set_a", "set_b", percent)).select("a", "b")

    def shingled(self, sets: DataFrame, size: int) -> DataFrame:
        """``sets`` with ``shingles`` in place of ``text``, its last column."""
        return with_shingles(sets, size)

    def linked(self, rows: DataFrame, percent: int) -> DataFrame:
        """Links ``a``, ``b`` of all similar documents of each ``task``."""
        rows = rows.withColumn("bands", F.slice("shingles", 1, self.kept))
        side = lambda name: rows.select("task", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "task"])
        pairs = side("a").join(side("b"), "task").where("node_a < node_b and component_a <> component_b")
        found = pairs.where(alike("bands_a", "bands_b") & similar("shingles_a", "shingles_b", percent))
        return found.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
