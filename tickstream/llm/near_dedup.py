"""Near-duplicate documents by MinHash with tensored banding.

Two groups of small MinHash collections are computed; each pair of one
collection from either group is the key of a table, so ``n`` tables need only
about the square root of ``n`` collections.  Documents that share a key are
candidates; a link is confirmed on the full shingle sets.

Equal sets are merged first.  Within a key every document is compared with the
smallest and the largest one, then with the one that has the most links, not with
all others.  That joins most groups.  What is left are documents of different
components that share keys.  A document can only be linked further if most of its
shingles occur in other components too, which few have; those few are compared in
blocks, all pairs of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.common import Scratch, with_outputs
from tickstream.llm.components import connected_components
from tickstream.llm.shingles import FACTOR, mixed, shingle_sets
from tickstream.llm.sketches import Sketches


#: A block of documents compared at once has about so many rows and shingles at most.
BLOCK_ROWS = 500
BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class Banding:
    """``collections`` per group, of ``hashes`` MinHashes each.  The chance to
    miss a pair of similarity s is below 2 * (1 - s**hashes)**collections: 6e-4 at
    0.8 and 7e-5 at 0.85."""

    collections: int = 8
    hashes: int = 2

    def summaries(self, docs: DataFrame, size: int) -> DataFrame:
        """``node`` and ``text`` as ``node``, ``n`` (set size), ``digest`` (128 bits of
        the set) and ``bands``."""
        schema = T.StructType(
            [
                docs.schema["node"],
                T.StructField("n", T.LongType()),
                T.StructField("digest", T.BinaryType()),
                T.StructField("bands", T.ArrayType(T.LongType())),
            ]
        )

        def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = list(shingle_sets(batch.column(1), size))
                digests = [np.array([mixed(s).sum(), mixed(s ^ FACTOR).sum()], np.uint64).tobytes() for s in sets]
                bands = [b.view(np.int64) for b in signatures(iter(sets), self)]
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

        return docs.select("node", "text").mapInArrow(summarised, schema)

    def pair_keys(self) -> Column:
        """A key for each pair of one collection from either group."""
        many = self.collections
        return F.expr(
            f"flatten(transform(slice(bands, 1, {many}), (x, i) -> "
            f"transform(slice(bands, {many + 1}, {many}), (y, j) -> xxhash64(i, j, x, y))))"
        )

    def single_keys(self) -> Column:
        """A key for each collection of the first group."""
        return F.transform(F.slice("bands", 1, self.collections), lambda band, at: F.xxhash64(at, band))

    def alike(self, pairs: DataFrame, classes: DataFrame, least: int = 4) -> DataFrame:
        """The pairs ``a``, ``b`` for which at least ``least`` of the 16 stored numbers
        are equal.  Fewer have a chance of 4e-4 at a similarity of 0.8, and of 1e-5 at
        0.85."""
        bands = lambda side: classes.select(F.col("head").alias(side), F.col("bands").alias(f"bands_{side}"))
        equal = F.filter(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), lambda same: same)
        return pairs.join(bands("a"), "a").join(bands("b"), "b").where(F.size(equal) >= least).select("a", "b")

    def confirmed(self, pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
        """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
        text = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
        both = pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
        schema = T.StructType([both.schema["a"], both.schema["b"]])

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for one, other in zip(*(shingle_sets(batch.column(k), size) for k in (2, 3)), strict=True):
                    joint = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(100 * joint >= percent * (len(one) + len(other) - joint))
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

        return both.mapInArrow(compared, schema)

    def shingled(self, sets: DataFrame, size: int) -> DataFrame:
        """``sets`` with ``shingles`` in place of ``text``, its last column."""
        schema = T.StructType([*sets.schema.fields[:3], T.StructField("shingles", T.ArrayType(T.LongType()))])

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(3), size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], names=schema.names)

        return sets.mapInArrow(hashed, schema)

    def linked(self, rows: DataFrame, percent: int) -> DataFrame:
        """Links ``a``, ``b`` that join the similar documents of each ``task``."""
        node = rows.schema["node"].dataType

        def linked(batch: pa.Table) -> pa.Table:
            ids, component = (batch.column(c).combine_chunks() for c in ("node", "component"))
            lists = batch.column("shingles").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            similar = 100 * (joint := intersections(lists.flatten().to_numpy(), sizes)) >= percent * (sizes[:, None] + sizes - joint)
            _, component = np.unique(component.to_numpy(zero_copy_only=False), return_inverse=True)
            similar &= component[:, None] != component
            label = np.arange(len(sizes))
            while True:  # the smallest row reachable over links
                least = np.minimum(label, np.where(similar, label, len(label)).min(1, initial=len(label)))
                if (least == label).all():
                    break
                label = least
            moved = np.flatnonzero(label != np.arange(len(label)))
            return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(label[moved]))})

        return rows.groupBy("task").applyInArrow(linked, T.StructType([T.StructField("a", node), T.StructField("b", node)]))


def signatures(sets: Iterator[np.ndarray], banding: Banding) -> Iterator[np.ndarray]:
    """One number for every collection of both groups."""
    many = 2 * banding.collections * banding.hashes
    rng = np.random.default_rng(1)
    factor, shift = rng.integers(0, 1 << 63, (2, many, 1), np.uint64)
    factor |= np.uint64(1)
    for found in sets:
        least = np.full(many, np.iinfo(np.uint64).max)
        for start in range(0, len(found), 1 << 16):
            part = found[start : start + (1 << 16)]
            least = np.minimum(least, (((part * factor) ^ shift) * FACTOR).min(1))
        rows = least.reshape(-1, banding.hashes)
        key = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            key = mixed(key * FACTOR + column)
        yield key


def near_duplicates(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    banding: Banding | Sketches = Banding(),
    ident: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (the id is that smallest one); these replace columns
    of the same name.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more.  Texts without words, null ones included,
    and rows without an id are linked with nothing; without an id,
    ``component_id`` is null and the row is kept.  Rows that share an id are one
    document, linked with whatever any of them is linked with.  ``Sketches()`` as
    ``banding`` finds the same links with DataFrame functions only.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    named = docs.select(F.col(ident).alias("node"), F.col(text).alias("text"))
    rows = scratch.write(banding.summaries(named, size), "summaries")
    usable = rows.where("n > 0 and node is not null")
    # Equal sets are one class, named by its smallest id.
    classes = scratch.write(
        usable.groupBy("digest").agg(F.min("node").alias("head"), F.first("n").alias("n"), F.first("bands").alias("bands")), "classes"
    )
    texts = named.join(classes.select(F.col("head").alias("node")).distinct(), "node", "left_semi").dropDuplicates(["node"])
    links = link_classes(classes, texts, size, percent, banding, scratch)
    members = usable.select("node", "digest").join(classes.select("digest", "head"), "digest").select(F.col("node").alias("a"), F.col("head").alias("b"))
    found = connected_components(links.union(members.where("a <> b")), scratch, "all")
    wrapped = docs.select(F.struct("*").alias("doc"), F.col(ident).alias("node"))
    sizes = rows.where("node is not null").groupBy("node").agg(F.max("n").alias("n"))
    joined = wrapped.join(sizes, "node", "left").join(found, "node", "left")
    component = F.coalesce("component", "node")
    return with_outputs(
        joined,
        "doc",
        {
            "n_shingles": F.coalesce("n", F.lit(0)),
            "component_id": component,
            "kept": F.coalesce(component == F.col("node"), F.lit(True)),
        },
    )


def link_classes(
    classes: DataFrame, texts: DataFrame, size: int, percent: int, banding: Banding | Sketches, scratch: Scratch
) -> DataFrame:
    """Links ``a``, ``b`` that join all similar classes, if not all links there are."""
    member = F.struct(F.col("head").alias("node"), "n")
    keyed = classes.select(F.explode(banding.pair_keys()).alias("key"), member.alias("doc"))
    close = 100 * F.least("doc.n", "pivot.n") >= percent * F.greatest("doc.n", "pivot.n")
    pair = [F.least("doc.node", "pivot.node").alias("a"), F.greatest("doc.node", "pivot.node").alias("b")]

    # First round: the smallest and largest id of each shared key.
    ends = keyed.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("many")).where("many > 1")
    shared = scratch.write(keyed.join(ends, "key"), "shared")
    pairs = shared.select("doc", F.explode(F.array_distinct(F.array("low", "high"))).alias("pivot"))
    pairs = pairs.where((F.col("doc.node") != F.col("pivot.node")) & close).select(*pair).distinct()
    links = scratch.write(banding.confirmed(banding.alike(pairs, classes), texts, size, percent), "links-0")
    open_keys = shared.where("many > 3 and doc.node <> low.node and doc.node <> high.node").select("key", "doc")

    # Second round: the best-linked document of each key that is not in one component yet.
    active = undecided(open_keys, links, scratch, "second")
    best = active.groupBy("key").agg(F.max(F.struct("degree", "doc", "component")).alias("best"))
    best = best.select("key", F.col("best.doc").alias("pivot"), F.col("best.component").alias("pivot_component"))
    pairs = active.join(best, "key").where((F.col("component") != F.col("pivot_component")) & close).select(*pair).distinct()
    more = banding.confirmed(banding.alike(pairs, classes), texts, size, percent)
    links = scratch.write(links.union(more), "links-1")

    rest = undecided(open_keys, links, scratch, "rest").select(F.col("doc.node").alias("node"), "component").distinct()
    rest = rest.join(classes.select(F.col("head").alias("node"), banding.single_keys().alias("keys")), "node")
    return links.union(compared_in_blocks(rest, texts, size, percent, banding, scratch))


def undecided(keyed: DataFrame, links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The rows ``key``, ``doc`` of keys whose documents are in several components,
    with ``component`` and ``degree``, the document's number of links."""
    groups = connected_components(links, scratch, f"groups-{name}")
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    state = groups.join(degree, "node", "left")
    rows = keyed.withColumn("node", F.col("doc.node")).join(state, "node", "left").select(
        "key", "doc", F.coalesce("component", "node").alias("component"), F.coalesce("degree", F.lit(0)).alias("degree")
    )
    return scratch.write(rows.join(across(rows, "key"), "key", "left_semi"), f"undecided-{name}")


def across(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that occur in more than one component."""
    return rows.groupBy(column).agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select(column)


def compared_in_blocks(
    docs: DataFrame, texts: DataFrame, size: int, percent: int, banding: Banding | Sketches, scratch: Scratch
) -> DataFrame:
    """Links ``a``, ``b`` that join all similar documents of different components.

    ``docs`` has ``node``, ``component`` and ``keys``.  Similar documents share one of
    the keys, and each of them has at least ``percent`` of its shingles in common
    with the other.  So a document goes if fewer of its shingles occur in other
    components.
    """
    sets = docs.join(texts, "node").select("node", "component", "keys", "text")
    sets = scratch.write(banding.shingled(sets, size), "sets")
    single = sets.select("node", "component", F.explode("shingles").alias("shingle"))
    common = single.join(across(single, "shingle"), "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("common"))
    left = sets.join(common, "node").where(100 * F.col("common") >= percent * F.size("shingles")).drop("common")
    left = scratch.write(left, "left")

    banded = left.select("node", "component", F.size("shingles").cast("long").alias("n"), F.explode("keys").alias("key"))
    counts = banded.groupBy("key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"),
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
    )
    # A document meets every other block of its key once; the two blocks name the task.
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = banded.join(counts.where("lo <> hi").select("key", "blocks"), "key").select("key", "node", block.alias("block"), other.alias("other"))
    placed = placed.select("node", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    rows = placed.join(left.select("node", "component", "shingles"), "node")
    return scratch.write(banding.linked(rows, percent), "links-in-blocks")


def intersections(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each two sets share; ``values`` holds one set after another."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    row, starts = row[order], np.flatnonzero(np.diff(values[order], prepend=values[order][:1] - 1))
    many = np.diff(starts, append=len(row))
    joint = np.zeros((len(sizes), len(sizes)), np.int64)
    chosen = np.flatnonzero(many > 1)
    for start in range(0, len(chosen), 4096):
        part = chosen[start : start + 4096]
        at = np.repeat(starts[part] - (np.cumsum(many[part]) - many[part]), many[part]) + np.arange(many[part].sum())
        held = np.zeros((len(sizes), len(part)), np.float32)
        held[row[at], np.repeat(np.arange(len(part)), many[part])] = 1
        joint += (held @ held.T).astype(np.int64)
    return joint
