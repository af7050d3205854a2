"""Near-duplicate vectors by cross-polytope hashing.

Each table flips signs at random and applies a fast Hadamard transform, three
times over; a vector's bucket is the axis it then lies closest to, in each of a
few such rotations.  Every vector also probes the buckets of its next-closest
axes.  Vectors that meet in a bucket are compared exactly.

Equal vectors are merged first.  A bucket is compared in blocks of bounded size,
one pair of blocks at a time, so a large bucket spreads over many tasks and none
holds it whole.  A pair that meets in several buckets counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.common import Scratch, with_outputs
from tickstream.llm.components import connected_components


@dataclass(frozen=True)
class Polytopes:
    """``tables`` of ``rotations`` each, and ``probes`` buckets per vector and
    table."""

    tables: int = 8
    rotations: int = 3
    probes: int = 3


#: Vectors per block of a bucket.
BLOCK = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the last axis, a power of two long."""
    size, half = x.shape[1], 1
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([a + b, a - b], 2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def buckets(units: np.ndarray, labels: np.ndarray, shape: Polytopes) -> np.ndarray:
    """Bucket numbers of unit vectors: a row for each, ``tables * probes`` wide."""
    size = 1 << max(int(units.shape[1] - 1).bit_length(), 1)
    padded = np.pad(units, ((0, 0), (0, size - units.shape[1])))
    rng = np.random.default_rng(size)
    out = []
    for table in range(shape.tables):
        axes, near = [], []
        for _ in range(shape.rotations):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], size))
            both = np.concatenate([turned, -turned], 1)
            best = np.argsort(-both, 1)[:, : shape.probes]
            axes.append(best)
            near.append(np.take_along_axis(both, best, 1))
        # The closest axes of all rotations, then one of them replaced by the runner-up.
        choice = np.zeros((len(units), 1, shape.rotations), np.int64)
        others = np.stack([near[r][:, 0] - near[r][:, 1] for r in range(shape.rotations)], 1)
        turns = np.argsort(others, 1)[:, : shape.probes - 1]
        probes = [choice]
        for k in range(turns.shape[1]):
            probe = choice.copy()
            probe[np.arange(len(units)), 0, turns[:, k]] = 1
            probes.append(probe)
        for probe in probes:
            key = np.full(len(units), table, np.int64)
            for r in range(shape.rotations):
                key = key * (2 * size) + axes[r][np.arange(len(units)), probe[:, 0, r]]
            out.append(key * 1_000_003 + labels)
    return np.stack(out, 1)


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of length one, in double precision."""
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(
    rows: DataFrame,
    cosine: float = 0.98,
    shape: Polytopes = Polytopes(),
    ident: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``rows`` with ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable over links) and ``kept`` (the id is that one);
    these replace columns of the same name.

    Vectors of the same label are linked if their cosine is at least ``cosine``.
    Null or zero vectors, vectors with null or non-finite components, and rows
    without a label or an id are linked with nothing; without an id,
    ``component_id`` is null and the row is kept.  Only vectors of equal length
    are compared.  Rows that share an id are one vector with the same links.
    """
    scratch = Scratch(rows.sparkSession, "near-vectors")
    named = rows.select(F.col(ident).alias("node"), F.col(vector).alias("v"), F.col(label).alias("label"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = named.where(F.col("node").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    usable = usable.withColumn("digest", F.unhex(F.md5(F.concat_ws(",", F.col("v").cast("array<string>")))))
    classes = scratch.write(
        usable.groupBy("label", "digest").agg(F.min("node").alias("head"), F.countDistinct("node").alias("copies"), F.first("v").alias("v")),
        "classes",
    )
    schema = T.StructType([classes.schema["label"], *classes.schema.fields[2:], T.StructField("keys", T.ArrayType(T.LongType()))])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, labels = batch.column(3), batch.column(4).to_numpy(zero_copy_only=False)
            sizes = np.array([len(v) for v in vectors])
            keys = np.empty(len(sizes), object)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                found = buckets(unit_vectors(vectors.take(pa.array(at))), labels[at] % 1_000_003, shape)
                for i, row in zip(at, found, strict=True):
                    keys[i] = row * 4096 + size % 4096
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(list(keys), pa.list_(pa.int64()))], names=schema.names)

    coded = classes.select("label", "head", "copies", "v", F.xxhash64("label").alias("l")).mapInArrow(hashed, schema)
    coded = scratch.write(coded, "coded")
    keyed = coded.select("label", F.explode("keys").alias("key"))
    crowds = keyed.groupBy("label", "key").agg(F.count("*").alias("many")).where("many > 1")
    crowds = crowds.withColumn("blocks", F.ceil(F.col("many") / BLOCK).cast("int"))
    member = F.struct("head", "copies", "v", "keys").alias("member")
    # A block meets itself and every other block of its bucket once.
    block = F.pmod(F.xxhash64("member.head"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (
        coded.select("label", F.explode("keys").alias("key"), member)
        .join(crowds, ["label", "key"])
        .select("label", "key", "member", block.alias("block"), other.alias("other"))
        .select("label", "key", "member", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )

    out = T.StructType([T.StructField("a", named.schema["node"].dataType), T.StructField("b", named.schema["node"].dataType), T.StructField("n", T.LongType())])

    def compared(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """For each vector, how many others it is linked with here for the first
        time, and the smallest one it is connected with here."""
        members = pd.DataFrame(list(group["member"]))
        heads, copies = members["head"].to_numpy(), members["copies"].to_numpy()
        units = unit_vectors(pa.array(members["v"].map(list)))
        keys = np.stack([np.sort(k) for k in members["keys"]])
        side = group["block"].to_numpy()
        close = units @ units.T >= cosine
        _, bucket, i, j = key
        if i != j:
            close &= side[:, None] != side[None, :]
        np.fill_diagonal(close, False)
        one, two = np.nonzero(close)
        first = np.ones(len(one), bool)
        for start in range(0, len(one), 1 << 16):
            a, b = keys[one[start : start + (1 << 16)]], keys[two[start : start + (1 << 16)]]
            shared = np.full(len(a), np.iinfo(np.int64).max)
            for column in b.T:
                shared = np.where((a == column[:, None]).any(1), np.minimum(shared, column), shared)
            first[start : start + len(a)] = shared == bucket
        count = np.bincount(one[first], copies[two[first]], len(heads)).astype(np.int64)
        least, before = heads.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, one, before[two])
        at = np.flatnonzero((count > 0) | (least != heads))
        return pd.DataFrame({"a": heads[at], "b": least[at], "n": count[at]})

    links = scratch.write(spread.groupBy("label", "key", "i", "j").applyInPandas(compared, out), "links")
    counts = links.groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("n"))
    members = usable.select("node", "label", "digest").distinct().join(classes.select("label", "digest", "head", "copies"), ["label", "digest"])
    linked = (
        members.join(counts, "head", "left")
        .groupBy("node")
        .agg(F.sum(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    pairs = links.select("a", "b").union(members.select(F.col("node"), F.col("head")).where("node <> head"))
    found = connected_components(pairs, scratch, "all")
    wrapped = rows.select(F.struct("*").alias("doc"), F.col(ident).alias("node"))
    joined = wrapped.join(linked, "node", "left").join(found, "node", "left")
    component = F.coalesce("component", "node")
    return with_outputs(
        joined,
        "doc",
        {
            "n_links": F.coalesce("n", F.lit(0)),
            "component_id": component,
            "kept": F.coalesce(component == F.col("node"), F.lit(True)),
        },
    )
