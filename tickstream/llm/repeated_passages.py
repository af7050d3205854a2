"""Passages that occur in several documents are cut from all but the first.

A passage counts from ``size`` bytes.  Equal texts are merged first.  In the
others every window of ``size`` bytes has an anchor: the place in it whose next
few bytes hash lowest.  Equal windows have equal anchors, so only the
surroundings of anchors that occur more than once can repeat.

Most of them repeat as a whole, which their digests show.  Bytes are needed only
where an anchor has different surroundings, and then once for each: they are dealt
out by anchor, and hashes leave out what holds no window twice.  Each shard's suffix
array is built by induced sorting, and common prefixes of neighbouring suffixes show
which windows are equal.  Anchors with more surroundings than a suffix array should
hold are common phrases; their windows are dealt out by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import Scratch, join_summary, with_outputs
from tickstream.llm.shingles import FACTOR, mixed
from tickstream.llm.suffixes import equal_windows
from tickstream.llm.tokens import groups

#: Bytes that make an anchor.
ANCHOR = 24
#: Most bits of a map of hashes, as a power of two.  Maps only spare work: what is
#: marked by chance is sorted out later, so a full map costs time, not results.
MAP_BITS = 29
#: Bytes per suffix array.
SHARD_BYTES = 4 << 20
#: The eighth power of the factor, modulo 2 ** 64.
_EIGHTH = np.uint64(pow(int(FACTOR), 8, 1 << 64))
_SALT = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)


def eights(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from each place."""
    level, factor = _SALT[data], np.array([FACTOR])
    for width in (1, 2, 4):
        level = level[:-width] * factor + level[width:]
        factor = factor * factor
    return level


def anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with the same anchor: its hash, the first window
    and the number of windows."""
    if len(data) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = eights(data)
    least = mixed((eight[:-16] * _EIGHTH + eight[8:-8]) * _EIGHTH + eight[16:])
    # The lowest hash in each window, by overlapping halves.
    span, reach = size - ANCHOR + 1, 1
    hashes = least
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(hashes) - span + 1], least[span - reach :])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts], starts, np.diff(starts, append=len(least))


def text_bytes(batch: pa.RecordBatch, column: int) -> Iterator[np.ndarray]:
    for start, stop in groups(batch.column(column)):
        for text in pc.fill_null(batch.column(column).slice(start, stop - start), "").cast(pa.large_binary()).to_pylist():
            yield np.frombuffer(text, np.uint8)


def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows ``anchor``, ``context``, ``first``, ``digest``, sorted by anchor, in
    shards that hold all contexts of an anchor."""
    kept: list[tuple] = []
    total = 0
    for batch in batches:
        rows = zip(batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(2).to_numpy(), batch.column(3).to_pylist(), strict=True)
        for row in rows:
            if total >= SHARD_BYTES and row[0] != kept[-1][0]:
                yield kept
                kept, total = [], 0
            kept.append(row)
            total += len(row[1])
    if kept:
        yield kept


def bit_map(keys: DataFrame, bits: int) -> np.ndarray:
    """A map of ``2 ** bits`` bits that marks the highest bits of each ``key``."""
    place = F.shiftrightunsigned("key", 64 - bits) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        found[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part
    return found


def map_bits(count: int) -> int:
    """The size of a map for about ``count`` keys: eight bits each, or more."""
    return min(max((8 * count).bit_length(), 20), MAP_BITS)


def unused_bits(found: np.ndarray) -> int:
    """How many of a key's 64 bits the map doesn't tell apart."""
    return 64 - (8 * len(found)).bit_length() + 1


def is_marked(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys >> np.uint64(unused_bits(found))).astype(np.int64)
    return (found[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def repeated_anchors(texts: DataFrame, size: int) -> DataFrame:
    """Each ``key`` of an anchor that occurs more than once."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total = [], 0
            for data in text_bytes(batch, 0):
                kept.append(anchors(data, size)[0] >> np.uint64(16))
                total += len(kept[-1])
                if total > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view(np.int64))], names=["anchor"])
                    kept, total = [], 0
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view(np.int64))], names=["anchor"])

    repeated = texts.select("text").mapInArrow(found, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    return repeated.select(F.shiftleft("anchor", 16).alias("key"))


def surroundings(texts: DataFrame, size: int, columns: str, marked: Broadcast, digests: Broadcast | None = None, owners: Broadcast | None = None) -> DataFrame:
    """All windows around marked anchors, as some of these columns: ``doc`` and
    ``t1`` of the text, ``anchor``, ``start`` of the first window, ``many`` windows,
    the bytes they cover as ``context``, and the ``digest`` of these bytes.

    ``digests`` and ``owners`` narrow them to marked digests, and to digests marked
    for the very document.
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts_named = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            kept: list[dict[str, np.ndarray]] = []
            context: list[bytes] = []
            total = 0
            for i, data in enumerate(text_bytes(batch, 2)):
                hashes, starts, many = anchors(data, size)
                hit = is_marked(marked.value, hashes)
                hashes, starts, many, raw = hashes[hit], starts[hit], many[hit], data.tobytes()
                parts = [raw[s : s + m + size - 1] for s, m in zip(starts.tolist(), many.tolist(), strict=True)]
                # Together with the anchor's own hash, 64 bits tell contexts apart.
                digest = np.frombuffer(b"".join([blake2b(p, digest_size=8).digest() for p in parts]), np.uint64)
                hit = np.ones(len(parts), bool)
                if digests:
                    hit &= is_marked(digests.value, digest)
                if owners:
                    hit &= is_marked(owners.value, digest ^ owner_bits(docs[i], owners.value))
                row = {"anchor": hashes.view(np.int64), "digest": digest.view(np.int64), "start": starts.astype(np.int32), "many": many.astype(np.int32)}
                row |= {"doc": np.full(len(hit), docs[i]), "t1": np.full(len(hit), texts_named[i])}
                kept.append({name: row[name][hit] for name in names if name != "context"})
                total += int(hit.sum())
                if "context" in names:
                    context += [parts[k] for k in np.flatnonzero(hit)]
                if total > 50_000 or len(kept) > 500 or i == len(docs) - 1:
                    arrays = [pa.array(context, pa.binary()) if n == "context" else pa.array(np.concatenate([k[n] for k in kept])) for n in names]
                    yield pa.RecordBatch.from_arrays(arrays, names=names)
                    kept, context, total = [], [], 0

    return texts.select("doc", "t1", "text").mapInArrow(found, columns)


def owner_bits(doc: int, found: np.ndarray) -> np.uint64:
    """The lowest bits of a document's id, moved to where a map looks."""
    return np.uint64((int(doc) << unused_bits(found)) & ((1 << 64) - 1))


def split_by_size(contexts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The contexts of anchors with up to ``most`` bytes of them, and the others."""
    busy = contexts.groupBy("anchor").agg(F.sum(F.octet_length("context")).alias("total")).where(F.col("total") > most)
    busy = F.broadcast(busy.select("anchor"))
    return contexts.join(busy, "anchor", "left_anti"), contexts.join(busy, "anchor", "left_semi")


def judged_by_hash(contexts: DataFrame, size: int) -> DataFrame:
    """What :func:`judged_contexts` finds, by 128-bit hashes of single windows."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.octet_length("context") - size), lambda at: F.unhex(F.md5(F.substring(F.col("context"), at + 1, F.lit(size))))
    )
    windows = contexts.select("anchor", "digest", "first", F.posexplode_outer(hashes).alias("at", "window"))
    owners = windows.groupBy("window").agg(F.min("first").alias("least"), F.max("first").alias("last")).where("least < last")
    earlier = windows.join(owners, "window").where("least < first").groupBy("anchor", "digest").agg(F.sort_array(F.collect_list("at")).alias("earlier"))
    return contexts.select("anchor", "digest", "first").join(earlier, ["anchor", "digest"], "left")


def shared_parts(contexts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts with windows that may occur twice, and for each of them the first
    such window and the end of the last one.  Hashes tell, so none is missed."""
    sizes = np.array([len(c) for c in contexts])
    many = sizes - size + 1
    owner = np.repeat(np.arange(len(sizes)), many)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    at = place + (np.cumsum(sizes) - sizes)[owner]
    eight = eights(np.frombuffer(b"".join(contexts), np.uint8))
    windows = np.zeros(len(at), np.uint64)
    for step in [*range(0, size - 8, 8), size - 8]:
        windows = windows * _EIGHTH + eight[at + step]
    order = np.argsort(windows)
    equal = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    twice = np.zeros(len(at), bool)
    twice[order[equal]] = twice[order[equal + 1]] = True
    owner, place = owner[twice], place[twice]
    edge = np.flatnonzero(np.diff(owner, prepend=-1))
    return owner[edge], place[edge], place[np.append(edge[1:], len(place))[: len(edge)] - 1] + size


def earlier_windows(contexts: list[bytes], first: np.ndarray, size: int) -> list[np.ndarray | None]:
    """For each context the windows that one with a smaller ``first`` has as well."""
    lists: list[np.ndarray | None] = [None] * len(contexts)
    used, low, high = shared_parts(contexts, size)
    if not len(used):
        return lists
    sizes, first = high - low, first[used]
    parts = [contexts[i][a:b] for i, a, b in zip(used.tolist(), low.tolist(), high.tolist(), strict=True)]
    data = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    string = data.astype(np.uint16) + np.uint16(1)
    string[starts + sizes] = 0
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    valid = np.arange(len(data)) + size <= (starts + sizes)[owner]
    order, new = equal_windows(string, data, valid, size)
    least = np.minimum.reduceat(first[owner[order]], np.flatnonzero(new))
    earlier = order[least[np.cumsum(new) - 1] < first[owner[order]]]
    earlier.sort()
    at = owner[earlier]
    cuts = np.flatnonzero(np.diff(at, prepend=-1))
    windows = np.split((earlier - starts[at] + low[at]).astype(np.int32), cuts[1:]) if len(cuts) else []
    for i, places in zip(used[at[cuts]].tolist(), windows, strict=True):
        lists[i] = places
    return lists


def judged_contexts(contexts: DataFrame, size: int) -> DataFrame:
    """For each different context (``anchor``, ``digest``, ``first`` document,
    ``context``) the windows that an earlier document has as well."""
    contexts, busy = split_by_size(contexts, SHARD_BYTES)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sharded(batches):
            first = np.array([r[2] for r in rows])
            lists = earlier_windows([r[1] for r in rows], first, size)
            columns = [pa.array([r[0] for r in rows]), pa.array([r[3] for r in rows], pa.int64()), pa.array(first), pa.array(lists, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "digest", "first", "earlier"])

    judged = (
        contexts.select("anchor", "context", "first", "digest")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compared, "anchor long, digest long, first long, earlier array<int>")
    )
    return judged.unionByName(judged_by_hash(busy, size))


def cut_repeated_passages(docs: DataFrame, size: int = 50, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_text`` (the remaining UTF-8 bytes, joined); these replace
    columns of the same name.

    A byte goes if it lies in a string of ``size`` bytes that also starts in a
    document with a smaller id; what is removed elsewhere does not matter.  Ids
    must be whole numbers; rows without one come after all others.  Rows that
    share an id do not count as earlier than each other.  A null text is empty.
    """
    if size < ANCHOR:
        raise ValueError(f"size must be {ANCHOR} or more")
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    rank = F.coalesce(F.col(ident).cast("long"), F.lit((1 << 63) - 1))
    # Equal texts are named by two hashes; the smallest id stands for them.
    name = [F.xxhash64(F.lit(k), F.coalesce(F.col(text), F.lit(""))).alias(f"t{k}") for k in (1, 2)]
    named = scratch.write(docs.select(rank.alias("doc"), *name, F.octet_length(text).alias("bytes")), "names")
    copied = named.groupBy("t1", "t2").agg(F.min("doc").alias("first_copy"), F.count("*").alias("copies"))
    copied = scratch.write(copied.where("copies > 1").select(F.col("t1").alias("c1"), F.col("t2").alias("c2"), "first_copy"), "copied")
    same = (F.col("t1") == F.col("c1")) & (F.col("t2") == F.col("c2"))
    texts = join_summary(docs.select(rank.alias("doc"), *name, F.col(text).alias("text")), copied, same, "left")
    texts = scratch.write(texts.where("first_copy is null or doc = first_copy").select("doc", "t1", "text"), "texts")

    def shared_map(keys: DataFrame, count: int) -> Broadcast:
        marks = spark.sparkContext.broadcast(bit_map(keys, map_bits(count)))
        scratch.release_shuffles()
        return marks

    # About one anchor in 14 bytes; less than half of them repeat.
    n_bytes = named.agg(F.sum("bytes")).first()[0] or 0
    repeated = shared_map(repeated_anchors(texts, size), n_bytes // 32)
    contexts = surroundings(texts, size, "anchor long, digest long, doc long", repeated)
    contexts = contexts.groupBy("anchor", "digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    contexts = scratch.write(contexts, "contexts")
    scratch.release_shuffles()

    # Different surroundings of one anchor may have windows in common.
    varied = contexts.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first").alias("least"), F.max("last").alias("most"))
    n_contexts = contexts.count()
    varied = shared_map(varied.where("n > 1 and least < most").select(F.col("anchor").alias("key")), n_contexts // 4)
    first = F.shiftleft("first", 64 - map_bits(n_contexts))
    owners = shared_map(contexts.select(F.col("digest").bitwiseXOR(first).alias("key")), n_contexts)
    whole = surroundings(texts, size, "anchor long, digest long, doc long, context binary", varied, owners=owners)
    whole = whole.groupBy("anchor", "digest").agg(F.min("doc").alias("first"), F.first("context").alias("context"))
    whole = scratch.write(whole, "surroundings")
    varied.destroy()
    owners.destroy()
    earlier = judged_contexts(whole, size).where("earlier is not null")
    earlier = scratch.write(earlier.select("anchor", "digest", "earlier"), "earlier")
    scratch.drop("surroundings")
    scratch.release_shuffles()

    # A context's own first document keeps what no earlier one has; others lose all.
    verdicts = contexts.join(earlier, ["anchor", "digest"], "left").where("first < last or earlier is not null")
    verdicts = scratch.write(verdicts.select("anchor", "digest", "first", "earlier"), "verdicts")
    scratch.drop("contexts")
    repeats = shared_map(verdicts.select(F.col("digest").alias("key")), n_contexts)
    places = surroundings(texts, size, "anchor long, digest long, doc long, t1 long, start int, many int", repeated, digests=repeats)
    later = F.col("doc") > F.col("first")
    gone = (
        places.join(verdicts, ["anchor", "digest"])
        .where(later | F.col("earlier").isNotNull())
        .select("doc", "t1", F.struct("start", F.when(later, F.col("many")).otherwise(0).alias("many"), F.when(~later, F.col("earlier")).alias("windows")).alias("run"))
        .groupBy("doc", "t1")
        .agg(F.collect_list("run").alias("gone"))
    )
    copies = join_summary(named, copied, same).where("doc > first_copy").select("doc", "t1").distinct()
    fates = gone.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    fates = scratch.write(fates, "fates")
    repeated.destroy()
    repeats.destroy()
    for table in ("texts", "verdicts", "earlier"):
        scratch.drop(table)
    scratch.release_shuffles()
    wrapped = docs.select(F.struct("*").alias("row"), rank.alias("doc"), name[0], F.col(text).alias("text")).join(fates, ["doc", "t1"], "left")
    wrapped = wrapped.select("row", "text", F.coalesce("copy", F.lit(False)).alias("copy"), *[F.col(f"gone.{c}").alias(c) for c in ("start", "many", "windows")])
    outputs = ["n_bytes", "n_removed", "n_spans", "kept_text"]
    out = wrapped.select("row", *[F.lit(0).cast("long").alias(n) for n in outputs[:3]], F.lit(b"").alias("kept_text")).schema

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, starts, many, windows = (batch.column(k) for k in (2, 3, 4, 5))
            results = []
            for i, data in enumerate(text_bytes(batch, 1)):
                edges = np.zeros(len(data) + 1, np.int64)
                if copies[i].as_py():
                    edges[0] = len(data) >= size
                elif starts[i].is_valid:
                    runs, lengths, lists = starts[i].values.to_numpy(), many[i].values.to_numpy(), windows[i].values
                    single = np.repeat(runs, pc.fill_null(pc.list_value_length(lists), 0).to_numpy()) + lists.flatten().to_numpy()
                    runs, lengths = runs[lengths > 0], lengths[lengths > 0]
                    np.add.at(edges, np.concatenate([runs, single]), 1)
                    np.add.at(edges, np.concatenate([runs + lengths - 1, single]) + size, -1)
                cut = np.cumsum(edges[:-1]) > 0
                spans = np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1)
                results.append((len(data), int(cut.sum()), spans, data[~cut].tobytes()))
            columns = list(zip(*results, strict=True))
            arrays = [pa.array(c, pa.int64()) for c in columns[:3]] + [pa.array(columns[3], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=out.names)

    return with_outputs(wrapped.mapInArrow(removed, out), "row", {n: F.col(n) for n in outputs})
