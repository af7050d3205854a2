"""Prefixes that conversations share, as the nodes of a trie.

Equal conversations collapse into one sequence with a weight first, so that only
different sequences are unfolded into their prefixes.  Sequences that are a proper
prefix of another are found by an anti-join; the others are the leaves.  Weights
are then added up per prefix.

A prefix is known by its length and a 128-bit fingerprint: the XOR of the
fingerprints of its turns, each of which depends on the turn's place.  Texts are
not moved.  Long conversations are worked on in blocks of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import Scratch, join_summary

#: Turns of one conversation that a task puts in order.
BLOCK = 10_000

PREFIX = ["depth", "a", "b"]


def block_of(place: Column) -> Column:
    """A number that grows with ``place``; null comes first."""
    return F.coalesce(F.floor(place / BLOCK), F.lit(-(2**63)).cast("long"))


def running(
    rows: DataFrame, order: list[Column], totals: dict[str, tuple[Callable[[Column], Column], Column]], scratch: Scratch, name: str
) -> DataFrame:
    """``rows`` with totals over all rows of their ``seq`` up to them.

    Each ``block`` of a sequence is added up on its own; what earlier blocks hold is
    joined to the later ones of the few sequences that have several.  A total is a
    sum, or an XOR if its name is ``a`` or ``b``.
    """
    so_far = Window.partitionBy("seq", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("seq").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("seq", "block").agg(*[f(c).alias(k) for k, (f, c) in totals.items()])
    fold = {k: F.bit_xor if k in ("a", "b") else F.sum for k in totals}
    carried = blocks.select("seq", "block", *[fold[k](F.col(k)).over(earlier).alias(f"carried_{k}") for k in totals])
    carried = scratch.write(carried.where(F.col(f"carried_{next(iter(totals))}").isNotNull()), f"carried-{name}")
    local = rows.select("*", *[f(c).over(so_far).alias(f"so_far_{k}") for k, (f, c) in totals.items()])
    joined = join_summary(local, carried.withColumnsRenamed({"seq": "its", "block": "at"}), (F.col("seq") == F.col("its")) & (F.col("block") == F.col("at")), "left")
    zero = F.lit(0).cast("long")
    add = lambda k: (lambda x, y: x.bitwiseXOR(y)) if k in ("a", "b") else (lambda x, y: x + y)
    kept = [c for c in rows.columns if c not in totals]
    return joined.select(*kept, *[add(k)(F.col(f"so_far_{k}"), F.coalesce(f"carried_{k}", zero)).alias(k) for k in totals])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and where each of them ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow their number, null first; those of equal number follow a
    hash of role and text.  Null roles and texts count as empty, repeated rows as
    turns.  Rows without ``conv_id`` are left out.  ``conversations`` may list ids
    (``conv_id``) of conversations without any turn.

    The first table has a row per different prefix, the empty one included:
    ``conv_id`` (the smallest of the conversations that start with it), ``depth``
    (its turns), ``parent_conv_id`` (``conv_id`` of the prefix one turn shorter),
    ``n_convs``, ``n_children``, ``n_leaves`` (prefixes without children among it and
    those that start with it) and ``saved_tokens`` (characters that need no second
    look if each prefix is read once: over the same prefixes, the last turn's
    characters for every conversation but one).  ``conv_id`` and ``depth`` identify a
    prefix.  The second table has ``member``, a conversation, and the ``conv_id`` and
    ``depth`` of the whole of it.  No conversations give empty tables.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    marks = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("seq"), "turn", block_of(F.col("turn")).alias("block"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two"),
        F.char_length(text).cast("long").alias("chars"),
    )
    order = [F.asc_nulls_first("turn"), F.col("one"), F.col("two")]
    placed = running(marks, order, {"depth": (F.count, F.lit(1))}, scratch, "places").select(
        "seq", "depth", "chars", F.xxhash64("depth", "one", "two").alias("a"), F.xxhash64("two", "one", "depth").alias("b")
    )
    placed = scratch.write(placed, "turns")

    # One row per conversation, then one per different sequence.
    zero = F.lit(0).cast("long")
    start = [zero.alias(c) for c in ("depth", "chars", "a", "b")]
    known = placed
    if conversations is not None:
        known = placed.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").alias("seq"), *start))
    whole = known.groupBy("seq").agg(F.max("depth").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"))
    whole = scratch.write(whole, "conversations")
    sequences = whole.groupBy(*PREFIX).agg(F.min("seq").alias("seq"), F.count("*").alias("weight"), F.max("chars").alias("all_chars"))
    sequences = scratch.write(sequences, "sequences")

    # All prefixes of every sequence.  ``before`` and the parent leave out the last turn.
    def with_blocks(rows: DataFrame, *columns: str) -> DataFrame:
        """A row for each block of turns, so that long sequences are spread."""
        return rows.select(F.col("seq").alias("its"), *columns, F.explode(F.sequence(zero, F.floor(F.col("depth") / BLOCK))).alias("at"))

    here = (F.col("seq") == F.col("its")) & (F.col("block") == F.col("at"))
    chosen = placed.withColumn("block", F.floor(F.col("depth") / BLOCK)).join(with_blocks(sequences), here, "left_semi")
    own = chosen.select("*", F.col("a").alias("own_a"), F.col("b").alias("own_b"), F.col("chars").alias("own_chars"))
    sums = {"a": (F.bit_xor, F.col("a")), "b": (F.bit_xor, F.col("b")), "chars": (F.sum, F.col("chars"))}
    prefixes = running(own, [F.col("depth")], sums, scratch, "prefixes").select(
        "seq", "block", *PREFIX, (F.col("chars") - F.col("own_chars")).alias("before"),
        F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"),
    )
    none = F.lit(None).cast("long")
    root = sequences.select("seq", zero.alias("block"), *[zero.alias(c) for c in (*PREFIX, "before")], none.alias("up_a"), none.alias("up_b"))
    prefixes = scratch.write(prefixes.unionByName(root), "prefixes")

    nodes = prefixes.groupBy(*PREFIX).agg(*[F.min(c).alias(c) for c in ("seq", "before", "up_a", "up_b")])
    nodes = scratch.write(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    leaves = sequences.join(children, PREFIX, "left_anti").select("seq", F.lit(1).alias("leaf"))

    # From some depth on, a sequence is the smallest of all that share its prefixes.
    # The characters of each prefix count once there, and once per conversation.
    first = nodes.groupBy("seq").agg(F.min("before").alias("first"), F.lit(True).alias("owns"))
    facts = sequences.select("seq", "depth", "weight", "all_chars").join(first, "seq", "left").join(leaves, "seq", "left")
    facts = with_blocks(facts, "weight", "all_chars", "first", "owns", "leaf")
    read_once = F.when(F.col("owns"), F.col("all_chars") - F.greatest("before", "first")).otherwise(0)
    sums = prefixes.join(facts, here).groupBy(*PREFIX).agg(
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("all_chars") - F.col("before")) - read_once).alias("saved_tokens"),
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("seq").alias("parent_conv_id"))
    trie = (
        nodes.join(sums, PREFIX).join(children, PREFIX, "left").join(parents, ["depth", "up_a", "up_b"], "left")
        .select(
            F.col("seq").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
            F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        )
    )
    members = whole.select(*PREFIX, F.col("seq").alias("member"))
    ends = members.join(nodes.select(*PREFIX, F.col("seq").alias("conv_id")), PREFIX).select("conv_id", "depth", "member")
    return trie, ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """Per ``conv_id`` and ``depth``, ``ends_sha256``: the SHA-256 of the members'
    ids in ascending order, joined by commas.

    Ids are joined in blocks of neighbours; a task then reads the blocks of a prefix
    one after another, so that no list is ever held whole.
    """
    blocks = ends.groupBy("conv_id", "depth", F.shiftright("member", 12).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("member")), lambda m: m.cast("string")), ",").alias("ids")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                if key == (conv, depth):
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (conv, depth), hashlib.sha256(ids.encode())
            yield as_batch(done)
        if key:
            yield as_batch([(*key, digest.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "depth", "ends_sha256"])

    ordered = blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(digests, "conv_id long, depth long, ends_sha256 string")
