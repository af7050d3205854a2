"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents and the gaps left in sequences are both ordered by length.  In each
superstep the documents of one length, longest first, are matched with the
smallest gaps that hold them; documents that want the same gap are told apart by
their rank within the length, the gaps shrink, and the next length follows.
Documents and gaps of equal length are interchangeable, so the sweep works on how
many there are of each length.  These counts number at most the sequence length,
however large the corpus is.  What the sweep returns, rank ranges for each
length, is then looked up for all documents in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.common import Scratch
from tickstream.llm.tokens import WordEncoder, encode, groups

PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


#: Where a piece stands among those of its length: the task, and the rank within it.
RANK = [T.StructField("part", T.IntegerType()), T.StructField("rank", T.LongType())]


class Ranks:
    """Numbers the pieces of each length within a task."""

    def __init__(self, capacity: int):
        self.part, self.seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)

    def __call__(self, size: np.ndarray) -> list[pa.Array]:
        order = np.argsort(size, kind="stable")
        many = np.bincount(size, minlength=len(self.seen))
        rank = np.empty(len(size), np.int64)
        rank[order] = np.arange(len(size)) - np.repeat(np.cumsum(many) - many, many)
        rank += self.seen[size]
        self.seen += many
        return [pa.array(np.full(len(size), self.part, np.int32)), pa.array(rank)]


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, ident: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's token ids followed by ``end_id``, cut into pieces of at
    most ``capacity`` ids: the id column, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit).  Only longer documents are cut.  A null or empty text is
    ``end_id`` alone.  ``part`` and ``rank`` number the pieces of each length for
    :func:`pack`.
    """
    schema = T.StructType([T.StructField(ident, docs.schema[ident].dataType), *PIECE.fields, *RANK])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ranks = WordEncoder(tokenizer_path), Ranks(capacity)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for start, stop in groups(texts):
                ids, ends = encode(encoder, texts.slice(start, stop - start))
                ids = np.insert(ids, ends, end_id).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(capacity, sizes[row] - piece * capacity)
                offsets = np.concatenate([[0], np.cumsum(length)]) * 4
                values = pa.Array.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]
                )
                columns = [names.slice(start, stop - start).take(pa.array(row)), piece.astype(np.int32), piece * capacity, length]
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*columns, values.cast(pa.binary()), *ranks(length)], names=schema.names)

    return docs.select(ident, text).mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Slots for ``counts[length]`` documents of each length, and the number of
    sequences.

    A row of the result is: length, first rank, first sequence, documents per
    sequence, offset in the sequence; it holds until the next row of its length.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: (first sequence, how many)
    slots, used = [], 0
    for length in range(capacity, 0, -1):
        left, rank = counts.get(length, 0), 0
        free = length
        while left:
            while free < capacity and not gaps.get(free):
                free += 1
            if free >= capacity:  # no gap holds it
                free, runs = capacity, [(used, left)]
            else:
                runs = gaps.pop(free)
            each = free // length
            while runs and left:
                first, many = runs.pop()
                whole = min(many, left // each)
                if whole:
                    slots.append((length, rank, first, each, capacity - free))
                    gaps[free - each * length].append((first, whole))
                    rank, left = rank + whole * each, left - whole * each
                if whole < many and left:
                    slots.append((length, rank, first + whole, left, capacity - free))
                    gaps[free - left * length].append((first + whole, 1))
                    whole, rank, left = whole + 1, rank + left, 0
                if free == capacity:
                    used = first + whole
                elif whole < many:
                    runs.append((first + whole, many - whole))
            if free < capacity and runs:
                gaps[free].extend(runs)
    return np.array(slots, np.int64).reshape(-1, 5), used


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the rows of a sequence
    follow each other without gaps from 0 and fill at most ``capacity``.

    Lengths must lie from 1 to ``capacity``.  Input columns of the two names are
    replaced; an empty table stays empty.  The columns ``part`` and ``rank`` of
    :func:`tokenized_pieces` spare a pass over the rows and aren't returned.
    """
    spark = pieces.sparkSession
    scratch = Scratch(spark, "packing")
    given = [f for f in pieces.schema.fields if f in RANK]
    numbered = given == RANK
    left_out = {"sequence_id", "offset"} | ({f.name for f in RANK} if numbered else set())
    row = F.struct(*[c for c in pieces.columns if c.lower() not in left_out]).alias("row")
    wrapped = pieces.select(row, F.col(length).cast("int").alias("size"), *([f.name for f in RANK] if numbered else []))
    ranked_schema = T.StructType([*wrapped.schema.fields, *RANK])

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the rows of each length within the task."""
        ranks = Ranks(capacity)
        for batch in batches:
            size = batch.column(1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, *ranks(size)], names=ranked_schema.names)

    rows = scratch.write(wrapped if numbered else wrapped.mapInArrow(ranked, ranked_schema), "pieces")
    counts = scratch.write(rows.groupBy("size", "part").agg(F.count("*").alias("n")), "counts")
    totals = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(best_fit(totals, capacity)[0])

    # A piece's rank among all of its length: the ranks of earlier tasks come first.
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed_schema = T.StructType(
        [wrapped.schema["row"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        span = int(table[:, 1].max(initial=0)) + 1
        keys = (capacity - table[:, 0]) * span + table[:, 1]
        for batch in batches:
            size, rank = (batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2))
            slot = table[np.searchsorted(keys, (capacity - size) * span + np.minimum(rank, span - 1), side="right") - 1]
            place = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(slot[:, 2] + place // slot[:, 3]), pa.array(slot[:, 4] + place % slot[:, 3] * size)],
                names=placed_schema.names,
            )

    joined = rows.join(offsets, ["size", "part"]).select("row", "size", (F.col("rank") + F.col("before")).alias("rank"))
    return joined.mapInArrow(placed, placed_schema).select("row.*", "sequence_id", "offset")
