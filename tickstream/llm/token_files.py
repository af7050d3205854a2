"""Token ids of whole texts as ORC files in the order of the document ids.

Folder ``ids`` holds one row per document.  ORC stores its ids, and the numbers
beside them, as run-length encoded integers, in stripes that tasks read in
parallel.  Row indexes and a Bloom filter on the document id let a reader skip
what can't hold the documents it asks for.  Folder ``index`` has one row per file
of ``ids``: its documents, its ids and how many ids the files before it hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.llm.common import join_summary
from tickstream.llm.tokens import encode, groups, shared_encoder

#: Rows between two entries of a row index; long texts make for large rows.
INDEX_STRIDE = 1000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, ident: str = "doc_id", text: str = "text"
) -> None:
    """Write the token ids of every text, followed by ``end_id``, to a new folder.

    Documents are written in ascending order of ``ident``, null first; rows of
    equal id are ordered by a hash of their text.  A null or empty text is
    ``end_id`` alone.  Other columns are left out.  An empty table gives files
    without rows.
    """
    schema = T.StructType(
        [
            T.StructField(ident, docs.schema[ident].dataType),
            T.StructField("file_number", T.IntegerType()),
            T.StructField("place", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
        ]
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = shared_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for start, stop in groups(texts):
                ids, ends = encode(encoder, texts.slice(start, stop - start))
                ids = np.insert(ids, ends, end_id).astype(np.int32)
                ends = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                yield pa.RecordBatch.from_arrays(
                    [
                        names.slice(start, stop - start),
                        pa.array(np.full(stop - start, part, np.int32)),
                        pa.array(written + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                    ],
                    names=schema.names,
                )
                written += int(ends[-1])

    order = [F.col(ident), F.xxhash64(text)]
    ordered = docs.select(ident, text).repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.mapInArrow(encoded, schema)
        .write.option("orc.bloom.filter.columns", ident)
        .option("orc.row.index.stride", INDEX_STRIDE)
        .orc(f"{folder}/ids")
    )
    files = (
        docs.sparkSession.read.schema(schema).orc(f"{folder}/ids")
        .groupBy("file_number")
        .agg(
            F.min(ident).alias("first_id"), F.max(ident).alias("last_id"),
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # One row per file, so a single task adds them up.
    earlier = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).write.orc(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: its id, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``tokens``.  Filters on the id reach the files."""
    rows, index = spark.read.orc(f"{folder}/ids"), spark.read.orc(f"{folder}/index")
    files = index.select(F.col("file_number").alias("number"), "tokens_before")
    start = (F.col("tokens_before") + F.col("place")).alias("start")
    return join_summary(rows, files, F.col("file_number") == F.col("number")).select(rows.columns[0], start, "n_tokens", "tokens")


def read_span(spark: SparkSession, folder: str, first: int, stop: int) -> DataFrame:
    """The token ids at places ``first`` to ``stop`` (exclusive) of all ids in a
    row: per document its id, ``start`` (of what is returned) and ``tokens``."""
    rows = read_token_files(spark, folder).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > first))
    skipped = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    taken = F.least(F.lit(stop) - F.col("start"), F.col("n_tokens")) - skipped
    return rows.select(
        rows.columns[0], (F.col("start") + skipped).alias("start"),
        F.slice("tokens", (skipped + 1).cast("int"), taken.cast("int")).alias("tokens"),
    )
