"""The text and embedding operators applied to whole tables.

Every job takes a session and the folder that holds the tables, and returns one
row per document, piece or vector.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.common import Scratch, read_table
from tickstream.llm.embedding_dedup import near_duplicate_vectors
from tickstream.llm.language_id import label_documents
from tickstream.llm.license_scan import find_licenses
from tickstream.llm.line_dedup import drop_common_lines
from tickstream.llm.mixing import draw_number, mix_sources, word_count
from tickstream.llm.near_dedup import near_duplicates
from tickstream.llm.packing import pack, tokenized_pieces
from tickstream.llm.personal_data import KINDS, find_personal_data
from tickstream.llm.quality_rules import apply_quality_rules
from tickstream.llm.repeated_passages import cut_repeated_passages
from tickstream.llm.source_audit import compare_sources
from tickstream.llm.token_files import read_token_files, write_token_files
from tickstream.workspace import new_run_dir


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def label_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with ``quality_weight``: 1.5 for documents labelled good, 0.5 for
    bad ones, 1 for those without a label."""
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg((0.5 + F.avg("quality")).alias("quality_weight"))
    )
    return docs.join(labels, docs["doc_id"] == labels["labelled_id"], "left").drop("labelled_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, sf_dir, "documents")
    docs = docs.select("doc_id", "source", word_count("text").alias("words"), draw_number("doc_id", "text").alias("draw"))
    docs = label_weight(spark, Scratch(spark, "source-mix").write(docs, "documents"), sf_dir)
    mix = mix_sources(docs, (3, 1, 2), 1.5, 2.0, F.col("quality_weight"), size=F.col("words"), draw=F.col("draw"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once lines of ten or more documents are gone."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = drop_common_lines(docs, min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes all quality rules."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, min_words=50, max_repeated_percent=50).drop("text")


def sequence_packing(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = tokenized_pieces(docs, tokenizer_path or default_tokenizer(), capacity=2048, end_id=0)
    digest = F.crc32("ids").alias("ids_crc32")
    return pack(pieces.select("doc_id", "piece", "start", "length", digest, "part", "rank"), capacity=2048)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the
    others are marked as held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labelled = label_documents(docs, learn_from=~held_out)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, size=3, percent=85).drop("text")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    return near_duplicate_vectors(rows, cosine=0.98).select("vec_id", "n_links", "component_id", "kept")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line, paragraph or text that reads like a licence notice, and every
    notice within other text."""
    return find_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"), least=0.8)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds mail and IP addresses, card and phone numbers."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that documents
    with smaller ids have as well."""
    cut = cut_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"), size=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's token ids lie once all are written to files, and a
    digest of them as read back."""
    folder = new_run_dir(spark, "token-files")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    write_token_files(docs, folder, tokenizer_path or default_tokenizer(), end_id=2)
    rows = read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "tokens")
    return rows.mapInArrow(with_crc32, "doc_id long, start long, n_tokens long, ids_crc32 long")


def with_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, lists of ids, as the CRC-32 of their little-endian 32-bit form."""
    for batch in batches:
        ids = batch.column(batch.num_columns - 1)
        data, ends = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), ids.offsets.to_pylist()
        sums = [zlib.crc32(data[4 * start : 4 * stop]) for start, stop in pairwise(ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return compare_sources(read_table(spark, sf_dir, "documents").select("lang", "source", "text"), min_docs=3, most_terms=200)
