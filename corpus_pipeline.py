"""From raw documents to packed training sequences.

The stages run one after another; each works on all that the one before it kept
and is written as Parquet in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.common import WORD, Scratch, read_table
from tickstream.llm.jobs import default_tokenizer, label_weight
from tickstream.llm.language_id import UNKNOWN, label_documents
from tickstream.llm.line_dedup import drop_common_lines
from tickstream.llm.mixing import draw_number, mix_sources, word_count
from tickstream.llm.near_dedup import near_duplicates
from tickstream.llm.packing import pack, tokenized_pieces


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``lang`` set to the language of most of their words, mixed
    texts too.  Texts without a recognised language go."""
    labelled = label_documents(docs, learn_from=F.lit(True))
    kept = labelled.where(F.col("lang_pred") != UNKNOWN)
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines of ten or more documents go, and documents of which no words are left.
    Copies and near copies count as one document: the next stage judges them."""
    cut = drop_common_lines(docs, min_docs=10, copy_percent=80).where(F.col("text").rlike(WORD))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent."""
    return near_duplicates(docs, size=5, percent=80).where("kept").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source up to its target; documents taken twice occur twice.  The mix is
    made of word counts, and the texts are joined to its result once."""
    row = ["doc_id", "source", draw_number("doc_id", "text").alias("draw")]
    sizes = Scratch(spark, "mix").write(docs.select(*row, word_count("text").alias("words")), "sizes")
    mixed = mix_sources(label_weight(spark, sizes, sf_dir), quality=F.col("quality_weight"), size=F.col("words"), draw=F.col("draw"))
    times = (F.col("taken") / F.col("size")).cast("int")
    # Repeated rows are taken equally often.
    taken = mixed.where("taken > 0").select(F.struct("doc_id", "source", "draw").alias("row"), times.alias("times")).distinct()
    found = docs.withColumn("row", F.struct(*row)).join(taken, "row")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048: one row per piece of a document."""
    return pack(tokenized_pieces(docs, default_tokenizer()))


STAGES = [
    ("identify language", identify_language),
    ("drop boilerplate", drop_boilerplate),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
