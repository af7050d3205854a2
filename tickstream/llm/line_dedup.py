"""Lines that many documents share are dropped from all of them.

Each document's lines are exploded as hashes of their normal form, documents
are counted per hash, and lines over the threshold go; the others are put
together again by position.  Only hashes and positions are shuffled for the
counts; a hot line is one partial count per task, and its join can be split.

Copies of a text can count as one document, so that they do not make their own
lines common.  Only texts that hold lines of enough documents are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import UPPER, WHITE_SPACE, Scratch, with_outputs
from tickstream.llm.near_dedup import near_duplicates
from tickstream.llm.sketches import Sketches


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def common_among_groups(hashes: DataFrame, common: DataFrame, texts: DataFrame, min_docs: int, percent: int) -> DataFrame:
    """The ``common`` hashes that occur in at least ``min_docs`` groups of texts.
    Texts are grouped if their five-word shingles agree to ``percent``.

    Which text holds which common line is written once, and so are the texts that hold
    one: every pass of the comparison reads them again, and would otherwise count all
    lines and shuffle all texts again.
    """
    scratch = Scratch(texts.sparkSession, "common-lines")
    common = scratch.write(common, "common")
    holders = hashes.select("text_hash", F.explode(F.array_distinct("hashes")).alias("hash")).join(common, "hash", "left_semi")
    holders = scratch.write(holders.distinct(), "holders")
    holding = scratch.write(holders.select("text_hash").distinct(), "holding")
    scratch.release_shuffles()
    # Copies of a text share its hash, and so count as one document.
    compared = scratch.write(texts.join(holding, "text_hash", "left_semi"), "compared")
    scratch.release_shuffles()
    groups = near_duplicates(compared, size=5, percent=percent, banding=Sketches(), ident="text_hash")
    groups = groups.select("text_hash", "component_id").distinct()
    counts = holders.join(groups, "text_hash").select("hash", "component_id").distinct().groupBy("hash").agg(F.count("*").alias("n"))
    found = scratch.write(counts.where(F.col("n") >= min_docs).select("hash"), "common-among-groups")
    for name in ("common", "holders", "holding", "compared"):
        scratch.drop(name)
    scratch.release_shuffles()
    return found


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    ident: str = "doc_id",
    text: str = "text",
    copy_percent: int | None = None,
) -> DataFrame:
    """``docs`` with the lines gone whose key has at least ``min_chars`` code
    points and occurs in at least ``min_docs`` rows.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; these replace columns
    of the same name.  A null or empty text is one empty line and comes back as
    an empty text.  Every row counts as a document of its own, repeated rows
    and rows without an id too.  With ``copy_percent``, equal texts and texts whose
    five-word shingles agree to that percentage count as one document instead.
    """
    lines_of = lambda value: F.split(F.coalesce(value, F.lit("")), "\n", -1)
    wrapped = docs.select(
        F.struct("*").alias("doc"),
        # Two hashes name a row; rows that share both have the same lines.
        F.xxhash64(F.col(ident)).alias("id_hash"),
        F.xxhash64(F.col(text)).alias("text_hash"),
    )

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key)))

    hashes = wrapped.select("id_hash", "text_hash", F.transform(lines_of(F.col("doc").getField(text)), hashed).alias("hashes"))
    common = (
        hashes.select(F.explode(F.array_distinct("hashes")).alias("hash"))
        .where(F.col("hash").isNotNull())
        .groupBy("hash")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_docs)
        .select("hash")
    )
    if copy_percent is not None:
        texts = docs.select(F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
        common = common_among_groups(hashes, common, texts, min_docs, copy_percent)
    found = (
        hashes.select("id_hash", "text_hash", F.posexplode("hashes").alias("at", "hash"))
        .where(F.col("hash").isNotNull())
        .join(common, "hash", "left_semi")
        .groupBy("id_hash", "text_hash")
        .agg(F.collect_set("at").alias("drop"))
    )
    # Texts are split after the join, so that they are shuffled once and not as lines too.
    joined = wrapped.join(found, ["id_hash", "text_hash"], "left").withColumn("lines", lines_of(F.col("doc").getField(text)))
    joined = joined.select(
        "doc",
        "lines",
        F.when(
            F.col("drop").isNotNull(),
            F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop")),
        ).alias("keep"),
    )
    lines, keep = F.col("lines"), F.col("keep")
    kept = F.transform(keep, lambda at: F.get(lines, at))
    return with_outputs(
        joined,
        "doc",
        {
            text: F.array_join(F.coalesce(kept, lines), "\n"),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(F.size(lines) - F.size(keep), F.lit(0)).cast("long"),
        },
    )
