"""How the sources of each language differ in the words they use.

Every text becomes an exact sparse vector of term counts.  A language's vocabulary
is every term of at least ``min_docs`` of its documents, without a limit on its
size; Spark ML's CountVectorizer, whose counting this follows, keeps that list on
the driver, here it is a table.  The vectors are summed per source, and sources
are compared on the terms that they hold: all the others have one value per source
and count as a whole.

A term's share is 1 + floor(10^9 * (count + 1) / (N + V)) for V terms with N
occurrences in the group, and the divergence of a share p from a share q is
floor((p - q)^2 / q).  All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import Scratch
from tickstream.llm.tokens import groups

#: Per byte: A-Z in lower case, other ASCII characters but a-z as blanks.  The
#: bytes of all other characters stay.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))

SUMS = "lang string, source string, term string, n long, n_docs long"


def term_vectors(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as sparse vectors: the terms, and row, term number and count of
    everything that is not zero."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = data[offsets[0] : offsets[-1]].to_pybytes().translate(TERM_BYTES) if data else b""
    offsets = pa.py_buffer(offsets - offsets[0])
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(letters)]))
    coded = words.flatten().dictionary_encode()
    terms, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    cells, counts = np.unique(rows[real] * max(len(terms), 1) + codes[real], return_counts=True)
    return terms, cells // max(len(terms), 1), cells % max(len(terms), 1), counts


def vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors of each language and source, and in how many of them a
    term occurs.  Every group comes with a row for the term ''."""
    for batch in batches:
        labels = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for start, stop in groups(batch.column(2)):
            numbers = {label: i for i, label in enumerate(dict.fromkeys(labels[start:stop]))}
            group = np.array([numbers[label] for label in labels[start:stop]], np.int64)
            terms, rows, codes, counts = term_vectors(batch.column(2).slice(start, stop - start))
            cells, at = np.unique(group[rows] * max(len(terms), 1) + codes, return_inverse=True)
            langs, sources = (pa.array(x, pa.string()) for x in zip(*numbers, strict=True))
            whose = pa.array(np.concatenate([cells // max(len(terms), 1), np.arange(len(numbers))]))
            said = pa.concat_arrays([terms.take(pa.array(cells % max(len(terms), 1))).cast(pa.string()), pa.array([""] * len(numbers))])
            n = np.concatenate([np.bincount(at, counts, len(cells)).astype(np.int64), np.zeros(len(numbers), np.int64)])
            docs = np.concatenate([np.bincount(at, minlength=len(cells)), np.zeros(len(numbers), np.int64)])
            yield pa.RecordBatch.from_arrays(
                [langs.take(whose), sources.take(whose), said, pa.array(n), pa.array(docs)],
                names=["lang", "source", "term", "n", "n_docs"],
            )


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share; the product may exceed 64 bits."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def compare_sources(docs: DataFrame, min_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How far each source's words are from those of its language's other sources,
    and which terms set it apart from the language as a whole.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as '', and other
    columns are ignored.  Terms are runs of letters A-Z, in lower case, and of
    non-ASCII characters.  Every row is a document, repeated ones too.  The result
    has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: ``item`` is another source of the language and ``value`` the
      divergence from it over the whole vocabulary, 0 if there is none.
    - part ``term``: ``item`` is a term with a larger share than in the language,
      and ``value`` its divergence; the first ``most_terms`` only.

    Ranks go by descending value, then by item.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "source-audit")
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    sums = docs.select(*filled).mapInArrow(vector_sums, SUMS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    sums = scratch.write(sums, "sums")

    vocabulary = (
        sums.where("term != ''").groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs).drop("n_docs")
    )
    vocabulary = scratch.write(vocabulary, "vocabulary")
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    kept = sums.join(vocabulary, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    zero = F.lit(0).cast("long")
    sources = (
        sums.where("term = ''").select("lang", "source")
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
        .withColumn("none", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms"))).otherwise(1))
    )
    sources = scratch.write(sources, "sources")  # ``none``: the share of a term that the source lacks
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "term", "source", "none",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    shares = scratch.write(shares, "shares")

    # Terms that only one of two sources holds count by the shares that occur.
    one, other = sources.alias("one"), sources.alias("other")
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    apart = F.col("source") != F.col("item")
    alone = levels.join(others, "lang").where(apart)
    forward = alone.select("lang", "source", "item", (F.col("n") * divergence(F.col("p"), F.col("other_none"))).alias("value"))
    backward = alone.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"),
        (F.col("n") * divergence(F.col("other_none"), F.col("p"))).alias("value"),
    )
    # Terms that both hold: their own divergence in place of those two.
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("none").alias("other_none"))
    both = shares.join(theirs, ["lang", "term"]).where(apart).select(
        "lang", "source", "item",
        (
            divergence(F.col("p"), F.col("other_p")) - divergence(F.col("p"), F.col("other_none"))
            - divergence(F.col("none"), F.col("other_p")) + divergence(F.col("none"), F.col("other_none"))
        ).alias("value"),
    )
    # Terms that neither holds; those that one holds are taken off, those of both were put back above.
    neither = one.join(other, F.col("one.lang") == F.col("other.lang")).where(F.col("one.source") != F.col("other.source")).select(
        "one.lang", "one.source", F.col("other.source").alias("item"),
        ((F.col("one.terms") - F.col("one.held") - F.col("other.held")) * divergence(F.col("one.none"), F.col("other.none"))).alias("value"),
    )
    pairs = forward.unionByName(backward).unionByName(both).unionByName(neither)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most_terms)
    return pairs.unionByName(terms)
