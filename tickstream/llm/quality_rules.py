"""Quality rules run as a cascade that stops at the first rejection.

On a sample each rule's cost and rejection rate are measured; the rules then run
in the order of rejections per cost, each one only on documents that all earlier
ones passed.  The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import WORD, with_outputs


@dataclass(frozen=True)
class Rule:
    """A document goes if ``rejects`` holds for it; null counts as no."""

    name: str
    rejects: Column


def text_measures(text: Column) -> dict[str, Column]:
    """Counts that need no words in order.  Null texts count as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    return {
        "word_chars": F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def with_repeated_words(rows: DataFrame, words: str, out: str, window: int = 3) -> DataFrame:
    """Add the number of words that lie in a run of ``window`` words found twice
    or more in the same array.  Runs are compared by a 64-bit hash, sorted with
    their places, so the time grows as n log n even for very long texts."""
    w = F.col(words)
    runs = F.when(
        F.size(w) > window,
        F.transform(
            F.sequence(F.lit(0), F.size(w) - window),
            lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("hash"), i.alias("at")),
        ),
    )
    rows = rows.withColumn("_runs", F.sort_array(runs))
    s = F.col("_runs")
    same = lambda x, i: F.get(s, i)["hash"] == x["hash"]
    repeated = F.filter(s, lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | F.coalesce(same(x, i - 1), F.lit(False)))
    rows = rows.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    at = F.col("_at")
    covered = F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumn(out, F.coalesce(total, F.lit(0).cast("long"))).drop("_runs", "_at")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Struct column ``doc`` with the row, and the measures the rules read."""
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    rows = docs.select(F.struct("*").alias("doc"), words.alias("words"), *[c.alias(n) for n, c in text_measures(F.col(text)).items()])
    rows = with_repeated_words(rows, "words", "n_repeat_words")
    rows = rows.withColumn("n_words", F.size("words").cast("long")).drop("words")
    # A filter on a measure must not move below its computation: the optimizer
    # would nest the array steps and repeat them for every word.
    names = rows.columns[1:]
    return rows.select("doc", F.explode_outer(F.array(F.struct(*names))).alias("m")).select("doc", "m.*")


def standard_rules(text: Column) -> list[Rule]:
    """Rules on top of the base ones, after published web-text filters but
    loose enough to leave ordinary prose of any language alone."""
    n_words, word_chars = F.col("n_words"), F.col("word_chars")
    return [
        Rule("symbols", 10 * F.col("n_symbols") > n_words),
        Rule("word_length", (word_chars < 2 * n_words) | (word_chars > 15 * n_words)),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n", -1))),
        Rule("shouting", 2 * F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > word_chars),
        Rule("few_letters", 2 * F.char_length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < word_chars),
    ]


def cascade_order(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by falling rejections per second on the sample."""
    def rate(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        return rejected / (time.perf_counter() - began)

    rates = {rule.name: rate(rule) for rule in rules}
    return sorted(rules, key=lambda rule: -rates[rule.name])


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    sample_rows: int = 2000,
    text: str = "text",
    rules: list[Rule] | None = None,
) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``; these
    replace columns of the same name.

    Base: a document fails with under ``min_words`` words or more than
    ``max_repeated_percent`` percent of them in repeated three-word runs.  The
    others go through the cascade; its order is set on ``sample_rows`` rows, the
    rules see every row.  Null and empty texts have no words and fail.
    """
    rules = standard_rules(F.col("doc").getField(text)) if rules is None else rules
    rows = measured(docs, text)
    if len(rules) > 1:
        sample = measured(docs.limit(sample_rows), text).persist()
        sample.count()
        rules = cascade_order(sample, rules)
        sample.unpersist()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    kept = F.when(failed, False)
    for rule in rules:
        kept = kept.when(rule.rejects, False)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = rows.select("doc", *names, failed.alias("base_failed"), kept.otherwise(True).alias("kept"))
    return with_outputs(rows, "doc", {n: F.col(n) for n in [*names, "base_failed", "kept"]})
