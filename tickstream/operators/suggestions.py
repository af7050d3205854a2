"""Suggestions for watchlist symbols that the vendor's search does not confirm."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.symbols import lookup_outcomes, validate_watchlist


def folded(text: Column) -> Column:
    """``text`` in Unicode form NFKC, without white space at its ends, in upper case."""

    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFKC", t).strip().upper(), na_action="ignore")

    return F.pandas_udf(fold, "string")(text)


def suggest_symbols(watchlist: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each invalid watchlist symbol the valid texts that are nearest to it, if
    they differ by one character at most once case, Unicode form and outer white
    space are put aside: ``symbol``, ``suggestion`` and ``distance``.

    Two such texts are equal once nothing or one character is left out of each, so
    they are joined on what is left instead of being compared with all others.
    """
    invalid = validate_watchlist(watchlist, lookups).where(~F.col("valid")).select("symbol")
    confirmed = lookup_outcomes(lookups).where("matched and not coalesce(failed, false)").select("query")

    def with_keys(texts: DataFrame, name: str, form: str) -> DataFrame:
        def without(i: Column) -> Column:
            return F.concat(F.substring(F.col(form), F.lit(1), i - 1), F.substring(F.col(form), i + 1, F.char_length(form)))

        texts = texts.toDF(name).withColumn(form, folded(F.col(name)))
        keys = F.transform(F.sequence(F.lit(0), F.char_length(form)), without)
        return texts.select(name, form, F.explode(F.array_distinct(keys)).alias("key"))

    near = with_keys(invalid, "symbol", "wanted").join(with_keys(confirmed, "suggestion", "known"), "key")
    near = near.select("symbol", "suggestion", F.levenshtein("wanted", "known").alias("distance")).where("distance <= 1").distinct()
    least = F.min("distance").over(Window.partitionBy("symbol"))
    return near.withColumn("least", least).where("distance = least").drop("least")
