"""Jobs over the watchlist and the vendor's symbol search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream import sources
from tickstream.operators import suggestions
from tickstream.operators import symbols as sy


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return (
        sources.read_watchlist(spark, sources.table_path(base, "watchlist")),
        sources.read_symbol_lookups(spark, sources.table_path(base, "symbol_lookups")),
    )


def validate_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Each watchlist symbol: valid, invalid, or unknown (lookup failed)."""
    return sy.validate_watchlist(*_inputs(spark, base)).select("symbol", "valid")


def rejected_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Watchlist symbols that will not be subscribed, and why."""
    return sy.rejected_symbols(*_inputs(spark, base))


def watchlist_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """The symbols most likely meant by those that the vendor's search does not confirm."""
    return suggestions.suggest_symbols(*_inputs(spark, base))


def subscription_messages(spark: SparkSession, base: str) -> DataFrame:
    """The subscribe message for each valid watchlist symbol."""
    return sy.subscription_messages(*_inputs(spark, base))


def valid_symbols(spark: SparkSession, base: str) -> DataFrame:
    return sy.valid_symbols(*_inputs(spark, base))
