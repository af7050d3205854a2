"""Trade-level jobs on the appended trade table and on trade streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickstream.functions.trade_fields import normalized_trade_columns
from tickstream.operators.keyed import last_write_wins
from tickstream.operators.symbols import keep_valid_symbols
from tickstream.schemas import TRADE_COLUMNS

TRADE_ID = ["frame_id", "pos"]


def distinct_trades(stored: DataFrame) -> DataFrame:
    """One row per ``(frame_id, pos)``: a retried write repeats rows exactly."""
    return stored.dropDuplicates(TRADE_ID)


def subscribed_trades(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored trades of valid symbols, copies removed, not collapsed.  The
    symbol filter runs before the de-duplication shuffle."""
    return distinct_trades(keep_valid_symbols(stored, valid))


def wire_trades_to_table(trades: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Wire trades (a ``trade`` struct column plus arrival columns) to the
    keyed trade table: normalised, one row per key, latest ``order`` wins."""
    order = list(order or TRADE_ID)
    rows = trades.select(*order, *normalized_trade_columns("trade"))
    return last_write_wins(rows, order).select(*TRADE_COLUMNS)
