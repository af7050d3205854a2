"""Scalar functions that turn wire trade fields into stored trade columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_conditions(conditions: Column) -> Column:
    """Condition codes joined by ``,`` in order, NULL items skipped.

    A NULL list stays NULL, while ``[]`` and ``[NULL]`` give ``''``.
    ``array_join`` already behaves this way; ``concat_ws`` would not, since it
    turns a NULL list into ``''``.
    """
    return F.array_join(conditions, ",")


# Largest magnitude of epoch milliseconds a timestamp (microseconds in a
# 64-bit long) can hold.
MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1000


# Why a record or frame with a trade beyond that is set aside.
TIME_OUT_OF_RANGE = "time_out_of_range"


def has_timestamp(millis: Column) -> Column:
    """Whether a timestamp can hold these epoch milliseconds."""
    return millis.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS)


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp, exact to the microsecond.

    Dividing by 1000 and casting goes through a double and can land one
    microsecond low; ``timestamp_millis`` is integer arithmetic.  A value a
    timestamp cannot hold gives NULL instead of failing the job.
    """
    in_range = has_timestamp(millis)
    return F.when(in_range, F.timestamp_millis(F.when(in_range, millis)))


def narrow_float(value: Column) -> Column:
    """Round a double to the nearest 32-bit float, as the wire format stores it."""
    return value.cast("double").cast("float")


def normalized_trade_columns(trade: str = "trade") -> list[Column]:
    """The five stored columns computed from a wire trade struct column."""
    t = F.col(trade)
    return [
        t["s"].alias("symbol"),
        t["p"].alias("price"),
        epoch_millis_to_timestamp(t["t"]).alias("timestamp"),
        t["v"].alias("volume"),
        join_conditions(t["c"]).alias("trading_condition"),
    ]


def lead_symbol(data: Column) -> Column:
    """Symbol of the first trade of a trade list; NULL for an empty list
    (``get`` returns NULL where ``[0]`` would fail under ANSI mode)."""
    return F.get(data, 0)["s"]


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def epoch_micros(value: dt.datetime | int) -> int:
    """``value``, a ``datetime`` (naive ones are read as UTC) or epoch microseconds,
    as epoch microseconds."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return int(value)


def utc_instant(value: dt.datetime | int) -> Column:
    """A timestamp literal for ``value`` (see :func:`epoch_micros`), independent of
    any time zone setting."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))
