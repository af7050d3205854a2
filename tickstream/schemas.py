"""Schemas used across the package, defined once.

The wire schema is the Avro record published on the trade topic.  Field order
matters for the binary encoding, so it is spelled out here exactly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One trade as it travels on the wire: conditions, symbol, price, epoch
# milliseconds, volume.  Only the condition list and its items may be NULL.
TRADE = StructType(
    [
        StructField("c", ArrayType(StringType(), containsNull=True), True),
        StructField("s", StringType(), True),
        StructField("p", FloatType(), True),
        StructField("t", LongType(), True),
        StructField("v", FloatType(), True),
    ]
)

# The message envelope: a list of trades and a message type.
ENVELOPE = StructType(
    [
        StructField("data", ArrayType(TRADE, containsNull=False), True),
        StructField("type", StringType(), True),
    ]
)

# Columns of the keyed trade table, in order.  The key is (symbol, timestamp).
TRADE_COLUMNS = ["symbol", "price", "timestamp", "volume", "trading_condition"]
TRADE_KEY = ["symbol", "timestamp"]

STORED_TRADE = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("price", FloatType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("volume", FloatType(), True),
        StructField("trading_condition", StringType(), True),
    ]
)

# Landed feed frames: one text message per row.
FRAME = StructType(
    [
        StructField("frame_id", LongType(), True),
        StructField("conn_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("raw", StringType(), True),
    ]
)

# Topic records, as a Kafka source (or an archive of one) gives them.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Log of the ingest: one row per topic record and micro-batch that landed it.
LANDED_RECORD = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("batch_id", LongType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)

# New payloads for topic records that could not be decoded.
REPAIRED_RECORD = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("value", BinaryType(), True),
    ]
)

# The appended trade table: the five keyed columns plus the write that landed
# each row (micro-batch) and its arrival position (frame and place in frame).
APPENDED_TRADE = StructType(
    STORED_TRADE.fields
    + [
        StructField("batch_id", LongType(), True),
        StructField("frame_id", LongType(), True),
        StructField("pos", IntegerType(), True),
    ]
)

WATCHLIST = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("list_name", StringType(), True),
        StructField("added_at", TimestampType(), True),
    ]
)

SYMBOL_LOOKUP = StructType(
    [
        StructField("query", StringType(), True),
        StructField("symbol", StringType(), True),
        StructField("description", StringType(), True),
        StructField("security_type", StringType(), True),
        StructField("ok", BooleanType(), True),
    ]
)
