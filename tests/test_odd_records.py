"""Records and frames with values at the edge of what the formats allow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickstream.functions.avro import encode_envelope
from tickstream.operators import frames as fr
from tickstream.operators import wire
from tickstream.plans.topic import backfill

RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary"
TIMES = [-(2**63), 2**63 - 1, 1_772_500_000_000]


@pytest.fixture(scope="module")
def records(spark):
    """Made-up records: three trade times, two of them beyond any timestamp, and a
    value that starts with a number of more than 64 bits."""
    at = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    rows = [("trades", 0, i, at, b"k", t) for i, t in enumerate(TIMES)]
    trade = F.struct(F.lit(None).cast("array<string>").alias("c"), F.lit("A").alias("s"), F.lit(1.0).alias("p"), F.col("t"), F.lit(2.0).alias("v"))
    envelope = F.struct(F.array(trade).alias("data"), F.lit("trade").alias("type"))
    good = spark.createDataFrame(rows, f"{RECORD}, t long").withColumn("value", encode_envelope(envelope)).drop("t")
    bad = spark.createDataFrame([("trades", 0, 9, at, b"k", bytearray(b"\xff" * 9 + b"\x7f"))], f"{RECORD}, value binary")
    return good.unionByName(bad)


def test_fail_mode_fails_even_if_only_counted(records):
    with pytest.raises(Exception, match="undecodable topic record at partition 0 offset 9"):
        wire.decode_records(records, wire.FAIL).count()


def test_frame_with_a_repeated_key_is_admitted(spark):
    raw = '{"data":[],"type":"x","type":"trade"}'
    frames = spark.createDataFrame([(1, "c", None, raw)], "frame_id long, conn_id string, received_at timestamp, raw string")
    assert fr.admit_frames(frames).first()["admitted"]
