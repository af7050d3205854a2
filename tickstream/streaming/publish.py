"""Streaming publisher: landed feed frames to the trade topic.

Per micro-batch: check every frame (see :mod:`tickstream.operators.frames`),
encode admitted envelopes as bare Avro values and publish them unkeyed;
rejected frames go to a quarantine table with their text and reason.

The topic is either Kafka (``write.format("kafka")`` with the producer
settings passed through) or a Parquet archive with the Kafka source's
columns.  In the archive, a record's timestamp is the frame's landing time
(a producer-set create time) and, in the single partition 0, its offset is
the frame id, so the topic order ``(timestamp, partition, offset)`` is the
landing order ``(received_at, frame_id)``, and a frame published twice
produces an exact copy of its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickstream.functions.avro import encode_envelope
from tickstream.operators.frames import inspect_for_table
from tickstream.schemas import TOPIC_RECORD
from tickstream.operators.sizing import spread
from tickstream.streaming.batch_table import BatchTable, writer_id
from tickstream.streaming.retry import with_retries
from tickstream.streaming.runner import start

QUARANTINED_FRAME = StructType(
    [
        StructField("frame_id", LongType(), True),
        StructField("conn_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("raw", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)


def kafka_sink_options(
    bootstrap_servers: str,
    topic: str,
    retries: int = 3,
    retry_backoff_ms: int = 1000,
    linger_ms: int = 50,
    batch_size: int = 16384,
) -> dict[str, str]:
    """Options for ``write.format("kafka")``: the producer retries and
    batching the feed publisher uses."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.retries": str(retries),
        "kafka.retry.backoff.ms": str(retry_backoff_ms),
        "kafka.linger.ms": str(linger_ms),
        "kafka.batch.size": str(batch_size),
    }


def checked_records(admitted: DataFrame, topic: str) -> DataFrame:
    """Inspected, admitted frames as topic records: key NULL, the encoded value, the
    topic, and archive positions (see the module notes)."""
    return admitted.select(
        F.lit(None).cast("binary").alias("key"),
        encode_envelope(F.struct("data", "type")).alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        F.col("frame_id").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).cast("int").alias("timestampType"),
    )


def start_publish(
    spark: SparkSession,
    frames: DataFrame,
    topic_path: str,
    quarantine_path: str,
    checkpoint: str,
    topic: str,
    attempts: int = 3,
    delay_s: float = 5.0,
    kafka_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream of landed frames to a topic archive at ``topic_path``,
    or to Kafka when ``kafka_options`` (see :func:`kafka_sink_options`) are
    given.

    Each micro-batch is written whole or rewritten whole on retry, so when the
    query stops every admitted frame of every committed batch is in the
    topic (a Kafka write returns once the producer has flushed).  Copies of a
    frame within a batch are published once."""
    records = BatchTable(spark, topic_path, TOPIC_RECORD)
    quarantine = BatchTable(spark, quarantine_path, QUARANTINED_FRAME)
    writer = writer_id(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # One inspection per batch feeds both outputs; the cache holds the
        # typed trades, and frame text only for rejected frames.
        staged = inspect_for_table(spread(batch)).dropDuplicates(["frame_id"]).persist()
        try:
            out = checked_records(staged.where(F.col("admitted")), topic)
            if kafka_options:
                with_retries(
                    lambda: out.select("key", "value").write.format("kafka").options(**kafka_options).save(),
                    attempts,
                    delay_s,
                    what=f"publish of batch {batch_id}",
                )
            else:
                records.write_batch(out, writer, batch_id, attempts, delay_s)
            bad = staged.where(~F.col("admitted")).select("frame_id", "conn_id", "received_at", "raw", "reason")
            quarantine.write_batch(bad, writer, batch_id, attempts, delay_s)
        finally:
            staged.unpersist()

    return start(frames.writeStream.foreachBatch(each_batch), checkpoint, trigger)
