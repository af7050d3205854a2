"""Streaming jobs over the landed tables.

Each job reads its table as a stream, runs to the end of the input with the
``availableNow`` trigger under a fresh checkpoint, and returns what its sinks
hold, read back as a batch DataFrame.  The ``start_*`` functions they call
take any streaming DataFrame, a Kafka source included;
with ``trigger={"processingTime": "10 seconds"}`` they keep running on a topic or
landing folder that keeps growing.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream import sources
from tickstream.operators import wire
from tickstream.plans.watchlist import valid_symbols
from tickstream.schemas import TOPIC_RECORD
from tickstream.streaming import frames as sf
from tickstream.streaming.bars import BarTable, start_minute_bars
from tickstream.streaming.batch_table import BatchTable
from tickstream.streaming.ingest import from_offsets, start_ingest
from tickstream.streaming.keyed_table import KeyedTradeTable
from tickstream.streaming.publish import QUARANTINED_FRAME, start_publish
from tickstream.streaming.runner import catch_up, run_to_end
from tickstream.streaming.topic import start_preview
from tickstream.workspace import new_run_dir

TOPIC = "trades"
# Catalog namespace the registered ingest creates its table in.
NAMESPACE = "trading"
# Files per micro-batch: bounds each batch (and what it persists) on a large
# landing folder; availableNow still reads everything, in several batches.
MAX_FILES_PER_TRIGGER = 256
# Default start of the offset-driven ingest: partition 0 from offset 100,
# partition 1 from offset 0 (below or at its first record); others earliest.
DEFAULT_START = {0: 100, 1: 0}
# Records that a preview shows on the console.
PREVIEWED = 5


def _frames_stream(spark: SparkSession, base: str) -> DataFrame:
    return sources.stream_frames(spark, sources.table_path(base, "feed_frames"), MAX_FILES_PER_TRIGGER)


def _records_stream(spark: SparkSession, base: str) -> DataFrame:
    return sources.stream_topic_records(
        spark, sources.table_path(base, "topic_records"), MAX_FILES_PER_TRIGGER
    )


def read_landed_frames(spark: SparkSession, base: str) -> DataFrame:
    """Landed frames read as a stream with the declared schema, every row
    kept exactly as stored."""
    run = new_run_dir(spark, "landed_frames")
    run_to_end(sf.start_landing(_frames_stream(spark, base), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(_frames_stream(spark, base).schema).parquet(f"{run}/out")


def admit_frames_stream(spark: SparkSession, base: str) -> DataFrame:
    """Frames admitted or rejected continuously into two sinks; the result is
    the union of both, one row per frame."""
    run = new_run_dir(spark, "admission")
    run_to_end(
        sf.start_admission(
            spark, _frames_stream(spark, base), f"{run}/admitted", f"{run}/rejected", f"{run}/checkpoint"
        )
    )
    admitted = sf.latest_rows(BatchTable(spark, f"{run}/admitted", sf.ADMITTED_FRAME), ["frame_id"]).select(
        "frame_id", F.lit(True).alias("admitted"), F.lit(None).cast("string").alias("reason"), "trades"
    )
    rejected = sf.latest_rows(BatchTable(spark, f"{run}/rejected", QUARANTINED_FRAME), ["frame_id"])
    rej = rejected.select(
        "frame_id", F.lit(False).alias("admitted"), "reason", F.lit(None).cast("int").alias("trades")
    )
    return admitted.unionByName(rej).dropDuplicates(["frame_id"])


def frame_progress_stream(spark: SparkSession, base: str) -> DataFrame:
    """Trade count and lead symbol of each published frame, continuously."""
    run = new_run_dir(spark, "progress")
    run_to_end(
        sf.start_per_batch(
            spark, _frames_stream(spark, base), sf.progress_rows, f"{run}/out", sf.PROGRESS,
            f"{run}/checkpoint", ["frame_id"],
        )
    )
    return sf.latest_rows(BatchTable(spark, f"{run}/out", sf.PROGRESS), ["frame_id"])


def subscribed_trades_stream(spark: SparkSession, base: str) -> DataFrame:
    """Normalised trades of valid watchlist symbols from the frame stream."""
    run = new_run_dir(spark, "subscribed")
    valid = valid_symbols(spark, base).persist()
    run_to_end(
        sf.start_per_batch(
            spark,
            _frames_stream(spark, base),
            lambda batch: sf.subscribed_rows(batch, valid),
            f"{run}/out",
            sf.SUBSCRIBED_TRADE,
            f"{run}/checkpoint",
            ["frame_id", "pos"],
        )
    )
    valid.unpersist()
    return sf.latest_rows(BatchTable(spark, f"{run}/out", sf.SUBSCRIBED_TRADE), ["frame_id", "pos"])


def _publish(spark: SparkSession, base: str, run: str) -> None:
    run_to_end(
        start_publish(
            spark,
            _frames_stream(spark, base),
            f"{run}/topic",
            f"{run}/rejected",
            f"{run}/publish-checkpoint",
            TOPIC,
        )
    )


def publish_frames_stream(spark: SparkSession, base: str) -> DataFrame:
    """Landed frames published to the trade topic as bare Avro records;
    rejected frames quarantined.  Returns the published records."""
    run = new_run_dir(spark, "publish")
    _publish(spark, base, run)
    published = BatchTable(spark, f"{run}/topic", TOPIC_RECORD).read()
    # A frame landing again in a later micro-batch is published again as an
    # exact copy of its record (same offset); the topic holds it once.
    return published.dropDuplicates(["topic", "partition", "offset"]).select("key", "value", "topic")


def feed_to_table_stream(spark: SparkSession, base: str) -> DataFrame:
    """The deployed flow as two chained streams: frames published to the
    topic, then the topic ingested into the keyed trade table."""
    run = new_run_dir(spark, "feed_flow")
    _publish(spark, base, run)
    topic = sources.stream_table(
        spark, f"{run}/topic", BatchTable(spark, f"{run}/topic", TOPIC_RECORD).full_schema, MAX_FILES_PER_TRIGGER
    )
    run_to_end(
        start_ingest(spark, topic, f"{run}/table", f"{run}/ingest-checkpoint", mode=wire.FAIL)
    )
    return KeyedTradeTable(spark, f"{run}/table").view()


def _ingest(
    spark: SparkSession,
    base: str,
    run: str,
    records: DataFrame | None = None,
    mode: str = wire.QUARANTINE,
    checkpoint: str = "checkpoint",
    **kw,
) -> StreamingQuery:
    """Start the quarantine-mode ingest of ``base``'s topic archive (or of
    ``records``) into ``run``'s table under ``run/<checkpoint>``."""
    records = _records_stream(spark, base) if records is None else records
    return start_ingest(
        spark,
        records,
        f"{run}/table",
        f"{run}/{checkpoint}",
        mode=mode,
        quarantine_path=f"{run}/quarantine",
        namespace=kw.pop("namespace", None),
        table_name=kw.pop("table_name", None),
        **kw,
    )


def ingest_trades_stream(spark: SparkSession, base: str) -> DataFrame:
    """The topic streamed into the keyed trade table (quarantine mode).

    The table is registered as ``trading.trades_<run>`` (namespace and table
    created if absent), so SQL users can read the appended rows too."""
    run = new_run_dir(spark, "ingest")
    name = "trades_" + run.rsplit("-", 1)[-1]
    run_to_end(_ingest(spark, base, run, namespace=NAMESPACE, table_name=name))
    return KeyedTradeTable(spark, f"{run}/table").view()


_STOP = "stopped after writing batch"


def ingest_restart_resume(spark: SparkSession, base: str) -> DataFrame:
    """The ingest stopped in the middle of a batch (written, not committed),
    restarted on the same checkpoint and table, then restarted again once
    everything is committed.  Returns the final keyed table."""
    run = new_run_dir(spark, "restart")

    def stop(batch_id: int) -> None:
        raise RuntimeError(f"{_STOP} {batch_id}")

    first = _ingest(spark, base, run, on_batch=stop)
    try:
        run_to_end(first)
    except StreamingQueryException as exc:
        if _STOP not in str(exc):
            raise
    run_to_end(_ingest(spark, base, run))
    run_to_end(_ingest(spark, base, run))
    return KeyedTradeTable(spark, f"{run}/table").view()


def replay_topic_idempotent(spark: SparkSession, base: str) -> DataFrame:
    """The whole topic ingested, then replayed from the earliest offset with a
    new checkpoint into the same table.  Returns the final keyed table."""
    run = new_run_dir(spark, "replay")
    run_to_end(_ingest(spark, base, run, checkpoint="checkpoint-1"))
    run_to_end(_ingest(spark, base, run, checkpoint="checkpoint-2"))
    return KeyedTradeTable(spark, f"{run}/table").view()


def ingest_from_offsets(
    spark: SparkSession, base: str, starting: str | dict[int, int] | None = None
) -> DataFrame:
    """The ingest started at chosen offsets per partition (default
    :data:`DEFAULT_START`), or at ``'earliest'`` or ``'latest'``."""
    starting = DEFAULT_START if starting is None else starting
    run = new_run_dir(spark, "from_offsets")
    latest = None
    if starting == "latest":
        archive = sources.read_topic_records(spark, sources.table_path(base, "topic_records"))
        latest = archive.groupBy("partition").agg(F.max("offset").alias("last_offset"))
    records = from_offsets(_records_stream(spark, base), starting, latest)
    run_to_end(_ingest(spark, base, run, records=records))
    return KeyedTradeTable(spark, f"{run}/table").view()


def read_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """The topic read as a stream of binary records from the earliest
    offset, positions and bytes unchanged."""
    run = new_run_dir(spark, "topic_records")
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    source = _records_stream(spark, base)
    schema = source.select(*cols).schema
    run_to_end(
        sf.start_per_batch(
            spark, source, lambda b: b.select(*cols), f"{run}/out", schema, f"{run}/checkpoint", wire.POSITION
        )
    )
    return sf.latest_rows(BatchTable(spark, f"{run}/out", schema), wire.POSITION)


def topic_preview_stream(spark: SparkSession, base: str) -> DataFrame:
    """Decoded topic records as JSON text, streamed to a table; the console shows
    a few of them."""
    run = new_run_dir(spark, "preview")
    source = _records_stream(spark, base)
    schema = wire.envelope_preview(source).schema
    run_to_end(
        sf.start_per_batch(spark, source, wire.envelope_preview, f"{run}/out", schema, f"{run}/checkpoint", wire.POSITION)
    )
    name = "topic_preview_" + run.rsplit("-", 1)[-1]
    run_to_end(start_preview(source.limit(PREVIEWED), f"{run}/console", name))
    return sf.latest_rows(BatchTable(spark, f"{run}/out", schema), wire.POSITION)


def minute_bars_stream(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars kept up to date while the topic is ingested.  The query runs
    until it is stopped, here once all records that have arrived are in."""
    run = new_run_dir(spark, "minute_bars")
    paths = [f"{run}/{name}" for name in ("table", "bars", "checkpoint")]
    catch_up(start_minute_bars(spark, _records_stream(spark, base), *paths, trigger={"processingTime": "1 second"}))
    return BarTable(spark, f"{run}/bars").view()


def compacted_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The ingest's table through one compaction cycle: the first half of
    every partition's offsets is ingested, the appended batches are compacted
    into a date-partitioned base, the rest of the topic is ingested into a new
    log on top of that base, and base and log are read as one keyed table."""
    run = new_run_dir(spark, "compacted_ingest")
    archive = sources.read_topic_records(spark, sources.table_path(base, "topic_records"))
    middle = archive.groupBy("partition").agg(
        ((F.min("offset") + F.max("offset")) / 2).cast("bigint").alias("mid")
    )
    first = KeyedTradeTable(spark, f"{run}/log-1")
    early = _records_stream(spark, base).join(F.broadcast(middle), "partition").where(
        F.col("offset") < F.col("mid")
    )
    run_to_end(_ingest_into(spark, early, first, f"{run}/checkpoint-1", f"{run}/quarantine"))
    compacted = first.compact_to(f"{run}/base")
    second = KeyedTradeTable(spark, f"{run}/log-2", base=compacted.base)
    late = _records_stream(spark, base).join(F.broadcast(middle), "partition").where(
        F.col("offset") >= F.col("mid")
    )
    run_to_end(_ingest_into(spark, late, second, f"{run}/checkpoint-2", f"{run}/quarantine"))
    return second.view()


def _ingest_into(spark, records, table: KeyedTradeTable, checkpoint: str, quarantine: str):
    return start_ingest(
        spark,
        records.select("topic", "partition", "offset", "timestamp", "key", "value"),
        table.path,
        checkpoint,
        mode=wire.QUARANTINE,
        quarantine_path=quarantine,
    )
