"""Sources.  Every reader declares its schema; nothing is inferred.

A table lives at ``<base>/<name>.parquet``, which may be a single Parquet file
or a directory of them.  Streaming readers of a single file watch its folder
and pick the file out with a glob filter, so that new files landing under the
same name pattern are read as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickstream import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files at ``path`` as a streaming DataFrame with ``schema``.

    The file source records the files it has read in the query checkpoint, so
    a restart reads each file once.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or "/")
    return reader.load(path)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed frames ``(frame_id, conn_id, received_at, raw)``."""
    return spark.read.schema(schemas.FRAME).parquet(path)


def stream_frames(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed frames as a stream, text unchanged."""
    return stream_table(spark, path, schemas.FRAME, max_files_per_trigger)


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """An archive of topic records with the Kafka source's columns."""
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(path)


def stream_topic_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An archive of topic records read as a stream."""
    return stream_table(spark, path, schemas.TOPIC_RECORD, max_files_per_trigger)


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | dict[int, int] = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading one topic.

    ``starting_offsets`` is ``'earliest'``, ``'latest'`` or a dict of
    partition to first offset; partitions not named start at the earliest
    record (Kafka's ``-2``).  ``failOnDataLoss`` is off so offsets that no
    longer exist are skipped instead of failing the query.
    """
    import json

    if isinstance(starting_offsets, dict):
        offsets = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        offsets = starting_offsets
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_stored_trades(spark: SparkSession, path: str) -> DataFrame:
    """The appended trade table: five keyed columns plus batch and arrival."""
    return spark.read.schema(schemas.APPENDED_TRADE).parquet(path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WATCHLIST).parquet(path)


def read_symbol_lookups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SYMBOL_LOOKUP).parquet(path)


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """The ingest's log of which micro-batch landed which topic record."""
    return spark.read.schema(schemas.LANDED_RECORD).parquet(path)


def read_repaired_records(spark: SparkSession, path: str) -> DataFrame:
    """Payloads that the publisher encoded again, by topic position."""
    return spark.read.schema(schemas.REPAIRED_RECORD).parquet(path)
