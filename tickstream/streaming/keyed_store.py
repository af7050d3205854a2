"""External stores that keep one row per key, fed one change set at a time.

The store is chosen by format and options, as for any Spark writer.  A connector
whose writes overwrite by primary key gets each change set as an append.  A file
format has no keys: each change set gets a folder of its own, and reading takes
every key's latest one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.schemas import TRADE_KEY
from tickstream.streaming.retry import with_retries

FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


class KeyedStore:
    """A store reached by ``format`` and ``options``; file formats need ``path``
    among the options."""

    def __init__(self, spark: SparkSession, format: str, options: dict[str, str], key: Sequence[str] = TRADE_KEY):
        self.spark, self.format, self.key = spark, format, list(key)
        self.options = dict(options)
        self.path = self.options.pop("path").rstrip("/") if format in FILE_FORMATS else None

    def send(
        self,
        changes: DataFrame,
        batch_id: int,
        attempts: int = 3,
        delay_s: float = 5.0,
        sleep: Callable[[float], None] | None = None,
    ) -> None:
        """Write the rows of one batch, which overwrite those of their keys.  Sending
        the latest batch again leaves the store unchanged."""
        writer = changes.write.format(self.format).options(**self.options)

        def write() -> None:
            if self.path:
                writer.mode("overwrite").save(f"{self.path}/change_set={int(batch_id)}")
            else:
                writer.mode("append").save()

        kwargs = {"sleep": sleep} if sleep else {}
        with_retries(write, attempts, delay_s, what=f"sending of batch {batch_id}", **kwargs)

    def send_all(self, log: DataFrame, batch: str, attempts: int = 3, delay_s: float = 5.0, **retries) -> None:
        """Write every batch of a change log to a store of files, each to the folder that
        :meth:`send` gives it, in one job.  Only folders of batches in the log are
        overwritten, so sending them again leaves the store unchanged."""
        writer = log.withColumnRenamed(batch, "change_set").write.format(self.format).options(**self.options)
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("change_set").mode("overwrite")
        with_retries(lambda: writer.save(self.path), attempts, delay_s, what="sending of all batches", **retries)

    def changes(self, schema: str) -> DataFrame:
        """Everything sent to a store of files, with the batch as ``change_set``."""
        return self.spark.read.format(self.format).options(**self.options).schema(f"{schema}, change_set long").load(self.path)

    def rows(self, schema: str) -> DataFrame:
        """A store of files as the keyed table it stands for."""
        sent = self.changes(schema)
        values = [c for c in sent.columns if c not in self.key and c != "change_set"]
        latest = F.max(F.struct("change_set", *values)).alias("latest")
        rows = sent.groupBy(*self.key).agg(latest)
        return rows.select(*[F.col(c) if c in self.key else F.col("latest")[c].alias(c) for c in sent.columns if c != "change_set"])


def sync_changes(log: DataFrame, store: KeyedStore, batch: str = "batch_id", **retries) -> None:
    """Send a change log (see :func:`tickstream.operators.keyed.change_log`) that was
    written partitioned by ``batch`` to a store.

    A store that overwrites by key gets one batch after another.  In a store of files
    each batch has its own folder and their order doesn't matter, so one job writes
    them all."""
    if store.path:
        store.send_all(log, batch, **retries)
        return
    for (n,) in log.select(batch).distinct().orderBy(batch).toLocalIterator():
        store.send(log.where(F.col(batch) == n).drop(batch), n, **retries)
