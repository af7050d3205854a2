"""A Parquet table written one micro-batch at a time.

Each batch goes to its own partition ``writer=<w>/epoch=<n>`` and is
written with overwrite, so writing the same batch again (a retry, or a rerun
after a crash between the write and the checkpoint commit) leaves exactly one
copy.  ``writer`` identifies the streaming query (derived from its checkpoint
location), so a second query writing the same table, such as a replay with a
new checkpoint, never overwrites the first one's batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickstream.streaming.retry import with_retries
from tickstream.workspace import path_exists

PARTITION_COLUMNS = ["writer", "epoch"]


def writer_id(checkpoint: str) -> str:
    """Stable id of the query that owns ``checkpoint``."""
    return "q" + hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


class BatchTable:
    """Parquet table at ``path`` with columns ``schema`` plus the batch
    partition columns."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def full_schema(self) -> StructType:
        return StructType(
            list(self.schema.fields)
            + [StructField("writer", StringType(), True), StructField("epoch", LongType(), True)]
        )

    def write_batch(
        self,
        rows: DataFrame,
        writer: str,
        batch_id: int,
        attempts: int = 3,
        delay_s: float = 5.0,
        sleep: Callable[[float], None] | None = None,
    ) -> None:
        """Overwrite partition ``(writer, epoch=batch_id)`` with ``rows``, retrying."""
        target = f"{self.path}/writer={writer}/epoch={int(batch_id)}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]

        def write() -> None:
            rows.select(*cols).write.mode("overwrite").parquet(target)

        kwargs = {"sleep": sleep} if sleep else {}
        with_retries(write, attempts, delay_s, what=f"write of batch {batch_id} to {self.path}", **kwargs)

    def read(self) -> DataFrame:
        """Every row written so far, with ``writer`` and ``epoch``."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.full_schema)
        return (
            self.spark.read.schema(self.full_schema)
            .option("basePath", self.path)
            .parquet(self.path)
        )
