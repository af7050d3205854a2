"""Helpers the text operators share: words, row wrapping and written tables."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.workspace import new_run_dir

#: ASCII white space, and a word: a longest run without it.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A summary table of at most so many rows may be broadcast.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the values only."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 53))


def with_outputs(wrapped: DataFrame, doc: str, outputs: dict[str, Column]) -> DataFrame:
    """The fields of the struct column ``doc`` followed by the outputs.  An
    output replaces a field of the same name."""
    taken = {name.lower() for name in outputs}
    fields = [f.name for f in wrapped.schema[doc].dataType.fields if f.name.lower() not in taken]
    return wrapped.select(
        *[F.col(doc).getField(f).alias(f) for f in fields],
        *[c.alias(name) for name, c in outputs.items()],
    )


def join_summary(rows: DataFrame, summary: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join rows with a summary; it is broadcast only if it is known to be
    small, so that the rows need no shuffle."""
    if summary.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        summary = F.broadcast(summary)
    return rows.join(summary, on, how)


class Scratch:
    """Tables that one run of a job writes and reads again.

    They lie in a new folder below the session's shared checkpoint folder, so
    a lost executor costs no more than its own unfinished tasks.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.names: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def release_shuffles(self) -> None:
        """Let Spark delete the shuffle files of jobs whose result is written.  It
        does so once the driver has collected its garbage."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote."""
        self.names.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
