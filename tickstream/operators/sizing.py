"""Broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The count runs on ``df`` alone (a dimension-sized input), so the check is
    cheap; above the bound the join falls back to a shuffle join.  Batch plans
    get the same protection from adaptive execution at run time, but streaming
    plans do not, so stream-static joins rely on this check.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    Per-row work that is CPU-heavy (JSON checks, Avro decoding) should use
    every core.  A large input already arrives in many file splits and is left
    alone; an input with fewer splits than cores (a small file with one row
    group, a small micro-batch) is spread round-robin first.

    Apply it to a scan or a micro-batch: counting their splits only plans
    them, whereas counting the partitions of a plan with a shuffle would run
    the shuffle.  The extra exchange moves less than one split per core, and
    the JSON and Avro work it spreads costs far more per byte than moving the
    byte does, so it pays whenever it raises parallelism severalfold.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def where_evaluated(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested on ``df``'s output.

    A plain filter on a computed column is pushed below the projection that
    computes it, with the computation copied into the filter, so costly
    checks would run twice.  The condition is instead evaluated once by an
    outer generator (whose input the optimizer does not copy into an inferred
    filter) and the rows are kept on its output, which no filter can pass.
    """
    gate = F.explode_outer(F.when(condition, F.array(F.lit(True))))
    return df.select("*", gate.alias("_gate")).where(F.col("_gate")).drop("_gate")
