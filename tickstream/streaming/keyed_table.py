"""The keyed trade table written by the streaming ingest.

Physically it is a :class:`BatchTable` of trades with their arrival columns;
logically it is one row per ``(symbol, timestamp)``, the row latest in arrival
order winning, which :meth:`KeyedTradeTable.view` computes on read.  Every
micro-batch is collapsed on the key before it is written, so the table holds
at most one row per key per batch; :func:`tickstream.plans.table.compact_to`
rewrites it as one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampType

from tickstream.functions.trade_fields import epoch_micros, utc_instant
from tickstream.operators.keyed import change_log, last_write_wins, series_range, write_by_trade_date
from tickstream.operators.sizing import broadcast_if_small
from tickstream.operators.wire import RECORD_ORDER
from tickstream.schemas import STORED_TRADE, TRADE_COLUMNS, TRADE_KEY
from tickstream.streaming.batch_table import BatchTable

ARRIVAL = StructType(
    [
        StructField("record_ts", TimestampType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("pos", IntegerType(), True),
    ]
)


def create_keyed_view(spark: SparkSession, name: str, rows: str, order: Sequence[str]) -> None:
    """Create the catalog view ``name`` with one row per key of the appended
    trades ``rows`` (a table name or a path in SQL form), unless it exists."""
    values = [c for c in TRADE_COLUMNS if c not in TRADE_KEY]
    latest = ", ".join(f"`{c}`" for c in [*order, *values])
    columns = ", ".join(f"`{c}`" if c in TRADE_KEY else f"latest.`{c}`" for c in TRADE_COLUMNS)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {columns} FROM ("
        f"SELECT symbol, timestamp, max(struct({latest})) AS latest FROM {rows} "
        "WHERE timestamp IS NOT NULL GROUP BY symbol, timestamp)"
    )


#: Ranges of epoch microseconds, each from its start until before its end.
Spans = list[tuple[int, int]]

HOUR = 3_600_000_000


def within(spans: Spans, date: str | None = None) -> Column:
    """Whether ``timestamp`` lies in one of ``spans``; with ``date``, the column of
    its UTC date, that is tested too, so that partitions can be left out."""
    found = F.lit(False)
    for lo, hi in spans:
        here = (F.col("timestamp") >= utc_instant(lo)) & (F.col("timestamp") < utc_instant(hi))
        if date:
            here &= F.col(date).between(*[F.date_from_unix_date(F.lit(t // (24 * HOUR))) for t in (lo, hi - 1)])
        found |= here
    return found


def touched_hours(trades: DataFrame, most: int = 48) -> Spans:
    """The hours of the trades' times; if they are more than ``most``, one span from
    the first to the last."""
    hour = F.floor(F.unix_micros("timestamp") / HOUR).alias("hour")
    hours = sorted(r["hour"] for r in trades.where("timestamp is not null").select(hour).distinct().limit(most + 1).collect())
    if len(hours) > most:
        hours = list(trades.select(hour).agg(F.min("hour"), F.max("hour")).first())
        return [(hours[0] * HOUR, (hours[1] + 1) * HOUR)]
    return [(h * HOUR, (h + 1) * HOUR) for h in hours]


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    """The folder in which the catalog keeps a table."""
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{table}`").where("col_name = 'Location'")
    return facts.first()["data_type"]


def same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Whether both name one folder, with or without its file system."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (one, other)]
    first, second = (p.getFileSystem(conf).makeQualified(p).toString() for p in paths)
    return first == second


class KeyedTradeTable(BatchTable):
    """Trade table keyed on ``(symbol, timestamp)`` at ``path``.

    ``order`` names the arrival columns that decide which write wins; the
    default is the topic order ``(record_ts, partition, offset, pos)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = RECORD_ORDER,
        arrival: StructType = ARRIVAL,
        base: str | None = None,
    ):
        super().__init__(spark, path, StructType(list(STORED_TRADE.fields) + list(arrival.fields)))
        self.order = list(order)
        self.arrival = arrival
        self.base = base
        self.catalog_name: str | None = None

    def ensure(self, namespace: str | None = None, table: str | None = None) -> None:
        """Create the namespace and register the table in the catalog if they
        are absent; an existing table is left unchanged.  The table holds every
        appended row; the view ``<table>_keyed`` beside it has one row per key.

        A table of that name that is kept in another folder is an error: its readers
        would never see what is written here (see :func:`table_location`)."""
        if not namespace or not table:
            return
        name = f"`{namespace}`.`{table}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.full_schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"PARTITIONED BY (writer, epoch) LOCATION '{self.path}'"
        )
        kept = table_location(self.spark, namespace, table)
        if not same_path(self.spark, kept, self.path):
            raise ValueError(f"table {namespace}.{table} is kept at {kept}, not at {self.path}; write to that folder")
        self.catalog_name = name
        create_keyed_view(self.spark, f"`{namespace}`.`{table}_keyed`", self.catalog_name, self.order)

    def write_batch(self, rows: DataFrame, writer: str, batch_id: int, *args, **kwargs) -> None:
        """Write the batch's partition, then record the partition in the
        catalog table if one is registered (the catalog tracks partitions)."""
        super().write_batch(rows, writer, batch_id, *args, **kwargs)
        if self.catalog_name:
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS "
                f"PARTITION (writer = '{writer}', epoch = {int(batch_id)})"
            )

    def collapse(self, trades: DataFrame) -> DataFrame:
        """One row per key of ``trades``, keeping the winner's arrival columns."""
        keep = [c for c in TRADE_COLUMNS if c not in ("symbol", "timestamp")] + [
            f.name for f in self.schema.fields if f.name not in TRADE_COLUMNS
        ]
        return last_write_wins(trades.where("timestamp is not null"), self.order, keep=keep)

    def rows(self, spans: Spans | None = None) -> DataFrame:
        """Every stored row with arrival columns: the compacted base, if any,
        followed by the batches appended since.

        With ``spans``, only rows whose timestamp lies in one of them.  Of the base,
        only the dates they touch are read; the log's files are told apart by the
        range of times that each holds."""
        cols = [f.name for f in self.schema.fields]
        log = self.read()
        if spans is not None:
            log = log.where(within(spans))
        log = log.select(*cols)
        return log.unionByName(self._base_rows(spans)) if self.base else log

    def _base_rows(self, spans: Spans | None) -> DataFrame:
        dated = StructType([*self.schema.fields, StructField("trade_date", DateType(), True)])
        base = self.spark.read.schema(dated).parquet(self.base)
        if spans is not None:
            base = base.where(within(spans, "trade_date"))
        return base.select(*[f.name for f in self.schema.fields])

    def view(self, spans: Spans | None = None) -> DataFrame:
        """The keyed table: five stored columns, one row per key (of ``spans``)."""
        return last_write_wins(self.rows(spans), self.order).select(*TRADE_COLUMNS)

    def series(self, symbols: Sequence[str], lo, hi) -> DataFrame:
        """The keyed rows of some symbols from ``lo`` until before ``hi``, by symbol
        and time.  Naive datetimes are UTC."""
        return series_range(self.rows([(epoch_micros(lo), epoch_micros(hi))]), symbols, lo, hi, self.order)

    def batch_changes(self, writer: str, batch_id: int) -> DataFrame:
        """What a batch changed in the keyed table as it stood before the batch; see
        :func:`tickstream.operators.keyed.change_log`.  A batch that is written
        again has the same changes.  Only the hours that it touches are read."""
        cols = [f.name for f in self.schema.fields]
        log = self.read()
        here = (F.col("writer") == writer) & (F.col("epoch") >= batch_id)
        batch = log.where((F.col("writer") == writer) & (F.col("epoch") == batch_id)).select(*cols)
        spans = touched_hours(batch)
        earlier = log.where(~here & within(spans)).select(*cols)
        if self.base:
            earlier = earlier.unionByName(self._base_rows(spans))
        keys = broadcast_if_small(batch.select(*TRADE_KEY).distinct(), 1_000_000)
        earlier = earlier.join(keys, list(TRADE_KEY), "left_semi")
        states = earlier.select(*cols, F.lit(0).alias("step")).unionByName(batch.select(*cols, F.lit(1).alias("step")))
        return change_log(states, "step", self.order).where("step = 1").drop("step")

    def compact_to(self, out: str) -> "KeyedTradeTable":
        """Write one row per key (base and log together, arrival columns
        kept) to ``out`` by trade date, and return a table over this log with
        ``out`` as its base.  Ingestion then continues into a new log whose
        base is ``out``; the old log and base are left for the caller to
        retire.  The rows, counted from the files' metadata, decide how many files
        there are."""
        rows = self.rows()
        write_by_trade_date(self.collapse(rows), out, rows.count())
        return KeyedTradeTable(self.spark, self.path, self.order, self.arrival, out)
