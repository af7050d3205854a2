"""Change sets, external keyed stores, minute bars and reads by time range."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tickstream import sources
from tickstream.operators.keyed import change_log, table_as_of_batch
from tickstream.plans import streams, table
from tickstream.schemas import APPENDED_TRADE, FRAME, TOPIC_RECORD, TRADE_COLUMNS
from tickstream.streaming import keyed_table
from tickstream.streaming.bars import BarTable, start_minute_bars
from tickstream.streaming.batch_table import BatchTable, writer_id
from tickstream.streaming.frames import ADMITTED_FRAME, start_admission
from tickstream.streaming.ingest import start_ingest
from tickstream.streaming.keyed_store import KeyedStore, sync_changes
from tickstream.streaming.keyed_table import KeyedTradeTable
from tickstream.streaming.publish import start_publish
from tickstream.streaming.runner import catch_up, run_to_end

MONDAY = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.01")


def plain(rows):
    """Rows as a set in which NaN equals NaN."""
    return {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}


def trades(n=400, seed=1):
    """Made-up appended trades: few keys, many rewrites, NULL and NaN values."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        value = rng.choice([1.0, 2.0, float("nan"), None])
        when = MONDAY + dt.timedelta(minutes=rng.randint(0, 3))
        rows.append((rng.choice("AaB"), value, when, 1.0, rng.choice([None, "", "x"]), rng.randint(0, 9), rng.randint(0, 200), i))
    return rows + rows[:50]


def test_change_log_replays_every_state(spark):
    stored = spark.createDataFrame(trades(), APPENDED_TRADE)
    log = change_log(stored).collect()
    assert len({(r["batch_id"], r["symbol"], r["timestamp"]) for r in log}) == len(log)
    state = {}
    for n in range(10):
        for r in log:
            if r["batch_id"] == n:
                key, row = (r["symbol"], r["timestamp"]), tuple(r[c] for c in TRADE_COLUMNS)
                assert plain([row]) != plain([state[key]] if key in state else [])  # a real change
                state[key] = row
        assert plain(state.values()) == plain(table_as_of_batch(stored, n).collect())


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_store_sync_gives_the_keyed_table(spark, base, tmp_path, format):
    sent = table.keyed_store_sync(spark, base, format, {"path": str(tmp_path / "store")})
    assert sent.columns == ["batch_id", *TRADE_COLUMNS]
    store = KeyedStore(spark, format, {"path": str(tmp_path / "store")})
    schema = "symbol string, price float, timestamp timestamp, volume float, trading_condition string"
    want = plain(table.last_write_wins(spark, base).collect())
    assert plain(store.rows(schema).collect()) == want
    last = sent.agg(F.max("batch_id")).first()[0]
    store.send(sent.where(F.col("batch_id") == last).drop("batch_id"), last)
    assert plain(store.rows(schema).collect()) == want


def test_failed_sends_are_tried_three_times(spark):
    waits = []
    store = KeyedStore(spark, "no.such.connector", {})
    with pytest.raises(Exception):
        store.send(spark.range(1), 0, sleep=waits.append)
    assert waits == [5.0, 5.0]


def test_a_store_of_files_gets_all_batches_in_one_job(spark, tmp_path):
    change_log(spark.createDataFrame(trades(), APPENDED_TRADE)).write.partitionBy("batch_id").parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    store = KeyedStore(spark, "parquet", {"path": str(tmp_path / "store")})
    columns = ["change_set", *TRADE_COLUMNS]
    want = plain(log.withColumnRenamed("batch_id", "change_set").select(columns).collect())
    schema = "symbol string, price float, timestamp timestamp, volume float, trading_condition string"
    spark.sparkContext.setJobGroup("store-sync", "all batches")
    try:
        sync_changes(log, store)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("store-sync")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1 and len({row[0] for row in want}) == 10
    assert plain(store.changes(schema).select(columns).collect()) == want
    sync_changes(log.where("batch_id > 5"), store)  # once more; the other batches stay
    again = store.changes(schema).select(columns).collect()
    assert plain(again) == want and len(again) == len(want)
    waits = []
    broken = KeyedStore(spark, "parquet", {"path": str(tmp_path / "broken"), "compression": "none such"})
    with pytest.raises(Exception):
        sync_changes(log, broken, sleep=waits.append)
    assert waits == [5.0, 5.0]


def landing(spark, source, folder, files):
    """Write ``source`` in ``files`` parts; each call of the result lands one more."""
    parts = [source.where(F.pmod(F.xxhash64(*source.columns), F.lit(files)) == i) for i in range(files)]
    folder.mkdir()

    def land(i):
        parts[i].coalesce(1).write.parquet(str(folder.parent / f"{folder.name}-{i}"))
        for f in (folder.parent / f"{folder.name}-{i}").glob("*.parquet"):
            f.rename(folder / f"{i}-{f.name}")

    return land


def expected_bars(base):
    minutes = defaultdict(list)
    for symbol, price, when, volume, _ in bf.keyed_tuples(bf.topic_table(base)):
        minutes[symbol, when.replace(second=0, microsecond=0)].append((when, price, volume))
    bars = {}
    for key, rows in minutes.items():
        rows.sort()
        prices, volume = [r[1] for r in rows], sum(r[2] for r in rows)
        turnover = sum(p * v for _, p, v in rows)
        bars[key] = (prices[0], max(prices), min(prices), prices[-1], volume, len(rows), turnover / volume if volume else None)
    return bars


def same_bars(got, want):
    assert {(r["symbol"], r["minute"]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        *values, vwap = want[r["symbol"], r["minute"]]
        assert tuple(r)[2:-1] == pytest.approx(values, rel=1e-9)
        assert r["vwap"] == (vwap if vwap is None else pytest.approx(vwap, rel=1e-9))


def test_bars_follow_a_topic_that_grows(spark, base, tmp_path):
    """The query runs on while files arrive, is stopped, and resumes after more have."""
    records = sources.read_topic_records(spark, sources.table_path(base, "topic_records"))
    land = landing(spark, records, tmp_path / "topic", 4)
    land(0)
    changes = KeyedStore(spark, "parquet", {"path": str(tmp_path / "store")})
    table_path, bars_path, checkpoint = (str(tmp_path / n) for n in ("table", "bars", "checkpoint"))

    def begin():
        stream = sources.stream_topic_records(spark, str(tmp_path / "topic"), 1)
        return start_minute_bars(spark, stream, table_path, bars_path, checkpoint, trigger={"processingTime": "0 seconds"})

    query = begin()
    query.processAllAvailable()
    land(1)
    query.processAllAvailable()
    assert query.isActive
    catch_up(query)
    land(2)
    land(3)
    catch_up(begin())
    same_bars(BarTable(spark, bars_path).view().collect(), expected_bars(base))
    # What each batch changed, sent in order, gives the table as well.
    trades = KeyedTradeTable(spark, table_path)
    for n in range(4):
        changes.send(trades.batch_changes(writer_id(checkpoint), n), n)
    schema = "symbol string, price float, timestamp timestamp, volume float, trading_condition string"
    assert plain(changes.rows(schema).collect()) == plain(trades.view().collect())


def test_minute_bars_job(spark, base):
    same_bars(streams.minute_bars_stream(spark, base).collect(), expected_bars(base))


def test_publisher_and_ingest_run_together(spark, base, tmp_path):
    """Frames land while they are admitted, published from the admitted ones and
    ingested, all by queries that run until stopped."""
    frames = sources.read_frames(spark, sources.table_path(base, "feed_frames"))
    land = landing(spark, frames, tmp_path / "frames", 2)
    land(0)
    always = {"processingTime": "0 seconds"}
    path = lambda name: str(tmp_path / name)
    for name, schema in (("admitted", ADMITTED_FRAME), ("topic", TOPIC_RECORD)):
        (tmp_path / name).mkdir()
    stream = lambda name, schema: sources.stream_table(spark, path(name), schema)
    admission = start_admission(spark, stream("frames", FRAME), path("admitted"), path("rejected"), path("c1"), trigger=always)
    publisher = start_publish(spark, stream("admitted", BatchTable(spark, "", FRAME).full_schema), path("topic"), path("unpublished"), path("c2"), "t", trigger=always)
    ingest = start_ingest(spark, stream("topic", BatchTable(spark, "", TOPIC_RECORD).full_schema), path("table"), path("c3"), trigger=always)
    admission.processAllAvailable()
    land(1)
    for query in (admission, publisher, ingest):
        catch_up(query)
    best = bf.last_write_wins(bf.admitted_trades(base), lambda t: (t["received_at"], t["frame_id"], t["pos"]))
    assert plain(KeyedTradeTable(spark, path("table")).view().collect()) == bf.keyed_tuples(best)
    direct = {bytes(r["value"]) for r in streams.publish_frames_stream(spark, base).collect()}
    assert {bytes(r["value"]) for r in BatchTable(spark, path("topic"), TOPIC_RECORD).read().collect()} == direct


def test_a_time_range_reads_only_its_dates_of_the_compacted_table(spark, base, tmp_path):
    records = sources.stream_topic_records(spark, sources.table_path(base, "topic_records"))
    run_to_end(start_ingest(spark, records, str(tmp_path / "table"), str(tmp_path / "c"), mode="quarantine"))
    compacted = KeyedTradeTable(spark, str(tmp_path / "table")).compact_to(str(tmp_path / "base"))
    fresh = KeyedTradeTable(spark, str(tmp_path / "new-log"), base=compacted.base)
    lo, hi = MONDAY + dt.timedelta(days=1), MONDAY + dt.timedelta(days=2)
    symbols = [r["symbol"] for r in fresh.view().select("symbol").distinct().limit(5).collect()]
    got = fresh.series(symbols, lo, hi)
    want = [t for t in bf.keyed_tuples(bf.topic_table(base)) if t[0] in symbols and lo <= t[2] < hi]
    assert [tuple(r) for r in got.collect()] == sorted(want, key=lambda t: (t[0].encode(), t[2])) and want
    assert "trade_date" in got._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    read = {f.split("trade_date=")[1][:10] for f in got.inputFiles()}
    assert len({p.name for p in (tmp_path / "base").glob("trade_date=*")}) > 1 and read


def test_compaction_is_sized_by_its_rows(spark, base, tmp_path, monkeypatch):
    from tickstream.operators import keyed

    monkeypatch.setattr(keyed, "ROWS_PER_FILE", 2000)
    table.compact_to(table._stored(spark, base), str(tmp_path / "small"))
    monkeypatch.setattr(keyed, "ROWS_PER_FILE", 10**6)
    table.compact_to(table._stored(spark, base), str(tmp_path / "large"))
    days = len(list((tmp_path / "large").glob("trade_date=*")))
    files = {name: len(list((tmp_path / name).glob("*/*.parquet"))) for name in ("small", "large")}
    assert files["large"] == days and files["small"] >= 13


def test_touched_hours_become_one_span_if_they_are_many(spark):
    rows = spark.createDataFrame([(MONDAY + dt.timedelta(hours=h),) for h in (5, 5, 7, 30)] + [(None,)], "timestamp timestamp")
    start = int((MONDAY - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6
    hour = keyed_table.HOUR
    assert keyed_table.touched_hours(rows) == [(start + h * hour, start + (h + 1) * hour) for h in (5, 7, 30)]
    assert keyed_table.touched_hours(rows, most=2) == [(start + 5 * hour, start + 31 * hour)]
    assert keyed_table.touched_hours(rows.where("timestamp is null")) == []


def test_impossible_times_are_set_aside_and_counted(spark, tmp_path):
    """A made-up frame with one trade whose time no timestamp can hold."""
    good = '{"c":null,"p":1.5,"s":"A","t":1772409600000,"v":1}'
    raw = '{"data":[' + good + "," + good.replace('"A"', '"B"').replace("1772409600000", str(2**62)) + '],"type":"trade"}'
    frames = spark.createDataFrame([(1, 1, MONDAY, raw), (2, 1, MONDAY, "ping")], FRAME)
    (tmp_path / "in").mkdir()
    frames.write.parquet(str(tmp_path / "in" / "feed_frames.parquet"))
    from tickstream.operators import frames as fr
    from tickstream.operators.wire import normalize_trades, trade_lateness

    checked = fr.inspect_for_table(frames)
    aside = {r["frame_id"]: (r["reason"], r["raw"]) for r in fr.set_aside(checked).collect()}
    assert aside == {1: ("time_out_of_range", raw), 2: ("not_json", "ping")}
    stream = sources.stream_frames(spark, str(tmp_path / "in" / "feed_frames.parquet"))
    run_to_end(start_publish(spark, stream, str(tmp_path / "topic"), str(tmp_path / "q"), str(tmp_path / "c1"), "t"))
    topic = BatchTable(spark, str(tmp_path / "topic"), TOPIC_RECORD)
    run_to_end(start_ingest(spark, sources.stream_table(spark, topic.path, topic.full_schema), str(tmp_path / "table"), str(tmp_path / "c2")))
    assert [r["symbol"] for r in KeyedTradeTable(spark, str(tmp_path / "table")).view().collect()] == ["A"]
    aside = spark.read.parquet(str(tmp_path / "table-quarantine"))
    assert [r["reason"] for r in aside.collect()] == ["time_out_of_range"]
    late = {r["symbol"]: (r["trade_date"], r["trades"], r["max_delay_s"]) for r in trade_lateness(normalize_trades(topic.read())).collect()}
    assert late["B"] == (None, 1, None) and late["A"][1] == 1
