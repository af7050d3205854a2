"""Streaming jobs end where the batch jobs do, across restarts and replays."""

import pytest

from tests import brute_force as bf
from tickstream.plans import feed, streams


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.01")


def keyed(df):
    return {tuple(r) for r in df.collect()}


def test_ingest_stream_equals_batch(spark, base):
    want = bf.keyed_tuples(bf.topic_table(base))
    assert keyed(streams.ingest_trades_stream(spark, base)) == want
    assert keyed(streams.ingest_restart_resume(spark, base)) == want
    assert keyed(streams.replay_topic_idempotent(spark, base)) == want


def test_ingest_from_offsets(spark, base):
    start = streams.DEFAULT_START
    trades = [
        t for t in bf.topic_trades(base)
        if t["partition"] not in start or t["offset"] >= start[t["partition"]]
    ]
    best = bf.last_write_wins(trades, lambda t: (t["record_ts"], t["partition"], t["offset"], t["pos"]))
    assert keyed(streams.ingest_from_offsets(spark, base)) == bf.keyed_tuples(best)
    assert keyed(streams.ingest_from_offsets(spark, base, "latest")) == set()
    assert keyed(streams.ingest_from_offsets(spark, base, "earliest")) == bf.keyed_tuples(bf.topic_table(base))
    assert keyed(streams.ingest_from_offsets(spark, base, {0: -10, 5: 10**12})) == bf.keyed_tuples(
        bf.last_write_wins(
            [t for t in bf.topic_trades(base) if t["partition"] != 5],
            lambda t: (t["record_ts"], t["partition"], t["offset"], t["pos"]),
        )
    )


def test_ingest_fail_mode_stops_on_bad_record(spark, base, tmp_path):
    from tickstream import sources
    from tickstream.streaming.ingest import start_ingest
    from tickstream.streaming.runner import run_to_end

    records = sources.stream_topic_records(spark, sources.table_path(base, "topic_records"))
    q = start_ingest(spark, records, str(tmp_path / "t"), str(tmp_path / "c"), mode="fail", attempts=1, delay_s=0)
    with pytest.raises(Exception):
        run_to_end(q)


def test_frame_streams_equal_batch(spark, base):
    def rows(df, key):
        return {r[key]: tuple(r) for r in df.collect()}

    assert rows(streams.admit_frames_stream(spark, base).select("frame_id", "admitted", "reason", "trades"), "frame_id") == rows(
        feed.admit_frames(spark, base), "frame_id"
    )
    assert rows(streams.frame_progress_stream(spark, base), "frame_id") == rows(feed.frame_progress(spark, base), "frame_id")


def test_publish_and_chained_flow(spark, base):
    published = sorted(bytes(r["value"]) for r in streams.publish_frames_stream(spark, base).collect())
    encoded = sorted(bytes(r["value"]) for r in feed.encode_envelopes(spark, base).collect())
    assert published == encoded
    assert keyed(streams.feed_to_table_stream(spark, base)) == keyed(feed.feed_to_table_batch(spark, base))


def test_previews_are_written_to_files(spark, base):
    previews = streams.topic_preview_stream(spark, base)
    assert previews.inputFiles() and previews.columns == ["topic", "partition", "offset", "preview"]


def test_landing_and_topic_streams(spark, base):
    landed = sorted(tuple(r) for r in streams.read_landed_frames(spark, base).collect())
    raw = sorted(tuple(r[c] for c in ["frame_id", "conn_id", "received_at", "raw"]) for r in bf.rows(base, "feed_frames"))
    assert landed == raw
    recs = bf.decoded_records(base)
    got = {(r["topic"], r["partition"], r["offset"]): bytes(r["value"]) if r["value"] is not None else None for r in streams.read_topic_records(spark, base).collect()}
    assert got == {k: r["value"] for k, (r, _) in recs.items()}
    import json

    prev = {(r["topic"], r["partition"], r["offset"]): r["preview"] for r in streams.topic_preview_stream(spark, base).collect()}
    assert set(prev) == set(recs)
    for k, (_, env) in recs.items():
        if env is None:
            assert prev[k] is None
        else:
            back = json.loads(prev[k])
            assert back["type"] == env["type"]
            assert [
                dict(x, p=bf.f32(x["p"]), v=bf.f32(x["v"])) for x in back["data"]
            ] == env["data"]


def test_subscribed_trades_stream(spark, base):
    valid = {s for s, v in bf.validity(base).items() if v}
    got = {(r["frame_id"], r["pos"]): tuple(r)[2:] for r in streams.subscribed_trades_stream(spark, base).collect()}
    want = {
        (t["frame_id"], t["pos"]): tuple(t[c] for c in bf.TRADE_COLS)
        for t in bf.admitted_trades(base)
        if t["symbol"] in valid
    }
    assert got == want


@pytest.mark.parametrize("files", [3, 7])
def test_ingest_restarts_across_many_batches(spark, base, tmp_path, files):
    """The archive landed as several files, ingested one file per micro-batch;
    the first run stops after writing (not committing) batch 1, the second
    after writing the last batch; the final table equals the batch result."""
    from pyspark.sql import functions as F

    from tickstream import sources
    from tickstream.schemas import TOPIC_RECORD
    from tickstream.streaming.ingest import start_ingest
    from tickstream.streaming.keyed_table import KeyedTradeTable
    from tickstream.streaming.runner import run_to_end

    landing = tmp_path / "landing"
    records = sources.read_topic_records(spark, sources.table_path(base, "topic_records"))
    part = (F.col("offset") % files).cast("int")
    for i in range(files):
        records.where(part == i).write.parquet(str(landing / f"part-{i}"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i in range(files):
        for f in (landing / f"part-{i}").glob("*.parquet"):
            f.rename(flat / f"records-{i}-{f.name}")

    def stream():
        return sources.stream_table(spark, str(flat), TOPIC_RECORD, max_files_per_trigger=1)

    table, ckpt, quar = str(tmp_path / "table"), str(tmp_path / "ckpt"), str(tmp_path / "quar")

    class Stop(RuntimeError):
        pass

    def stop_at(n):
        def hook(batch_id):
            if batch_id == n:
                raise Stop(f"stop at {batch_id}")
        return hook

    for hook in (stop_at(1), stop_at(files - 1)):
        q = start_ingest(spark, stream(), table, ckpt, mode="quarantine", quarantine_path=quar, on_batch=hook)
        with pytest.raises(Exception):
            run_to_end(q)
    run_to_end(start_ingest(spark, stream(), table, ckpt, mode="quarantine", quarantine_path=quar))
    got = {tuple(r) for r in KeyedTradeTable(spark, table).view().collect()}
    assert got == bf.keyed_tuples(bf.topic_table(base))
    epochs = {r["epoch"] for r in KeyedTradeTable(spark, table).read().select("epoch").distinct().collect()}
    assert epochs == set(range(files))


def test_ingest_registers_table(spark, base, tmp_path):
    from tickstream import sources
    from tickstream.streaming.ingest import start_ingest
    from tickstream.streaming.keyed_table import KeyedTradeTable
    from tickstream.streaming.runner import run_to_end

    records = sources.stream_topic_records(spark, sources.table_path(base, "topic_records"))
    table = str(tmp_path / "table")
    q = start_ingest(
        spark, records, table, str(tmp_path / "c"), mode="quarantine",
        quarantine_path=str(tmp_path / "q"), namespace="trading_test", table_name="trades",
    )
    run_to_end(q)
    written = KeyedTradeTable(spark, table).read().count()
    assert spark.table("trading_test.trades").count() == written > 0
    assert keyed(spark.table("trading_test.trades_keyed")) == keyed(KeyedTradeTable(spark, table).view())
    # Creating again leaves the existing table alone, and its folder is the only one to write to.
    KeyedTradeTable(spark, f"file://{table}").ensure("trading_test", "trades")
    with pytest.raises(ValueError, match="kept at"):
        KeyedTradeTable(spark, str(tmp_path / "elsewhere")).ensure("trading_test", "trades")
    assert spark.table("trading_test.trades").count() == written


def test_compacted_ingest(spark, base):
    assert keyed(streams.compacted_ingest(spark, base)) == bf.keyed_tuples(bf.topic_table(base))


@pytest.mark.parametrize("files", [4])
def test_chained_flow_across_batch_cuts(spark, base, tmp_path, files):
    """Frames landed as several files (arrival order interleaved across
    them), published one file per micro-batch and the topic ingested one file
    per micro-batch: the keyed table equals the one-batch job."""
    from pyspark.sql import functions as F

    from tickstream import sources
    from tickstream.schemas import TOPIC_RECORD
    from tickstream.streaming.batch_table import BatchTable
    from tickstream.streaming.ingest import start_ingest
    from tickstream.streaming.keyed_table import KeyedTradeTable
    from tickstream.streaming.publish import start_publish
    from tickstream.streaming.runner import run_to_end

    frames = sources.read_frames(spark, sources.table_path(base, "feed_frames"))
    landing = tmp_path / "landing"
    for i in range(files):
        frames.where(F.pmod(F.xxhash64("frame_id"), F.lit(files)) == i).coalesce(1).write.parquet(str(landing / f"f{i}"))
    flat = tmp_path / "frames"
    flat.mkdir()
    for i in range(files):
        for f in (landing / f"f{i}").glob("*.parquet"):
            f.rename(flat / f"frames-{i}.parquet")
    stream = sources.stream_frames(spark, str(flat), max_files_per_trigger=1)
    run_to_end(start_publish(spark, stream, str(tmp_path / "topic"), str(tmp_path / "rej"), str(tmp_path / "c1"), "t"))
    topic_schema = BatchTable(spark, str(tmp_path / "topic"), TOPIC_RECORD).full_schema
    records = sources.stream_table(spark, str(tmp_path / "topic"), topic_schema, max_files_per_trigger=1)
    run_to_end(start_ingest(spark, records, str(tmp_path / "table"), str(tmp_path / "c2"), mode="fail"))
    got = keyed(KeyedTradeTable(spark, str(tmp_path / "table")).view())
    best = bf.last_write_wins(bf.admitted_trades(base), lambda t: (t["received_at"], t["frame_id"], t["pos"]))
    assert got == bf.keyed_tuples(best)
    epochs = {r["epoch"] for r in BatchTable(spark, str(tmp_path / "topic"), TOPIC_RECORD).read().select("epoch").distinct().collect()}
    assert len(epochs) == files
