"""Unit checks on small rows built here, including odd ones."""

import datetime as dt
import json

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tickstream.operators import frames as fr
from tickstream.operators import keyed
from tickstream.operators import wire
from tickstream.schemas import TOPIC_RECORD
from tickstream.streaming.retry import with_retries

T = '"s":"AAPL","p":189.5,"t":1704067200123,"v":100'


def frames_df(spark, texts):
    rows = [(i, 0, dt.datetime(2026, 3, 2, 0, 0, i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "frame_id bigint, conn_id bigint, received_at timestamp, raw string")


EDGE = [
    ('{"type":"trade","data":[{' + T + ',"c":["1","12"]}]}', None, "1,12"),
    ('{"type":"trade","data":[{' + T + ',"c":null}]}', None, None),
    ('{"type":"trade","data":[{' + T + "}]}", None, None),
    ('{"type":"trade","data":[{' + T + ',"c":[]}]}', None, ""),
    ('{"type":"trade","data":[{' + T + ',"c":[null]}]}', None, ""),
    ('{"type":"trade","data":[{' + T + ',"c":["1",null,"12"]}]}', None, "1,12"),
    ('{"type":"other","data":[{' + T + '}],"x":1}', None, None),
    ('  {"type":"trade","data":[]}\n', None, "-"),
    ('{"type":"ping"}', "no_data", "-"),
    ('{"data":[{' + T + "}]}", "no_type", "-"),
    ("{oops", "not_json", "-"),
    ('{"type":"trade","data":null}', "bad_data", "-"),
    ('{"type":"trade","data":[null]}', "bad_data", "-"),
    ('{"type":"trade","data":[7]}', "bad_data", "-"),
    ('{"type":5,"data":[]}', "bad_data", "-"),
    ('{"type":"trade","data":[{' + T + '},{"s":"X","t":1,"v":1}]}', "bad_trade", "-"),
    ('{"type":"trade","data":[{"s":7,"p":1,"t":1,"v":1}]}', "bad_trade", "-"),
    ('{"type":"trade","data":[{"s":"X","p":"1.5","t":1,"v":1}]}', "bad_trade", "-"),
    ('{"type":"trade","data":[{"s":"X","p":1,"t":5.5,"v":1}]}', "bad_trade", "-"),
    ('{"type":"trade","data":[{"s":"X","p":1,"t":5.0,"v":1}]}', "bad_trade", "-"),
    ('{"type":"trade","data":[{"s":"X","p":1,"t":1e3,"v":1}]}', "bad_trade", "-"),
    ('{"type":"trade","data":[{"s":"X","p":1,"t":1,"v":1,"c":[1]}]}', "bad_trade", "-"),
    ('{"type":"trade","data":[{"s":"X","p":true,"t":1,"v":1}]}', "bad_trade", "-"),
    # Trailing text after the object is not one JSON object.
    ('{"type":"trade","data":[]}{"a":1}', "not_json", "-"),
    ('{"type":"trade","data":[]}]', "not_json", "-"),
    ('{"type":"trade","data":[]} }', "not_json", "-"),
    ('{"type":"trade","data":[]},{}', "not_json", "-"),
    ('[{"type":"trade","data":[]}]', "not_json", "-"),
    ("null", "not_json", "-"),
    ("", "not_json", "-"),
    ('{"type":"trade","data":[{"s":"\\u0041B","p":1.5e1,"t":-1,"v":0}]}', None, None),
]


def test_edge_frames(spark):
    df = frames_df(spark, [e[0] for e in EDGE])
    got = {r["frame_id"]: r for r in fr.inspect_frames(df).collect()}
    for i, (raw, reason, cond) in enumerate(EDGE):
        assert got[i]["reason"] == reason, raw
        assert got[i]["admitted"] == (reason is None), raw
    trades = {r["frame_id"]: r for r in fr.frame_trades(df).collect()}
    for i, (raw, reason, cond) in enumerate(EDGE):
        if reason is None and cond != "-":
            assert trades[i]["trading_condition"] == cond, raw
    assert trades[30]["symbol"] == "AB" and trades[30]["price"] == 15.0
    assert trades[0]["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert 7 not in trades and 8 not in trades


def test_float_narrowing(spark):
    df = frames_df(spark, ['{"type":"t","data":[{"s":"X","p":189.37,"t":1090000000001,"v":16777217}]}'])
    r = fr.frame_trades(df).first()
    assert r["price"] == 189.3699951171875
    assert r["volume"] == 16777216.0
    assert r["timestamp"] == dt.datetime(2004, 7, 16, 17, 46, 40, 1000)


GOLDEN = {
    "empty": "000a7472616465",
    "c_null": "0202084141504c00803d43f6d18fa598630000c842000a7472616465",
    "c_empty": "020000084141504c00803d43f6d18fa598630000c842000a7472616465",
    "c_items": "020006020231000204313200084141504c00803d43f6d18fa598630000c842000a7472616465",
}
TRADE = {"s": "AAPL", "p": 189.5, "t": 1704067200123, "v": 100.0}
ENVS = {
    "empty": {"data": [], "type": "trade"},
    "c_null": {"data": [dict(TRADE, c=None)], "type": "trade"},
    "c_empty": {"data": [dict(TRADE, c=[])], "type": "trade"},
    "c_items": {"data": [dict(TRADE, c=["1", None, "12"])], "type": "trade"},
}


def test_golden_bytes_spark(spark):
    rows = [(None, bytes.fromhex(h), "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, h in enumerate(GOLDEN.values())]
    rows.append((None, None, "t", 0, 10, dt.datetime(2026, 3, 2), 0))
    rows.append((None, bytes.fromhex("0202084141"), "t", 0, 11, dt.datetime(2026, 3, 2), 0))
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    got = {r["offset"]: r for r in wire.decode_envelopes(df).collect()}
    assert [got[i]["decodable"] for i in range(4)] == [True] * 4
    assert got[10]["decodable"] is False and got[11]["decodable"] is False
    assert got[3]["data"][0]["c"] == ["1", None, "12"]
    bad = {r["offset"]: r["reason"] for r in wire.undecodable(df).collect()}
    assert bad == {10: "null_value", 11: "malformed"}
    with pytest.raises(Exception):
        wire.decode_records(df, wire.FAIL).collect()


floats32 = st.floats(width=32, allow_nan=False)
trades = st.fixed_dictionaries(
    {
        "c": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=5)), max_size=4)),
        "s": st.text(max_size=12),
        "p": floats32,
        "t": st.integers(-(2**63), 2**63 - 1),
        "v": floats32,
    }
)
envelopes = st.fixed_dictionaries({"data": st.lists(trades, max_size=5), "type": st.text(max_size=8)})


def test_upserts_across_batches(spark):
    # Batches of the upsert example: a later write replaces an earlier one,
    # NULL condition included; a late row is kept.
    rows = [
        ("AAPL", 10.0, 2000, "1", 0, 0, 0),
        ("AAPL", 11.0, 2000, "12", 0, 0, 1),
        ("MSFT", 20.0, 2000, None, 0, 0, 2),
        ("AAPL", 9.0, 2000, None, 1, 1, 0),
        ("AAPL", 12.0, 2001, "", 1, 1, 1),
        ("AAPL", 8.0, 1000, "1", 2, 2, 0),
    ]
    df = spark.createDataFrame(
        [(s, p, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t), 1.0, c, b, f, pos) for s, p, t, c, b, f, pos in rows],
        "symbol string, price float, timestamp timestamp, volume float, trading_condition string, batch_id bigint, frame_id bigint, pos int",
    )
    want = {("MSFT", 20.0, None), ("AAPL", 9.0, None), ("AAPL", 12.0, ""), ("AAPL", 8.0, "1")}
    got = {(r["symbol"], r["price"], r["trading_condition"]) for r in keyed.keyed_view(df).collect()}
    assert got == want
    again = df.unionByName(df.where("batch_id = 1"))
    assert {(r["symbol"], r["price"], r["trading_condition"]) for r in keyed.keyed_view(again).collect()} == want
    # Compacting the compacted rows gives the same rows.
    assert set(keyed.compact(keyed.compact(df)).collect()) == set(keyed.compact(df).collect())


def test_retry_bounds():
    calls, naps = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    assert with_retries(flaky, 3, 5.0, sleep=naps.append) == "done"
    assert naps == [5.0, 5.0]
    calls.clear()
    naps.clear()

    def broken():
        calls.append(1)
        raise RuntimeError("down")

    with pytest.raises(RuntimeError):
        with_retries(broken, 3, 5.0, sleep=naps.append)
    assert len(calls) == 3 and naps == [5.0, 5.0]


def test_batch_write_is_idempotent(spark, tmp_path):
    from tickstream.streaming.keyed_table import KeyedTradeTable

    t = KeyedTradeTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame(
        [("X", 1.0, dt.datetime(2026, 3, 2), 1.0, None, dt.datetime(2026, 3, 2), 0, 5, 0)], t.schema
    )
    t.ensure("trading", "trades_idem")
    t.write_batch(rows, "w", 0)
    t.write_batch(rows, "w", 0)
    assert t.read().count() == 1
    assert t.view().count() == 1
    t.ensure("trading", "trades_idem")
    assert spark.catalog.tableExists("trading.trades_idem")


def test_kafka_options():
    from tickstream.sources import kafka_source_options
    from tickstream.streaming.publish import kafka_sink_options

    src = kafka_source_options("broker:29092", "trades", {0: 5, 3: 0})
    assert src["subscribe"] == "trades" and src["failOnDataLoss"] == "false"
    assert json.loads(src["startingOffsets"]) == {"trades": {"0": 5, "3": 0}}
    assert kafka_source_options("b", "t")["startingOffsets"] == "earliest"
    sink = kafka_sink_options("broker:29092", "trades")
    assert sink["kafka.retries"] == "3" and sink["kafka.linger.ms"] == "50" and sink["kafka.batch.size"] == "16384"


def test_utc_fields_ignore_session_time_zone(spark):
    from pyspark.sql import functions as F

    from tickstream.functions.trade_fields import utc_date, utc_hour, utc_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1772409886130,)], "ms long").select(F.timestamp_millis("ms").alias("ts"))
        r = df.select(
            F.unix_seconds(utc_hour(F.col("ts"))).alias("h"),
            F.unix_date(utc_date(F.col("ts"))).alias("d"),
            F.unix_micros(utc_instant(dt.datetime(2026, 3, 3))).alias("lo"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r["h"] == 1772409600  # 2026-03-02 00:00 UTC
    assert r["d"] == 20514  # 2026-03-02
    assert r["lo"] == 1772496000 * 10**6


def test_inspection_preview(spark):
    rows = [(b"\x01\x02", bytes.fromhex(GOLDEN["c_items"]), "t", 0, 1, dt.datetime(2026, 3, 2), 0),
            (None, bytes.fromhex("0202"), "t", 0, 2, dt.datetime(2026, 3, 2), 0)]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    got = {r["offset"]: r for r in wire.inspect_records(df).collect()}
    preview = json.loads(got[1]["preview"])
    assert preview["key"] == "0102"
    assert preview["envelope"]["type"] == "trade"
    assert preview["envelope"]["data"][0]["c"] == ["1", None, "12"]
    assert got[2]["preview"] is None and got[2]["decodable"] is False
