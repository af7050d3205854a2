"""Topic, stored-table and watchlist jobs against the brute-force statement."""

import datetime as dt

import pytest

from tests import brute_force as bf
from tickstream.plans import table, topic, watchlist


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def test_decode_envelopes(spark, base):
    got = {(r["topic"], r["partition"], r["offset"]): r.asDict(recursive=True) for r in topic.decode_envelopes(spark, base).collect()}
    want = bf.decoded_records(base)
    assert set(got) == set(want)
    for k, (_, env) in want.items():
        g = got[k]
        assert g["decodable"] == (env is not None), k
        if env is None:
            assert g["data"] is None and g["type"] is None
        else:
            assert g["data"] == env["data"] and g["type"] == env["type"], k


def test_undecodable_records(spark, base):
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in topic.undecodable_records(spark, base).collect()}
    want = {
        k: ("null_value" if r["value"] is None else "malformed")
        for k, (r, env) in bf.decoded_records(base).items()
        if env is None
    }
    assert got == want


def test_normalize_and_unnest(spark, base):
    got = {tuple(r) for r in topic.normalize_trades(spark, base).collect()}
    cols = ["topic", "partition", "offset", "pos", "record_ts", "symbol", "price", "timestamp", "volume", "trading_condition"]
    want = {tuple(t[c] for c in cols) for t in bf.topic_trades(base)}
    assert got == want
    assert topic.unnest_trades(spark, base).count() == len(want)


def test_batch_ingest_topic_archive(spark, base):
    got = {tuple(r) for r in topic.batch_ingest_topic_archive(spark, base).collect()}
    assert got == bf.keyed_tuples(bf.topic_table(base))


def test_duplicate_payloads_and_gaps(spark, base):
    recs = bf.decoded_records(base)
    groups = {}
    for (tp, p, o), (r, env) in recs.items():
        if env is not None and env["data"]:
            groups.setdefault(r["value"], []).append(r)
    want = {}
    for v, rs in groups.items():
        if len(rs) >= 2:
            first = min(rs, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
            want[v] = (len(rs), first["partition"], first["offset"])
    got = {bytes(r["value"]): (r["copies"], r["first_partition"], r["first_offset"]) for r in topic.duplicate_payloads(spark, base).collect()}
    assert got == want
    gaps = {(r["topic"], r["partition"]): (r["first_offset"], r["last_offset"], r["records"], r["missing"]) for r in topic.offset_gaps(spark, base).collect()}
    by_part = {}
    for (tp, p, o) in recs:
        by_part.setdefault((tp, p), set()).add(o)
    assert gaps == {k: (min(v), max(v), len(v), max(v) - min(v) + 1 - len(v)) for k, v in by_part.items()}


def test_last_write_wins_and_as_of(spark, base):
    assert {tuple(r) for r in table.last_write_wins(spark, base).collect()} == bf.keyed_tuples(bf.stored_keyed(base))
    ids = [r["batch_id"] for r in bf.rows(base, "stored_trades")]
    for n in (min(ids) - 1, min(ids), (min(ids) + max(ids)) // 2, max(ids) + 5):
        got = {tuple(r) for r in table.table_as_of_batch(spark, base, n).collect()}
        assert got == bf.keyed_tuples(bf.stored_keyed(base, n)), n
    n = (min(ids) + max(ids)) // 2
    merged = {tuple(r) for r in table.merge_batch_into_table(spark, base, n).collect()}
    assert merged == bf.keyed_tuples(bf.stored_keyed(base, n))


def test_compact_trade_table(spark, base):
    got = {tuple(r[c] for c in bf.TRADE_COLS + ["batch_id", "frame_id", "pos"]) for r in table.compact_trade_table(spark, base).collect()}
    want = {tuple(r[c] for c in bf.TRADE_COLS + ["batch_id", "frame_id", "pos"]) for r in bf.stored_keyed(base).values()}
    assert got == want


def test_latest_and_series(spark, base):
    best = bf.stored_keyed(base)
    latest = {}
    for r in best.values():
        if r["symbol"] not in latest or r["timestamp"] > latest[r["symbol"]]["timestamp"]:
            latest[r["symbol"]] = r
    got = {tuple(r) for r in table.latest_trade_per_symbol(spark, base).collect()}
    assert got == bf.keyed_tuples(latest)
    valid = sorted(s for s, v in bf.validity(base).items() if v)
    lo, hi = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 5)
    got_rows = [tuple(r) for r in table.series_range(spark, base).collect()]
    want_rows = sorted(
        (tuple(r[c] for c in bf.TRADE_COLS) for r in best.values() if r["symbol"] in valid and lo <= r["timestamp"] < hi),
        key=lambda t: (t[0], t[2]),
    )
    assert got_rows == want_rows


def test_collapse_loss_report(spark, base):
    trades = bf.distinct_by(bf.rows(base, "stored_trades"), lambda r: (r["frame_id"], r["pos"])).values()
    best = bf.stored_keyed(base)
    want = {}
    for t in trades:
        w = want.setdefault(t["symbol"], [0, 0, 0.0, 0.0])
        w[0] += 1
        w[2] += t["volume"]
    for r in best.values():
        want[r["symbol"]][1] += 1
        want[r["symbol"]][3] += r["volume"]
    got = {r["symbol"]: r for r in table.collapse_loss_report(spark, base).collect()}
    assert set(got) == set(want)
    for s, (n, k, vin, vk) in want.items():
        g = got[s]
        assert (g["trades"], g["kept"], g["overwritten"]) == (n, k, n - k)
        assert g["volume_in"] == pytest.approx(vin, rel=1e-12)
        assert g["volume_kept"] == pytest.approx(vk, rel=1e-12)


def test_reconciliation(spark, base):
    exp = bf.topic_table(base)
    have = bf.stored_keyed(base)
    want = {}
    for k in set(exp) | set(have):
        e, s = exp.get(k), have.get(k)
        if s is None:
            want[k] = ("only_topic", e["price"], None)
        elif e is None:
            want[k] = ("only_table", None, s["price"])
        elif (e["price"], e["volume"], e["trading_condition"]) != (s["price"], s["volume"], s["trading_condition"]):
            want[k] = ("differs", e["price"], s["price"])
    got = {(r["symbol"], r["timestamp"]): (r["status"], r["topic_price"], r["table_price"]) for r in topic.topic_table_reconciliation(spark, base).collect()}
    assert got == want


def test_watchlist_jobs(spark, base):
    v = bf.validity(base)
    got = {r["symbol"]: r["valid"] for r in watchlist.validate_watchlist(spark, base).collect()}
    assert got == v
    rej = {r["symbol"]: r["reason"] for r in watchlist.rejected_symbols(spark, base).collect()}
    assert rej == {s: ("lookup_failed" if x is None else "no_exact_match") for s, x in v.items() if not x}
    import json

    msgs = {r["symbol"]: r["message"] for r in watchlist.subscription_messages(spark, base).collect()}
    assert msgs == {s: json.dumps({"type": "subscribe", "symbol": s}) for s, x in v.items() if x}
    subs = {(r["frame_id"], r["pos"]) for r in table.subscribed_trades(spark, base).collect()}
    valid = {s for s, x in v.items() if x}
    assert subs == {(r["frame_id"], r["pos"]) for r in bf.rows(base, "stored_trades") if r["symbol"] in valid}


def test_trade_lateness(spark, base):
    got = {(r["symbol"], r["trade_date"]): tuple(r)[2:] for r in topic.trade_lateness(spark, base).collect()}
    want = {}
    for t in bf.topic_trades(base):
        d = (t["record_ts"] - t["timestamp"]).total_seconds()
        k = (t["symbol"], t["timestamp"].date())
        w = want.setdefault(k, [0, 0, 0, 0, None])
        w[0] += 1
        w[1] += d > 60
        w[2] += d > 3600
        w[3] += d > 86400
        w[4] = d if w[4] is None else max(w[4], d)
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][:4] == tuple(w[:4]), k
        assert got[k][4] == pytest.approx(w[4], abs=1e-6)
    assert any(w[3] for w in want.values()), "some trades arrive days late"


def test_repaired_records_join_the_table_and_leave_the_quarantine(spark, base, tmp_path, monkeypatch):
    from tickstream import sources

    repaired = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in bf.rows(base, "repaired_records")}
    clean = dict(bf.decoded_records(base))
    broken = {k for k, (_, env) in clean.items() if env is None}
    for k in broken & set(repaired):
        clean[k] = (clean[k][0], bf.envelope(repaired[k]))
    monkeypatch.setattr(bf, "decoded_records", lambda base: clean)
    want = bf.keyed_tuples(bf.topic_table(base))
    assert {tuple(r) for r in topic.quarantine_reingest(spark, base).collect()} == want

    read = lambda name, reader: reader(spark, sources.table_path(base, name))
    t = topic.backfill(read("topic_records", sources.read_topic_records), f"{tmp_path}/d", f"{tmp_path}/q", f"{tmp_path}/t")
    for turn in ("1", "2"):  # the second time changes nothing
        aside = spark.read.parquet(f"{tmp_path}/q")
        topic.readmit(t, aside, read("repaired_records", sources.read_repaired_records), f"{tmp_path}/s{turn}", f"{tmp_path}/r{turn}")
        assert {tuple(r) for r in t.view().collect()} == want
        left = spark.read.parquet(f"{tmp_path}/r{turn}").where("reason <> 'time_out_of_range'")
        assert {(r["topic"], r["partition"], r["offset"]) for r in left.collect()} == {k for k in broken if clean[k][1] is None}


def test_lag_report_has_more_tasks_for_more_records(spark, sf001, monkeypatch):
    from tickstream.operators import wire

    monkeypatch.setattr(wire, "POSITIONS_PER_TASK", 100)
    rows = sum(spark.read.parquet(f"{sf001}/{name}.parquet").count() for name in ("topic_records", "landed_records"))
    report = topic.ingest_lag_report(spark, sf001)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {-(-rows // 100)}), REPARTITION_BY_NUM") == 2 and "Broadcast" not in plan
    assert report.count() > 0
