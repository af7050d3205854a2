"""Feed-frame jobs against the brute-force statement on real tables."""

import pytest

from tests import brute_force as bf
from tickstream.plans import feed


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def test_admit_frames(spark, base):
    got = {r["frame_id"]: (r["admitted"], r["reason"], r["trades"]) for r in feed.admit_frames(spark, base).collect()}
    want = bf.admit_frames(base)
    assert got == want


def test_parse_frames(spark, base):
    got = {r["frame_id"]: r.asDict(recursive=True) for r in feed.parse_frames(spark, base).collect()}
    frames = bf.distinct_by(bf.rows(base, "feed_frames"), lambda r: r["frame_id"])
    assert set(got) == set(frames)
    for fid, r in frames.items():
        try:
            o = bf.load_json(r["raw"])
        except ValueError:
            o = None
        g = got[fid]
        assert g["parsed"] == isinstance(o, dict), fid
        if not isinstance(o, dict):
            assert g["data"] is None and g["type"] is None
            continue
        assert g["type"] == (o.get("type") if isinstance(o.get("type"), str) else None)
        d = o.get("data")
        if not isinstance(d, list) or any(not isinstance(x, dict) for x in d):
            assert g["data"] is None, fid
        else:
            assert g["data"] == [bf.typed_trade(x) for x in d], fid


def test_conform_frames(spark, base):
    got = {(r["frame_id"], r["pos"], r["field"], r["issue"]) for r in feed.conform_frames(spark, base).collect()}
    want = set()
    for fid, r in bf.distinct_by(bf.rows(base, "feed_frames"), lambda r: r["frame_id"]).items():
        try:
            o = bf.load_json(r["raw"])
        except ValueError:
            continue
        if not isinstance(o, dict) or not isinstance(o.get("data"), list):
            continue
        for pos, x in enumerate(o["data"]):
            want |= {(fid, pos, f, i) for f, i in bf.trade_issues(x)}
    assert got == want
    assert want, "the tables hold non-conformant trades"


def test_quarantine_and_summary(spark, base):
    adm = bf.admit_frames(base)
    frames = bf.distinct_by(bf.rows(base, "feed_frames"), lambda r: r["frame_id"])
    got = {r["frame_id"]: (r["reason"], r["raw"], r["conn_id"]) for r in feed.frame_quarantine(spark, base).collect()}
    want = {f: (a[1], frames[f]["raw"], frames[f]["conn_id"]) for f, a in adm.items() if not a[0]}
    assert got == want
    summary = {(r["hour"], r["reason"]): r["frames"] for r in feed.rejection_summary(spark, base).collect()}
    expect = {}
    for f, a in adm.items():
        if not a[0]:
            h = frames[f]["received_at"].replace(minute=0, second=0, microsecond=0)
            expect[(h, a[1])] = expect.get((h, a[1]), 0) + 1
    assert summary == expect


def test_frame_progress(spark, base):
    got = {r["frame_id"]: (r["trades"], r["lead_symbol"]) for r in feed.frame_progress(spark, base).collect()}
    want = {}
    for fid, r in bf.distinct_by(bf.rows(base, "feed_frames"), lambda r: r["frame_id"]).items():
        reason, o = bf.admission(r["raw"])
        if reason is None and o["data"]:
            want[fid] = (len(o["data"]), o["data"][0]["s"])
    assert got == want


def test_repeated_frames(spark, base):
    got = {r["raw"]: (r["copies"], r["first_frame_id"], r["last_received_at"]) for r in feed.repeated_frames(spark, base).collect()}
    groups = {}
    for fid, r in bf.distinct_by(bf.rows(base, "feed_frames"), lambda r: r["frame_id"]).items():
        reason, o = bf.admission(r["raw"])
        if reason is None and o["data"]:
            groups.setdefault(r["raw"], []).append(r)
    want = {}
    for raw, rs in groups.items():
        if len(rs) >= 2:
            first = min(rs, key=lambda r: (r["received_at"], r["frame_id"]))
            want[raw] = (len(rs), first["frame_id"], max(r["received_at"] for r in rs))
    assert got == want


def test_feed_to_table_batch(spark, base):
    got = {tuple(r) for r in feed.feed_to_table_batch(spark, base).collect()}
    best = bf.last_write_wins(bf.admitted_trades(base), lambda t: (t["received_at"], t["frame_id"], t["pos"]))
    assert got == bf.keyed_tuples(best)


def test_encode_envelopes_decode_back(spark, base):
    got = {r["frame_id"]: bytes(r["value"]) for r in feed.encode_envelopes(spark, base).collect()}
    frames = bf.distinct_by(bf.rows(base, "feed_frames"), lambda r: r["frame_id"])
    want_ids = set()
    for fid, r in frames.items():
        reason, o = bf.admission(r["raw"])
        if reason is not None:
            continue
        want_ids.add(fid)
        env = bf.avro_decode(got[fid])
        assert env["type"] == o["type"]
        assert env["data"] == [bf.typed_trade(x) for x in o["data"]]
    assert set(got) == want_ids
    assert feed.avro_round_trip(spark, base).count() == 0


def test_unsubscribed_trade_symbols(spark, base):
    valid = {s for s, v in bf.validity(base).items() if v}
    got = {r["symbol"]: (r["trades"], r["first_received"]) for r in feed.unsubscribed_trade_symbols(spark, base).collect()}
    want = {}
    for t in bf.admitted_trades(base):
        if t["symbol"] in valid:
            continue
        n, first = want.get(t["symbol"], (0, t["received_at"]))
        want[t["symbol"]] = (n + 1, min(first, t["received_at"]))
    assert got == want
