"""Frame admission on thousands of generated frames, against the rules stated
in plain Python.  The frames are made up for the test: random values of every
JSON type in every field, escapes, exponents, truncated and padded texts."""

import datetime as dt
import json
import random

from tests import brute_force as bf
from tickstream.operators import frames as fr

SCALARS = [
    lambda r: r.randint(-10**6, 10**6),
    lambda r: r.randint(-(2**63), 2**63 - 1),
    lambda r: 2**64 + r.randint(0, 9),
    lambda r: r.uniform(-1e6, 1e6),
    lambda r: r.choice([0.0, -0.0, 5.0, 1e3, 1.5e-7, 3.4e38, 1e39]),
    lambda r: r.choice(["AAPL", "IC MARKETS:1", "x.y-z", "é", "ÉA", "", "1.5", "7"]),
    lambda r: r.choice([True, False]),
    lambda r: None,
]


def value(r, depth=0):
    k = r.random()
    if depth < 2 and k < 0.1:
        return [value(r, depth + 1) for _ in range(r.randint(0, 3))]
    if depth < 2 and k < 0.15:
        return {"a": value(r, depth + 1)}
    return r.choice(SCALARS)(r)


def trade(r):
    t = {}
    good = {
        "s": lambda: r.choice(["AAPL", "NOVX:ZETUSDT", "a b", "é"]),
        "p": lambda: r.choice([r.uniform(0, 1e4), r.randint(0, 100), 1e3]),
        "t": lambda: r.randint(1_700_000_000_000, 1_800_000_000_000),
        "v": lambda: r.choice([r.uniform(0, 100), 0, 12]),
        "c": lambda: r.choice([None, [], ["1"], ["1", None, "12"], [None]]),
    }
    for f, make in good.items():
        u = r.random()
        if u < 0.85:
            t[f] = make()
        elif u < 0.93:
            t[f] = value(r)
        # else: absent
    if r.random() < 0.1:
        t["q"] = 1
    return t


def frame(r):
    u = r.random()
    if u < 0.05:
        return json.dumps(value(r))
    obj = {}
    if r.random() < 0.95:
        d = r.random()
        if d < 0.85:
            obj["data"] = [trade(r) if r.random() < 0.97 else value(r) for _ in range(r.randint(0, 6))]
        else:
            obj["data"] = value(r)
    if r.random() < 0.95:
        obj["type"] = "trade" if r.random() < 0.9 else value(r)
    if r.random() < 0.1:
        obj["seq"] = value(r)
    items = list(obj.items())
    r.shuffle(items)
    text = json.dumps(dict(items), ensure_ascii=r.random() < 0.5, indent=r.choice([None, None, 1]))
    v = r.random()
    if v < 0.06:
        text = text[: r.randint(0, max(0, len(text) - 1))]
    elif v < 0.09:
        text = text + r.choice(["}", "]", ",{}", " x", "{}", "\n", "  ", ',"a":1}'])
    elif v < 0.11:
        text = "  \n" + text + " \t"
    elif v < 0.13:
        text = text.replace('"s"', '"\\u0073"', 1)
    return text


def test_generated_frames(spark):
    r = random.Random(20260302)
    texts = [frame(r) for _ in range(4000)]
    rows = [(i, 0, dt.datetime(2026, 3, 2), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "frame_id bigint, conn_id bigint, received_at timestamp, raw string")
    got = {r["frame_id"]: (r["admitted"], r["reason"], r["trades"]) for r in fr.admit_frames(df).collect()}
    mismatches = []
    reasons = set()
    for i, t in enumerate(texts):
        reason, o = bf.admission(t)
        reasons.add(reason)
        want = (reason is None, reason, len(o["data"]) if reason is None else None)
        if got[i] != want:
            mismatches.append((t, got[i], want))
    assert not mismatches, mismatches[:5]
    assert reasons == {None, "not_json", "no_data", "no_type", "bad_data", "bad_trade"}
    trades = {(r["frame_id"], r["pos"]): r for r in fr.frame_trades(df).collect()}
    for i, t in enumerate(texts):
        reason, o = bf.admission(t)
        if reason is None:
            for pos, x in enumerate(o["data"]):
                g = trades[(i, pos)]
                assert g["symbol"] == x["s"]
                assert g["price"] == bf.f32(float(x["p"])) or (x["p"] != x["p"])
                try:
                    want_ts = bf.millis_ts(x["t"])
                except OverflowError:
                    want_ts = None
                if abs(x["t"]) > (2**63 - 1) // 1000:
                    want_ts = None
                assert g["timestamp"] == want_ts
                assert g["trading_condition"] == bf.conditions(x.get("c"))
