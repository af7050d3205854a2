"""Plain-Python statements of what the jobs compute, row by row, used to
check the Spark jobs on real tables.  Written independently of the package:
JSON is checked with the standard library and Avro is decoded by a small
recursive reader of its own."""

from __future__ import annotations

import datetime as dt
import json
import struct

import numpy as np
import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(base: str, table: str) -> list[dict]:
    out = pq.read_table(f"{base}/{table}.parquet").to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in out]


def f32(x: float) -> float:
    return float(np.float32(x))


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def load_json(raw: str):
    """The JSON value of ``raw`` or raise; NaN and Infinity are not JSON."""
    return json.loads(raw, parse_constant=_no_constants)


def _is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and LONG_MIN <= x <= LONG_MAX


def _c_ok(trade: dict) -> bool:
    if "c" not in trade or trade["c"] is None:
        return True
    c = trade["c"]
    return isinstance(c, list) and all(i is None or isinstance(i, str) for i in c)


def trade_issues(x) -> list[tuple[str, str]]:
    if not isinstance(x, dict):
        return [("*", "not_object")]
    out = []
    for field, ok in (("s", lambda v: isinstance(v, str)), ("p", _is_num), ("t", _is_int), ("v", _is_num)):
        if field not in x:
            out.append((field, "missing"))
        elif x[field] is None:
            out.append((field, "null"))
        elif not ok(x[field]):
            out.append((field, "wrong_type"))
    if not _c_ok(x):
        out.append(("c", "wrong_type"))
    return out


def admission(raw: str):
    """``(reason, obj)``: reason NULL when admitted."""
    try:
        o = load_json(raw)
    except ValueError:
        return "not_json", None
    if not isinstance(o, dict):
        return "not_json", None
    if "data" not in o:
        return "no_data", o
    if "type" not in o:
        return "no_type", o
    d = o["data"]
    if not isinstance(o["type"], str) or not isinstance(d, list) or any(not isinstance(x, dict) for x in d):
        return "bad_data", o
    if any(trade_issues(x) for x in d):
        return "bad_trade", o
    return None, o


def distinct_by(rs: list[dict], key) -> dict:
    out = {}
    for r in rs:
        out.setdefault(key(r), r)
    return out


def admit_frames(base: str) -> dict:
    """frame_id -> (admitted, reason, trades)."""
    out = {}
    for fid, r in distinct_by(rows(base, "feed_frames"), lambda r: r["frame_id"]).items():
        reason, o = admission(r["raw"])
        out[fid] = (reason is None, reason, len(o["data"]) if reason is None else None)
    return out


def typed_trade(x: dict) -> dict:
    c = x.get("c")
    if not (isinstance(c, list) and all(i is None or isinstance(i, str) for i in c)):
        c = None
    return {
        "c": c,
        "s": x.get("s") if isinstance(x.get("s"), str) else None,
        "p": f32(float(x["p"])) if _is_num(x.get("p")) else None,
        "t": x.get("t") if _is_int(x.get("t")) else None,
        "v": f32(float(x["v"])) if _is_num(x.get("v")) else None,
    }


def conditions(c):
    if c is None:
        return None
    return ",".join(i for i in c if i is not None)


def millis_ts(t: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)


def admitted_trades(base: str) -> list[dict]:
    """Normalised trades of admitted frames, copies once."""
    out = []
    for fid, r in distinct_by(rows(base, "feed_frames"), lambda r: r["frame_id"]).items():
        reason, o = admission(r["raw"])
        if reason is not None:
            continue
        for pos, x in enumerate(o["data"]):
            out.append(
                dict(
                    frame_id=fid, pos=pos, received_at=r["received_at"], symbol=x["s"],
                    price=f32(float(x["p"])), timestamp=millis_ts(x["t"]),
                    volume=f32(float(x["v"])), trading_condition=conditions(x.get("c")),
                )
            )
    return out


def last_write_wins(trades: list[dict], order) -> dict:
    """(symbol, timestamp) -> winning row."""
    best = {}
    for t in trades:
        k = (t["symbol"], t["timestamp"])
        if k not in best or order(t) > order(best[k]):
            best[k] = t
    return best


# ------------------------------------------------------------- Avro, read back

class _Buf:
    def __init__(self, b: bytes):
        self.b, self.i = b, 0

    def byte(self) -> int:
        if self.i >= len(self.b):
            raise ValueError("short")
        self.i += 1
        return self.b[self.i - 1]

    def long(self) -> int:
        n = shift = 0
        while True:
            b = self.byte()
            n |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return (n >> 1) ^ -(n & 1)
            if shift > 63:
                raise ValueError("long")

    def take(self, n: int) -> bytes:
        if n < 0 or self.i + n > len(self.b):
            raise ValueError("short")
        self.i += n
        return self.b[self.i - n:self.i]

    def string(self) -> str:
        return self.take(self.long()).decode("utf-8")

    def array(self, item):
        out = []
        while True:
            n = self.long()
            if n == 0:
                return out
            if n < 0:
                n = -n
                self.long()
            out.extend(item() for _ in range(n))


def avro_decode(value: bytes):
    """``{data, type}`` of a bare envelope datum, or raise ValueError."""
    b = _Buf(value)

    def item():
        u = b.long()
        if u == 0:
            return None
        if u == 1:
            return b.string()
        raise ValueError("union")

    def trade():
        u = b.long()
        if u == 0:
            c = b.array(item)
        elif u == 1:
            c = None
        else:
            raise ValueError("union")
        s = b.string()
        p = struct.unpack("<f", b.take(4))[0]
        t = b.long()
        v = struct.unpack("<f", b.take(4))[0]
        return {"c": c, "s": s, "p": p, "t": t, "v": v}

    data = b.array(trade)
    type_ = b.string()
    if b.i != len(b.b):
        raise ValueError("trailing")
    return {"data": data, "type": type_}


def envelope(value: bytes | None):
    """The envelope of a payload, or None if it is missing or damaged."""
    try:
        return None if value is None else avro_decode(value)
    except (ValueError, UnicodeDecodeError, struct.error):
        return None


def decoded_records(base: str) -> dict:
    """(topic, partition, offset) -> (record, envelope or None)."""
    out = {}
    for k, r in distinct_by(rows(base, "topic_records"), lambda r: (r["topic"], r["partition"], r["offset"])).items():
        out[k] = (r, envelope(r["value"]))
    return out


def topic_trades(base: str) -> list[dict]:
    out = []
    for (topic, part, off), (r, env) in decoded_records(base).items():
        if env is None:
            continue
        for pos, x in enumerate(env["data"]):
            out.append(
                dict(
                    topic=topic, partition=part, offset=off, pos=pos, record_ts=r["timestamp"],
                    symbol=x["s"], price=x["p"], timestamp=millis_ts(x["t"]), volume=x["v"],
                    trading_condition=conditions(x["c"]),
                )
            )
    return out


def topic_table(base: str) -> dict:
    return last_write_wins(
        topic_trades(base), lambda t: (t["record_ts"], t["partition"], t["offset"], t["pos"])
    )


def stored_keyed(base: str, max_batch=None) -> dict:
    rs = rows(base, "stored_trades")
    if max_batch is not None:
        rs = [r for r in rs if r["batch_id"] <= max_batch]
    return last_write_wins(rs, lambda t: (t["frame_id"], t["pos"]))


def validity(base: str) -> dict:
    """watchlist symbol -> True / False / None."""
    lk = rows(base, "symbol_lookups")
    out = {}
    for s in {r["symbol"] for r in rows(base, "watchlist")}:
        mine = [r for r in lk if r["query"] == s]
        if any(not r["ok"] for r in mine):
            out[s] = None
        else:
            out[s] = any(r["ok"] and r["symbol"] == s for r in mine)
    return out


TRADE_COLS = ["symbol", "price", "timestamp", "volume", "trading_condition"]


def keyed_tuples(best: dict) -> set:
    return {tuple(r[c] for c in TRADE_COLS) for r in best.values()}
