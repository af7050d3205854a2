"""Price outliers against a plain-Python version, with busy and nearly empty hours."""

import datetime as dt
import random
from statistics import median

import pytest

from tickstream.operators import outliers
from tickstream.operators.outliers import price_outliers


def test_quiet_hours_share_a_block(spark, monkeypatch):
    monkeypatch.setattr(outliers, "BLOCK_TRADES", 50)
    rows = [("QUIET", h, h, 1.0) for h in range(40)] + [("BUSY", h, 100 * h + i, 1.0) for h in range(4) for i in range(60)]
    trades = spark.createDataFrame(rows + [(None, None, None, 1.0)], "symbol string, hour long, timestamp long, price double")
    got = outliers.in_blocks(trades).groupBy("symbol", "block").count().collect()
    assert sorted(r["count"] for r in got if r["symbol"] == "BUSY") == [60] * 4
    assert [r["count"] for r in got if r["symbol"] == "QUIET"] == [40] and sum(r["count"] for r in got) == len(rows) + 1


@pytest.mark.parametrize("block", [1, 25, 20_000])
def test_windows_cross_hours(spark, monkeypatch, block):
    monkeypatch.setattr(outliers, "BLOCK_TRADES", block)
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 2, 9, 0)
    rows = []
    for symbol, gaps in {"BUSY": (1, 90), "RARE": (1000, 9000), "ONE": (1, 2)}.items():
        at = start
        for _ in range(1 if symbol == "ONE" else 300):
            at += dt.timedelta(seconds=rng.randint(*gaps))
            price = 100 + rng.randint(-8, 8) / 8
            rows.append((symbol, at, rng.choice([price] * 12 + [price * 2, 0.0, -5.0, float("nan"), float("inf"), None])))
    want = set()
    for symbol in ("BUSY", "RARE", "ONE"):
        own = [(at, p) for s, at, p in rows if s == symbol and p is not None and abs(p) < float("inf")]
        for i, (at, price) in enumerate(own):
            near = [p for _, p in own[max(i - 10, 0) : i + 11]]
            middle = median(near)
            spread = median(abs(p - middle) for p in near)
            if abs(price - middle) > 5 * spread and 100 * abs(price - middle) > abs(middle):
                want.add((symbol, at, price, middle, spread))
    docs = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price float")
    got = [tuple(r) for r in price_outliers(docs).collect()]
    assert set(got) == want and len(got) == len(want) > 50
    assert price_outliers(docs.limit(0)).count() == 0
