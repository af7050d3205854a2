"""Each job that has a SQL statement of its result equals that statement run
by DuckDB over the same tables."""

import math

import duckdb
import pytest

from tickstream.plans import feed, oracle, streams, table, topic, watchlist

MODULES = [feed, topic, table, watchlist, streams]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("name", sorted(oracle.oracle_queries()))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, sf):
    base = data_dir / sf
    if not base.exists():
        pytest.skip(f"no {sf} tables")
    sql = oracle.oracle_queries()[name]
    con = duckdb.connect()
    for t in ["stored_trades", "watchlist", "symbol_lookups", "topic_records", "feed_frames", "landed_records"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    df = job(name)(spark, str(base))
    got = df.collect()
    assert [d[0].lower() for d in con.description] == [c.lower() for c in df.columns]
    rows = lambda rs: [tuple(_norm(v) for v in r) for r in rs]
    last_line = [ln for ln in sql.strip().splitlines() if ln.strip()][-1]
    if last_line.strip().upper().startswith("ORDER BY"):
        assert rows(got) == rows(want)
    else:
        assert sorted(rows(got), key=repr) == sorted(rows(want), key=repr)
