"""One key, or one group of copies, holding a third of all rows."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tickstream import sources
from tickstream.operators import frames as fr
from tickstream.operators import keyed, wire


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.01")


def with_copies(df, row_filter, share=0.5):
    """``df`` plus copies of one chosen row: half as many again, so the copies
    make up a third of the result."""
    n = int(df.count() * share)
    one = df.where(row_filter).limit(1)
    copies = one.withColumn("_k", F.explode(F.array_repeat(F.lit(1), n))).drop("_k")
    return df.unionByName(copies)


def test_hot_key_in_stored_trades(spark, base):
    stored = sources.read_stored_trades(spark, sources.table_path(base, "stored_trades"))
    hot = with_copies(stored, F.col("symbol") == "NOVX:ZETUSDT")
    got = {tuple(r) for r in keyed.keyed_view(hot).collect()}
    assert got == bf.keyed_tuples(bf.stored_keyed(base))
    loss = {r["symbol"]: r for r in keyed.collapse_loss(hot).collect()}
    plain = {r["symbol"]: r for r in keyed.collapse_loss(stored).collect()}
    assert loss == plain
    plan = keyed.keyed_view(hot)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_hot_frame_copies(spark, base):
    frames = sources.read_frames(spark, sources.table_path(base, "feed_frames"))
    hot = with_copies(frames, F.col("raw").startswith('{"data":['))
    got = {r["frame_id"]: (r["admitted"], r["reason"], r["trades"]) for r in fr.admit_frames(hot).collect()}
    assert got == bf.admit_frames(base)
    repeated = {r["raw"]: r["copies"] for r in fr.repeated_frames(hot).collect()}
    assert repeated == {r["raw"]: r["copies"] for r in fr.repeated_frames(frames).collect()}


def test_hot_record_copies(spark, base):
    records = sources.read_topic_records(spark, sources.table_path(base, "topic_records"))
    hot = with_copies(records, F.col("value").isNotNull())
    assert wire.decode_envelopes(hot).count() == len(bf.decoded_records(base))
    got = {tuple(r) for r in wire.topic_to_table(hot).collect()}
    assert got == bf.keyed_tuples(bf.topic_table(base))
