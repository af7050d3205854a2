"""Stages of the corpus pipeline on small made-up tables."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tickstream.llm.common import Scratch
from tickstream.llm.jobs import label_weight
from tickstream.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, n_chars int"


def test_boilerplate_goes_from_short_pages_but_copies_stay(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    banner = "Home | About | Contact | Terms of use | Privacy | All rights reserved"
    own = {i: prose(4) for i in range(12)}
    rows = [(i, f"{banner}\n{line}") for i, line in own.items()]
    body = "\n".join(prose(12) for _ in range(6))
    near = {100 + i: f"{body}\n{prose(2)}" for i in range(12)}
    rows += list(near.items()) + [(200 + i, body) for i in range(12)] + [(300, banner)]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], SCHEMA)
    got = {r["doc_id"]: r for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert {i: r["text"] for i, r in got.items()} == own | near | {200 + i: body for i in range(12)}
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_boilerplate_goes_without_python_workers(spark, monkeypatch):
    """Made-up pages under one banner, and near copies of a page."""
    plans, write = [], Scratch.write

    def recorded(self, df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, df, name)

    monkeypatch.setattr(Scratch, "write", recorded)
    page = " ".join(f"p{i}" for i in range(60))
    texts = [f"banner\nown {i}" for i in range(12)] + [f"{page}\nlast {i}" for i in range(12)]
    rows = [(i, text, len(text)) for i, text in enumerate(texts)]
    got = corpus_pipeline.drop_boilerplate(spark, spark.createDataFrame(rows, SCHEMA).repartition(2), "")
    plans.append(got._jdf.queryExecution().optimizedPlan().toString())
    assert {r["text"] for r in got.collect()} == {text.removeprefix("banner\n") for text in texts}
    assert len(plans) > 5 and not [plan for plan in plans if "Arrow" in plan or "Python" in plan]


def test_texts_in_several_languages_stay(spark):
    """Made-up languages without common syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["ues", "len", "dry"], "cc": ["xop", "gif", "zuh"]}
    words = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, words(lang, 40), lang) for i, lang in enumerate(list(syllables) * 60)]
    rows += [(900, f"{words('aa', 40)} {words('bb', 30)} {words('cc', 30)}", None), (901, "12 -- 7", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert got[900] == "aa" and 901 not in got and len(got) == 181


def test_texts_are_shuffled_once_for_the_mix(spark, tmp_path):
    """Made-up rows, some of them without an id or source, some repeated."""
    rows = [(i, f"{'w ' * (1 + i % 9)}{i}", "ab"[i % 2]) for i in range(300)]
    rows += [(None, "no id", "a"), (900, "no source", None), (901, None, "a")] + [(902, "twice here", "b")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    spark.createDataFrame([(i, i % 2) for i in range(0, 300, 3)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    whole = mix_sources(label_weight(spark, docs, str(tmp_path)), quality=F.col("quality_weight")).where("taken > 0")
    want = Counter()
    for r in whole.collect():
        want[r["doc_id"], r["text"], r["source"]] += r["taken"] // r["size"]
    assert Counter(map(tuple, mixed.collect())) == want and None in {i for i, _, _ in want}
    # Of the plan's lines above the scan of the texts, one is a join.
    plan = mixed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    at = next(k for k, line in enumerate(plan) if "Relation" in line and "text#" in line)
    above = [line for k, line in enumerate(plan[:at]) if depth[k] < min(depth[k + 1 : at + 1])]
    assert sum("Join" in line for line in above) == 1
