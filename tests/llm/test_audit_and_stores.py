"""Token files, source divergence and conversation prefixes against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tickstream.llm import prefix_trie as trie_module
from tickstream.llm.prefix_trie import id_list_digests, prefix_trie
from tickstream.llm.source_audit import compare_sources
from tickstream.llm.token_files import read_span, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = ["north", "South", "éclair", "über-Berg", "rain", "tide", "a1b", "<|endoftext|>", "stone.", "中文", "x_y"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with null, empty, repeated and very long ones."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    rows = [(i, prose(rng.randint(0, 60))) for i in range(-5, 120)]
    rows += [(130, None), (131, ""), (132, " \n\t"), (133, prose(60_000)), (None, "no id"), (134, rows[9][1])]
    rng.shuffle(rows)
    return rows


def test_token_files_hold_every_id_in_document_order(spark, texts, tmp_path):
    docs = spark.createDataFrame([(*r, "other", 7) for r in texts], "doc_id long, text string, tokens string, place int")
    write_token_files(docs.repartition(5), str(tmp_path), TOKENIZER, end_id=2)
    got = [tuple(r) for r in read_token_files(spark, str(tmp_path)).orderBy("start").collect()]
    tokenizer, want, at = Tokenizer.from_file(TOKENIZER), [], 0
    for doc, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc, at, len(ids), ids))
        at += len(ids)
    assert got == want
    everything = [i for row in want for i in row[3]]
    for first, stop in ((0, 1), (17, 900), (at - 3, at + 5), (at, at + 1)):
        spans = read_span(spark, str(tmp_path), first, stop).orderBy("start").collect()
        assert [i for r in spans for i in r["tokens"]] == everything[first:stop]


def test_filters_on_the_document_id_reach_the_token_files(spark, texts, tmp_path):
    write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), str(tmp_path), TOKENIZER)
    rows = read_token_files(spark, str(tmp_path)).where("doc_id = 40")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,40)" in plan
    assert rows.count() == 1


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), TOKENIZER)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def divergences(rows, min_docs, most):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    term = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        words = Counter(term.findall((text or "").translate(lower)))
        docs[lang or ""].update(words.keys())
        counts[lang or ""][source or ""].update(words)
    apart, found = lambda p, q: (p - q) ** 2 // q, []
    for lang, sources in counts.items():
        kept = {t for t, n in docs[lang].items() if n >= min_docs}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, c in sources.items():
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, most)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
                found += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(items)]
    return sorted(found)


def test_source_divergence_equals_dense_evaluation(spark, texts):
    rng = random.Random(8)
    label = lambda i: (("de", "fr", None, "")[i % 4 if i is not None else 0], rng.choice(["a", "b", "é", None, "a"]))
    rows = [(text, *label(doc)) for doc, text in texts]
    rows += [("only once", "nl", "a"), (None, "nl", "b"), (None, None, None), ("word " * 40, "de", "alone")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int").repartition(4)
    got = sorted(tuple(r) for r in compare_sources(docs, min_docs=3, most_terms=6).collect())
    assert got == divergences(rows, 3, 6)


def test_source_divergence_of_an_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def prefixes(conversations):
    """The trie's rows by following each conversation turn by turn."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        convs, below = members[node], children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        saved[node] = sum(saved[k] for k in below) + ((len(convs) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        rows.append((min(convs), len(node), parent, len(convs), len(below), leaves[node], saved[node], digest))
    return sorted(rows)


@pytest.mark.parametrize("block", [10_000, 3])
def test_conversation_prefixes_equal_a_trie_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(trie_module, "BLOCK", block)
    rng = random.Random(block)
    # Chat turns made up for the test: few different ones, so that many prefixes agree.
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "why?", ""])) for _ in range(rng.randint(0, 5))] for c in range(-40, 80)}
    conversations |= {c: [("user", "hi")] * 12 for c in range(5000, 5040)} | {6000: [("user", "é" * 100_000)]}
    rows = [(c, k, role, text or None, "extra") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows = [(c, None if k == 0 else k, *rest) for c, k, *rest in rows]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "left out", "")], "conv_id long, turn long, role string, text string, depth string")
    trie, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    got = trie.join(id_list_digests(ends), ["conv_id", "depth"], "left").collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(prefixes(conversations), key=key)


def test_conversation_prefixes_of_an_empty_table(spark):
    trie, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.count() == 0 and ends.count() == 0 and id_list_digests(ends).count() == 0
