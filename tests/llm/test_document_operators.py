"""Duplicates, passages, packing, languages and vectors against plain Python."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickstream.llm import near_dedup, repeated_passages
from tickstream.llm.common import Scratch
from tickstream.llm.components import connected_components
from tickstream.llm.embedding_dedup import near_duplicate_vectors
from tickstream.llm.language_id import label_documents
from tickstream.llm.near_dedup import near_duplicates
from tickstream.llm.sketches import Sketches
from tickstream.llm.packing import best_fit, pack, tokenized_pieces
from tickstream.llm.repeated_passages import cut_repeated_passages
from tickstream.llm.suffixes import equal_windows
from tickstream.llm.tokens import WordEncoder, encode, shared_encoder

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "lm")]


class Groups:
    """Components by union-find; the smallest member names its group."""

    def __init__(self, nodes):
        self.up = {n: n for n in nodes}

    def find(self, n):
        while self.up[n] != n:
            n = self.up[n]
        return n

    def join(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self.up[b] = a


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: copies, near copies of two texts, shared passages, odd rows."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    rows = [(i, prose(rng.randint(1, 200))) for i in range(60)]
    for base in (prose(150), prose(90)):
        for i in range(60, 110):
            words = base.split()
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = rng.choice(WORDS).upper()
            rows.append((i + 100 * len(words), " ".join(words)))
    passage = prose(30)
    rows += [(200 + i, f"{prose(20)} {passage} {prose(i)}") for i in range(8)]
    rows += [(300 + i, rows[3][1]) for i in range(5)] + [(400 + i, "é" * 40 + "ab" * 60) for i in range(3)]
    rows += [(500, None), (501, ""), (502, " \t\n"), (503, "two words"), (504, "TWO words"), (505, "\0" * 70), (506, "x\0\0" * 40)]
    rows += [(507, prose(20_000)), (None, rows[3][1]), (None, None)]
    return rows


def test_near_duplicates(spark, documents):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()

    sets = {i: shingles(t) for i, t in documents if i is not None}
    groups = Groups(sets)
    for a in sets:
        for b in sets:
            joint = len(sets[a] & sets[b])
            if a < b and joint and 100 * joint >= 85 * (len(sets[a]) + len(sets[b]) - joint):
                groups.join(a, b)
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("kept", F.lit("old"))
    got = near_duplicates(docs, size=3, percent=85).collect()
    assert len(got) == len(documents)
    for r in got:
        i = r["doc_id"]
        if i is None:
            assert r["kept"] and r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), groups.find(i), groups.find(i) == i)
    assert sum(groups.find(i) != i for i in sets) > 50


@pytest.mark.parametrize("rows", [20, 500])
def test_variants_around_the_threshold_lose_no_link(spark, monkeypatch, rows):
    """Made-up variants of one text, most of them a little too different to be linked."""
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", rows)
    rng = random.Random(rows)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(220):
        words = (rng.choice(texts).split() if texts and rng.random() < 0.3 else base)[:]
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 3]) for i in range(148)} for t in texts]
    groups = Groups(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                groups.join(i, j)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=3, percent=85)
    want = {i: groups.find(i) for i in range(len(texts))}
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == want
    assert 1 < len(set(want.values())) < len(texts)


def test_sketches_find_the_same_groups(spark, documents):
    """Made-up variants of one text are added, many of them close to the threshold."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    edited = lambda: " ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.03 else word for word in base)
    rows = documents + [(1000 + i, edited()) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [sorted(map(tuple, near_duplicates(docs, size=3, percent=85, **o).collect()), key=repr) for o in ({}, {"banding": Sketches()})]
    assert found[0] == found[1]
    assert 1 < len({r[3] for r in found[0] if r[0] and r[0] >= 1000}) < 150


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(900, 901), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, Scratch(spark, "test"), "chain").collect()}
    assert found == {i: 0 for i in range(300)} | {900: 900, 901: 900}


def test_repeated_passages(spark, documents):
    documents = [r for r in documents if r[0] != 507]
    seen, expected = set(), {}
    for i, text in sorted(documents, key=lambda r: float("inf") if r[0] is None else r[0]):
        data, own = (text or "").encode(), set()
        cut = bytearray(len(data))
        for p in range(len(data) - 49):
            own.add(data[p : p + 50])
            if data[p : p + 50] in seen:
                cut[p : p + 50] = b"\1" * 50
        if i is not None:
            seen |= own
        runs = sum(c and not (k and cut[k - 1]) for k, c in enumerate(cut))
        expected[i, text] = (len(data), sum(cut), runs, bytes(b for b, c in zip(data, cut, strict=True) if not c))
    got = cut_repeated_passages(spark.createDataFrame(documents, "doc_id long, text string"), size=50).collect()
    assert len(got) == len(documents)
    for r in got:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_text"])) == expected[r["doc_id"], r["text"]]


def test_surroundings_of_common_phrases_are_split(spark, documents, monkeypatch):
    docs = spark.createDataFrame([r for r in documents if r[0] != 507], "doc_id long, text string")
    found = lambda: sorted(map(repr, cut_repeated_passages(docs, size=50).collect()))
    together = found()
    contexts = spark.createDataFrame([(i % 5 // 4, b"x" * 60) for i in range(50)], "anchor long, context binary")
    few, many = repeated_passages.split_by_size(contexts, 1000)
    assert (few.count(), many.count()) == (10, 40)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 200)
    assert found() == together


def test_passages_of_nothing(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def sequences_one_by_one(lengths, capacity):
    """How many sequences best fit needs, longest document first."""
    gaps, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        if at == len(gaps):
            used += 1
            gap = capacity
        else:
            gap = gaps.pop(at)
        if gap > length:
            insort(gaps, gap - length)
    return used


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_by_word_ids_equal_whole_text_ids(tokenizer, documents):
    texts = [t for _, t in documents[:80]] + [None, "", " ", "Don't stop. İs É. <|endoftext|> <|ENDOFTEXT|>, 12.5 x.y ..", "A,"]
    encoder = WordEncoder(tokenizer, most=500)
    for _ in range(2):
        ids, ends = encode(encoder, pa.array(texts).slice(1))
        got = [part.tolist() for part in np.split(ids, ends[:-1])]
        whole = encoder.tokenizer.encode_batch([t or "" for t in texts[1:]], add_special_tokens=False)
        assert got == [e.ids for e in whole]


def test_later_tasks_know_the_words_of_earlier_ones(tokenizer, documents, monkeypatch):
    texts = pa.array([t for _, t in documents[:80]])
    ids, ends = encode(shared_encoder(tokenizer), texts)
    monkeypatch.setattr(WordEncoder, "_ids", lambda *_: pytest.fail("a known word is encoded again"))
    again, ends_again = encode(shared_encoder(tokenizer), texts)
    assert (ids == again).all() and (ends == ends_again).all() and len(ids)


def test_packing_round_trip(spark, tokenizer, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    pieces = tokenized_pieces(docs, tokenizer, capacity=256).withColumn("offset", F.lit("old"))
    rows = pack(pieces, capacity=256).collect()
    texts, sequences = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] <= 4 * 256
        if r["doc_id"] is not None:
            texts.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    whole = WordEncoder(tokenizer).tokenizer
    for i, text in documents:
        if i is not None:
            ids = b"".join(bytes(p[2]) for p in sorted(texts[i]))
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0]
            assert [p[1] for p in sorted(texts[i])] == list(range(0, len(ids) // 4, 256))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) == sequences_one_by_one([r["length"] for r in rows], 256)


@pytest.mark.parametrize("capacity, many", [(10, 40), (100, 700), (2048, 3000), (50, 0)])
def test_counts_pack_like_one_by_one(capacity, many):
    rng = random.Random(capacity)
    lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(many)]
    assert best_fit(Counter(lengths), capacity)[1] == sequences_one_by_one(lengths, capacity)


def test_languages_by_held_out_accuracy(spark):
    """Made-up languages that share letters but not syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["ak", "ot", "im", "ur"], "cc": ["st", "re", "on", "ka"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(rng.randint(8, 60))), lang) for i in range(300) for lang in syllables]
    rows += [(900, None, "aa"), (901, "12 -- 7", "aa"), (902, "", None), (903, "Kato " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    got = label_documents(docs, learn_from=F.col("doc_id") % 4 != 2).collect()
    held_out = [r for r in got if r["doc_id"] < 300 and r["doc_id"] % 4 == 2]
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.98 * len(held_out)
    odd = {r["doc_id"]: r for r in got if r["doc_id"] >= 900}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (900, 901, 902))
    assert odd[903]["lang_pred"] == "aa" and all(0 <= r["score"] <= 1 for r in got)
    nothing = label_documents(docs, learn_from=F.lit(False)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in (1, 2):
        for center in rng.normal(size=(30, 48)):
            rows += [(center + rng.normal(size=48) * rng.choice([0.02, 0.1, 0.3]), label) for _ in range(8)]
    rows += [(rows[0][0], 1), (rows[0][0], 2), (rows[0][0] * 3, 1), (rows[0][0], None), (np.zeros(48), 1)]
    crowd = rng.normal(size=48)
    rows += [(crowd + rng.normal(size=48) * 0.01, 2) for _ in range(1300)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    rows += [(9000, None, 1), (9001, [None, *rows[0][1][1:]], 1), (9002, [float("nan"), *rows[0][1][1:]], 1)]
    rows += [(None, rows[0][1], 1), (9003, rows[0][1][:20], 1), (9004, [], 1)]

    links, groups = Counter(), Groups([r[0] for r in rows if r[0] is not None])
    for label in (1, 2):
        sound = [r for r in rows if r[2] == label and r[0] is not None and r[0] < 9000 and any(r[1])]
        units = np.array([r[1] for r in sound])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(np.triu(units @ units.T >= 0.98, 1)), strict=True):
            links.update((sound[a][0], sound[b][0]))
            groups.join(sound[a][0], sound[b][0])
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("n_links", F.lit("old"))
    got = near_duplicate_vectors(docs, cosine=0.98).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["vec_id"]
        if i is None:
            assert r["n_links"] == 0 and r["kept"] and r["component_id"] is None
        else:
            assert (r["n_links"], r["component_id"], r["kept"]) == (links[i], groups.find(i), groups.find(i) == i), i


def test_vectors_of_different_labels_are_never_linked(spark):
    """The hashes of these two labels agree modulo 1,000,003."""
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1854), (2, [1.0, 2.0], 4018), (3, [1.0, 2.001], 4018)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(rows).collect()}
    assert got == {1: (0, 1), 2: (1, 2), 3: (1, 2)}


def test_vectors_of_nothing(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(rows).count() == 0


def test_only_what_repeats_is_sorted(monkeypatch):
    """Made-up bytes: few of the surroundings have a passage in common."""
    rng = random.Random(6)
    some = lambda n: bytes(rng.randrange(256) for _ in range(n))
    shared = some(52)
    contexts = [some(90) for _ in range(200)] + [some(9) + shared + some(20), shared + some(30), some(4) + shared]
    lengths = []

    def sorted_windows(text, *rest):
        lengths.append(len(text))
        return equal_windows(text, *rest)

    monkeypatch.setattr(repeated_passages, "equal_windows", sorted_windows)
    found = repeated_passages.earlier_windows(contexts, np.array([*range(200), 7, 9, 5]), 50)
    assert [i for i, windows in enumerate(found) if windows is not None] == [200, 201]
    assert found[200].tolist() == [9, 10, 11] and found[201].tolist() == [0, 1, 2]
    assert lengths == [3 * (len(shared) + 1)]
