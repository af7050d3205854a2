"""Line dedup, quality rules, licences, personal data and mixing against plain Python."""

import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickstream.llm import line_dedup
from tickstream.llm.license_scan import TEMPLATES, find_licenses, find_notices, long_licenses, scan_licenses
from tickstream.llm.line_dedup import drop_common_lines
from tickstream.llm.mixing import mix_sources
from tickstream.llm.personal_data import EXAMPLES, LOOSE, find_personal_data, redact, train_judge
from tickstream.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, source string, n_words string"
BLANK = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up rows: nulls, repeated rows and ids, long, empty and blank texts."""
    shared = "Home | About É"
    rows = [(i, f"{shared}\nown line {i}\n {shared.upper().replace('É', 'é')} \t\nlast", "a", "x") for i in range(6)]
    rows += [(i, f" {shared}\nother", "b", None) for i in range(20, 24)]
    rows += [(7, "same\nsame", None, "x")] * 4 + [(None, "same\n\nnull id", "a", "x")] * 2
    rows += [(8, None, "b", "x"), (9, "", None, None), (10, " \t", "c", "x"), (None, None, None, None)]
    rows += [(11, "\n".join(f"w{k} " * 7 for k in range(3000)) + f"\n{shared}", "c", "x")]
    return rows


def test_common_lines_go_everywhere(spark, odd_rows):
    def key(line):
        return ascii_lower(line.strip(BLANK))

    found = Counter(k for r in odd_rows for k in {key(line) for line in (r[1] or "").split("\n")})
    expected = []
    for r in odd_rows:
        lines = (r[1] or "").split("\n")
        kept = [line for line in lines if not key(line) or found[key(line)] < 5]
        expected.append((r[0], "\n".join(kept), r[2], r[3], len(lines), len(lines) - len(kept)))
    got = drop_common_lines(spark.createDataFrame(odd_rows, SCHEMA), min_docs=5)
    assert got.columns == ["doc_id", "source", "n_words", "text", "n_lines", "n_dropped"]
    rows = [tuple(r) for r in got.select("doc_id", "text", "source", "n_words", "n_lines", "n_dropped").collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert any(r[5] for r in expected)


def test_lines_are_counted_once_for_all_comparisons_of_texts(spark, monkeypatch):
    """The texts that are compared come from a scan, not from splitting all lines again."""
    plans = []

    def compared(docs, **options):
        plans.append(docs._jdf.queryExecution().optimizedPlan().toString())
        return docs.withColumn("component_id", F.col("text_hash"))

    monkeypatch.setattr(line_dedup, "near_duplicates", compared)
    rows = [(i, f"banner\nline {i}", "a", "x") for i in range(12)] + [(20, "banner\nline 1", "a", "x")]
    got = drop_common_lines(spark.createDataFrame(rows, SCHEMA), copy_percent=80)
    assert {r["text"] for r in got.collect()} == {f"line {i}" for i in range(12)}
    assert len(plans) == 1 and "Generate" not in plans[0] and "Aggregate" not in plans[0]
    assert "Join" not in plans[0]  # nor are all texts joined again for each comparison


def test_quality_measures(spark, odd_rows):
    rows = [*odd_rows, (30, "a b c a b c a b c d#", "a", "x"), (31, "a a a a", "a", "x"), (32, "x y z", "a", "x")]
    rows += [(33, " ".join(f"word{k}" for k in range(60)), "a", "x"), (34, "## %% " * 40 + "one two", "a", "x")]
    got = apply_quality_rules(spark.createDataFrame(rows, SCHEMA), min_words=50)
    expected = []
    for r in rows:
        text = r[1] or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(BLANK)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected.append((r[0], len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted((tuple(r) for r in got.select(*names).collect()), key=repr) == sorted(expected, key=repr)
    kept = {r["doc_id"] for r in got.where("kept").collect()}
    assert 33 in kept and not kept & {8, 9, 10, 30, 34}


def test_quality_rules_on_an_empty_table(spark, odd_rows):
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licence_notices(spark):
    rows = [
        (1, "Some text here.\n  released UNDER the MIT license\nmore text follows here"),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, "The licence of the house is under the table"),
        (4, None),
        (5, ""),
        (6, "This program is free software: you can redistribute it and/or modify it\nunder the terms of the GNU General "
            "Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n"
            "(at your option) any later version."),
    ]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["unit"], r["position"], r["license"]) for r in got}
    assert {(1, "line", 1, "MIT"), (2, "line", 0, "CC-BY-NC-4.0"), (6, "text", 0, "GPL-3.0")} <= found
    assert {r["doc_id"] for r in got} == {1, 2, 6}


def test_shortened_licence_notices(spark):
    """Every template with words missing at each end or in the middle is found
    exactly if its bigrams are similar enough."""

    def bigrams(line):
        words = re.sub(r"[\W_]+", " ", line.lower()).split()
        return set(zip(words, words[1:]))

    lines = set()
    for _, notice in TEMPLATES:
        words = notice.split()
        for cut in range(0, len(words) // 2 + 1, 1 + len(words) // 12):
            middle = (len(words) - cut) // 2
            lines |= {" ".join(w) for w in (words[cut:], words[: len(words) - cut], words[:middle] + words[middle + cut :])}
    lines = sorted(lines)

    def similarity(line):
        own = bigrams(line)
        return max(2 * len(own & known) / max(len(own) + len(known), 1) for known in (bigrams(t) for _, t in TEMPLATES))

    want = {i for i, line in enumerate(lines) if similarity(line) >= 0.8}
    got = scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got} == want and 0 < len(want) < len(lines)


def test_whole_licences_and_notices_within_text(spark):
    mit = max((notice for name, notice in TEMPLATES if name == "MIT"), key=len)
    wrapped = "\n".join(textwrap.wrap(mit, 70))
    rows = [(1, f"MIT License\n\nCopyright (c) 2020 Jo Doe\n\n{wrapped}"), (2, "This project is released under the MIT License.")]
    rows += [(3, "".join(f"house{i} " for i in range(250)) + wrapped + " and so on" * 50), (4, "The house was released under the old law."), (5, None)]
    rows += [(10 + i, text) for i, (_, text) in enumerate(long_licenses())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {(r["doc_id"], r["license"]) for r in scan_licenses(docs).where("unit = 'text'").collect()}
    assert whole == {(1, "MIT")} | {(10 + i, name) for i, (name, _) in enumerate(long_licenses())}
    within = {(r["doc_id"], r["position"], r["license"]) for r in find_notices(docs).where("doc_id < 10").collect()}
    assert within == {(1, 7, "MIT"), (2, 3, "MIT"), (3, 250, "MIT")}


def test_notices_equal_brute_force(spark):
    """Notices with words left out or put in, anywhere in other words."""

    def pairs_of(text):
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        return [f"{a} {b}" for a, b in zip(words, words[1:])]

    rng = random.Random(5)
    texts = []
    for _, notice in [t for t in TEMPLATES if len(t[1]) < 400] * 3:
        words = notice.split()
        for _ in range(rng.randrange(1 + len(words) // 8)):
            words[rng.randrange(len(words))] = rng.choice(["", "house", "house by the sea"])
        texts.append(" ".join(["some", "tree"] * rng.randrange(4) + words + ["and", "so", "on"] * rng.randrange(4) + notice.split()[: rng.randrange(9)]))

    want = set()
    for i, text in enumerate(texts):
        pairs, found = pairs_of(text), set()
        for name, notice in TEMPLATES:
            template = pairs_of(notice)
            own = set(template)
            for at, pair in enumerate(pairs):
                window = pairs[at : at + len(template)]
                same = 2 * len(own & set(window)) / (len(set(window)) + len(own))
                if pair in own and same >= 0.8:
                    found.add((same, len(template), -at, name))
        overlap = lambda a, b: -a[1] <= b[2] - a[2] <= b[1]
        want |= {(i, -w[2], w[3]) for w in found if not any(o > w and overlap(o, w) for o in found)}
    got = find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["position"], r["license"]) for r in got} == want and len(got) == len(want) > 20


def test_each_notice_is_reported_once(spark):
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nThis house was released under the MIT License. last year"),
        (2, None),
        (None, "Licensed under CC BY 4.0."),
        (3, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["unit"], r["position"], r["license"]) for r in find_licenses(docs).collect()]
    assert sorted(got, key=str) == [(1, "line", 1, "MIT"), (1, "words", 10, "MIT"), (None, "line", 0, "CC-BY-4.0")]
    assert find_licenses(docs.limit(0)).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    texts = [
        "é😀 write a.b@c.example.org%x@y.zz or x@y@z.w now",
        "ips 1.2.3.4.5.6.7.8 300.1.1.1 007.000.255.01 1.2.3",
        "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111",
        "call +1 (269) 555-3296 or +44 20 or +1.2",
        "call (269) 555-3296 today, meet on 2020-01-02",
        "7" * 50_000 + " " + "a" * 50_000 + " " + "a." * 20_000,
        "",
        None,
    ]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(docs, train_judge(spark))
    got = {r["doc_id"]: r for r in found.withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()}
    for i, text in enumerate(texts):
        expected = [
            (k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])
        ]
        assert [tuple(s) for s in got[i]["base_spans"]] == expected, text
        assert set(expected) <= {tuple(s) for s in got[i]["spans"]}
    assert got[4]["clean"] == "call [phone] today, meet on 2020-01-02"


def test_numbers_without_a_plus_sign(spark):
    for kind, good, before, span in EXAMPLES:
        if good:
            span = span.replace("#", "5")
            assert span in [m[0] for m in re.finditer(LOOSE[kind], f"{before}{span} now")], span
    # All numbers are made up for the test.
    texts = ["mobile 0171 2345678", "tel. 030/12345678", "call 5551234567", "card 3782 822463 10005", "on 2020-01-02"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert got == {0: [("phone", 7)], 1: [("phone", 5)], 2: [("phone", 5)], 3: [("card", 5)], 4: []}


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7919 % 40), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "z"), (None, "one two", "a"), (None, "one two", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("old"))
    mixed = mix_sources(docs, weights=(3, 1, 2), share=1.5, quality=F.lit(1.0)).collect()
    assert len(mixed) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left = {}, 1.5 * sum(sizes.values())
    free = set(names)
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    target |= {s: level * weight[s] for s in free}
    taken = Counter()
    for r in mixed:
        taken[r["source"]] += r["taken"]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert r["source_size"] == sizes[r["source"]] and r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 25 for s in names)
    again = mix_sources(docs.repartition(5), weights=(3, 1, 2), share=1.5, quality=F.lit(1.0)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, mixed))


def test_better_documents_are_drawn_sooner(spark):
    rows = [(i, "a b c", "s", 4.0 if i % 2 else 0.5) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")
    mixed = mix_sources(docs, share=0.5, quality=F.col("quality")).where("taken > 0")
    good, every = mixed.where("quality > 1").count(), mixed.count()
    assert every == 1000 and good > 750


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0
