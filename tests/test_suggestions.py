"""Symbol suggestions against a comparison of all texts."""

import unicodedata

from tickstream.operators.suggestions import suggest_symbols


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_valid_symbols(spark):
    valid = ["QUIL", "QUILT", "AB", "A", "BRK.B", "ＦＯＸ", "Fox", "ÉTÉ", "XX", "\U0001f600B", ""]
    wrong = ["quil", "QUI", " quilt ", "BA", "brkb", "fox", "été", "X", "ZZZZ", "\U0001f601b", " ", "B", None]
    failed = ["QUILS"]
    lookups = [(v, True, v) for v in valid] + [(w, True, "OTHER") for w in wrong[:4]] + [(f, False, None) for f in failed]
    watchlist = [(s,) for s in [*wrong, *valid[:3], *failed, "quil"]]
    fold = lambda t: unicodedata.normalize("NFKC", t).strip().upper()
    want = set()
    for w in wrong[:-1]:
        apart = {v: distance(fold(w), fold(v)) for v in valid}
        want |= {(w, v, d) for v, d in apart.items() if d == min(apart.values()) and d <= 1}
    lists = spark.createDataFrame(watchlist, "symbol string")
    found = suggest_symbols(lists, spark.createDataFrame(lookups, "query string, ok boolean, symbol string"))
    got = [tuple(r) for r in found.collect()]
    assert set(got) == want and len(got) == len(want) > 10
