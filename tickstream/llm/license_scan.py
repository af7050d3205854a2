"""Licence notices in texts, found by their likeness to licence templates.

Passages are normalised to words and compared with templates by the Dice
coefficient of their sets of word bigrams.  Two sets can only reach a given
coefficient if their sizes are close, so most templates are ruled out by size.
A close passage also lacks few of a template's bigrams, so texts and passages
without any of some telling ones are passed over before they are normalised.
Notices within other text are found by windows as long as a template.
Both searches work within a row; only what they find is joined.
"""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import Scratch

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    'of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_BSD_TWO = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_REST = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Licence identifiers and the notices and short licences they are recognised by.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations "
        "under the License.",
    ),
    ("BSD", "Released under the BSD License."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("BSD", _BSD_TWO + _BSD_REST),
    ("BSD", _BSD_TWO + _BSD_THIRD + _BSD_REST),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_REST),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

BLANK_LINES = r"\n[ \t\r]*\n"


def long_licenses() -> list[tuple[str, str]]:
    """The full texts of licences that run over pages."""
    return [(path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))]


def plain_words(passage: Column) -> Column:
    """The words in lower case and without punctuation; one empty word if there is none."""
    return F.split(F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def word_pairs(passage: Column) -> Column:
    """The pairs of neighbouring words in their order; white space at the ends and
    between words does not matter."""
    words = plain_words(passage)
    return F.zip_with(F.slice(words, 2, 1 << 30), words, lambda b, a: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))


def bigrams(passage: Column) -> Column:
    """The different pairs of neighbouring words."""
    return F.array_distinct(word_pairs(passage))


def literal(pairs: list[str]) -> Column:
    """An array of pairs as one constant, however long."""
    return F.split(F.lit("\n".join(pairs)), "\n")


def telling_bigrams(templates: list[list[str]], least: float) -> dict[str, list[str]] | None:
    """Bigrams of which every passage that reaches ``least`` for some template has
    one, by their longer word; None if there is no such choice.

    A passage must share at least ``least / (2 - least)`` of a template's bigrams.
    One more bigram than it may lack is enough, and those with long words are rare
    in other texts.
    """
    chosen = defaultdict(list)
    for pairs in templates:
        needed = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9) + 1
        plain = [(max(pair.split(" "), key=len), pair) for pair in pairs if pair.isascii()]
        plain = [(word, pair) for word, pair in plain if word.isalpha()]
        if len(plain) < needed:
            return None
        for word, pair in sorted(plain, key=lambda p: (-len(p[0]), p))[:needed]:
            if pair not in chosen[word]:
                chosen[word].append(pair)
    return chosen


def telling_words(pairs: list[str], least: float) -> tuple[dict[str, int], int]:
    """Long words of a template, each with the number of bigrams that are lost
    without it, and how many of these a passage has at least if it reaches ``least``.

    A bigram counts for one word only.  Words are added until they account for a
    quarter more bigrams than a passage may lack.
    """
    spare = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
    holders = defaultdict(set)
    for pair in pairs:
        for word in pair.split(" "):
            if word.isascii() and word.isalpha():
                holders[word].add(pair)
    weights: dict[str, int] = {}
    covered: set[str] = set()
    for short in (False, True):
        words = {word for word in holders if (len(word) < 7) == short}
        while words and len(covered) <= spare * 5 // 4:
            word = max(sorted(words), key=lambda w: len(holders[w] - covered))
            words.remove(word)
            if holders[word] - covered:
                weights[word] = len(holders[word] - covered)
                covered |= holders[word]
    return weights, len(covered) - spare


def may_hold(text: Column, short: list[list[str]], long: list[list[str]], least: float) -> Column:
    """Whether a text may reach ``least`` for a template, given by its bigrams: it has
    a telling bigram of a short one or enough telling words of a long one.

    The text is split into words once.  A telling bigram is searched for only where
    its longer word occurs.
    """
    telling = telling_bigrams(short, least)
    if telling is None:
        return F.lit(True)
    weighed = [telling_words(pairs, least) for pairs in long]
    words = sorted({*telling, *(word for weights, _ in weighed for word in weights)})

    def found(lowered: Column, common: Column) -> Column:
        has = F.lit(False)
        for word, pairs in telling.items():
            either = "|".join(pair.replace(" ", r"[^\p{L}\p{M}\p{N}]+") for pair in pairs)
            has = has | (F.array_contains(common, word) & lowered.rlike(either))
        for weights, needed in weighed:
            by_weight = defaultdict(list)
            for word, weight in weights.items():
                by_weight[weight].append(word)
            total = F.lit(0)
            for weight, equal in by_weight.items():
                total = total + weight * F.size(F.array_intersect(common, literal(equal)))
            has = has | (total >= needed)
        return has

    def split(lowered: Column) -> Column:
        common = F.array_intersect(F.split(lowered, "[^a-z]+"), literal(words))
        return F.exists(F.array(common), lambda common: (F.size(common) > 0) & found(lowered, common))

    # Lambda variables keep the words and the lower case from being made again.
    return F.coalesce(F.exists(F.array(F.lower(text)), split), F.lit(False))


def known_pairs(docs: DataFrame, templates: list[tuple[str, str]]) -> list[tuple[str, list[str], int]]:
    """For each template its licence, its different bigrams and how many it has
    with repeated ones."""
    notices = [F.struct(F.lit(name), F.filter(word_pairs(F.lit(notice)), lambda b: b.isNotNull())) for name, notice in templates]
    found = docs.sparkSession.range(1).select(F.array(*notices)).first()[0]
    return [(name, list(dict.fromkeys(pairs)), len(pairs)) for name, pairs in found]


def find_notices(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least: float = 0.8,
    ident: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Licence notices wherever they begin and end in a text, line breaks aside:
    rows as in :func:`scan_licenses`, with ``words`` as ``unit`` and the number of
    words before the notice as ``position``.

    Compared are windows as long as a template that begin with one of its bigrams.
    Of overlapping ones the most similar counts, then the longest.
    """
    known = known_pairs(docs, templates)
    rows = docs.where(may_hold(F.col(text), [pairs for _, pairs, _ in known], [], least)).select(ident, F.filter(word_pairs(F.col(text)), lambda b: b.isNotNull()).alias("pairs"))

    def hits(own: list[str]) -> Column:
        return F.filter(F.transform("pairs", lambda pair, i: F.when(F.array_contains(literal(own), pair), i)), lambda i: i.isNotNull())

    rows = rows.select(ident, "pairs", *[hits(pairs).alias(f"hits_{k}") for k, (_, pairs, _) in enumerate(known)])

    def windows(k: int) -> Column:
        name, pairs, width = known[k]
        needed = math.ceil(len(pairs) * least / (2 - least) - 1e-9)

        def scored(at: Column) -> Column:
            window = F.slice("pairs", at + 1, width)
            same = F.size(F.array_intersect(window, literal(pairs)))
            likeness = 2 * same / (F.size(F.array_distinct(window)) + len(pairs))
            return F.struct(likeness.alias("similarity"), F.lit(width).alias("width"), (-at).alias("back"), F.lit(name).alias("license"))

        # Enough of the template's bigrams must follow within the window.
        full = F.filter(f"hits_{k}", lambda at, i: F.coalesce(F.get(f"hits_{k}", i + needed - 1) - at < width, F.lit(False)))
        return F.filter(F.transform(full, scored), lambda w: w["similarity"] >= least)

    rows = rows.select(ident, F.concat(*[windows(k) for k in range(len(known))]).alias("found"))
    overlap = lambda a, b: (a["back"] - b["back"] <= a["width"]) & (b["back"] - a["back"] <= b["width"])
    best = F.filter("found", lambda w: ~F.exists("found", lambda other: (other > w) & overlap(other, w)))
    at = F.col("at")
    # An inner explode would be filtered by size first, and the windows made again for that.
    return rows.select(ident, F.explode_outer(F.array_distinct(best)).alias("at")).where(at.isNotNull()).select(
        ident, F.lit("words").alias("unit"), (-at["back"]).alias("position"), at["license"].alias("license"), at["similarity"].alias("similarity")
    )


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least: float = 0.8,
    ident: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """A row for each passage with a Dice coefficient of ``least`` or more: the id
    column, ``unit`` (line, paragraph or text), ``position`` (from 0 among the
    text's units of this kind), ``license`` (the most similar; the first by name
    on a tie) and ``similarity``.

    Licences that run over pages are compared as well.
    Paragraphs and the text as a whole count only if they have several lines.
    Null, empty and one-word passages match nothing; repeated rows each give
    their own matches.
    """
    text = F.col(text)
    several = F.contains(text, F.lit("\n"))
    unit = lambda kind, parts: F.transform(parts, lambda part, i: F.struct(F.lit(kind).alias("unit"), i.alias("position"), part.alias("passage")))
    blocks = F.filter(F.transform(F.split(text, BLANK_LINES), lambda p, i: F.struct(i.alias("i"), p.alias("p"))), lambda b: F.contains(b["p"], F.lit("\n")))
    units = F.concat(
        unit("line", F.split(text, "\n")),
        F.transform(blocks, lambda b: F.struct(F.lit("paragraph").alias("unit"), b["i"].alias("position"), b["p"].alias("passage"))),
        F.when(several, unit("text", F.array(text))).otherwise(unit("text", F.array().cast("array<string>"))),
    )
    short = [(name, pairs) for name, pairs, _ in known_pairs(docs, templates)]
    long = [(name, pairs) for name, pairs, _ in known_pairs(docs, long_licenses())]
    known = short + long
    ratio = least / (2 - least)
    # A size at the very bound still counts, whatever the rounding.
    bounds = lambda shortest, longest: (shortest * ratio - 1e-6, longest / ratio + 1e-6)
    sizes = [len(pairs) for _, pairs in known]
    likely = lambda passage: may_hold(passage, [pairs for _, pairs in short], [pairs for _, pairs in long], least)
    passages = (
        docs.where(likely(text))
        .select(F.col(ident), F.explode(units).alias("at"))
        .where(likely(F.col("at.passage")))
        .select(ident, "at.unit", "at.position", F.filter(bigrams(F.col("at.passage")), lambda b: b.isNotNull()).alias("found"))
        .where(F.size("found").between(*bounds(min(sizes), max(sizes))))
    )
    size = F.size("found")
    scores = [
        F.when(
            size.between(*bounds(len(pairs), len(pairs))),
            2 * F.size(F.array_intersect("found", literal(pairs))) / (size + len(pairs)),
        ).otherwise(0.0)
        for _, pairs in known
    ]
    order = sorted(range(len(known)), key=lambda i: known[i][0])
    scored = passages.select(ident, "unit", "position", F.array(*[scores[i] for i in order]).alias("scores"))
    best = F.array_max("scores")
    names = F.lit([known[i][0] for i in order])
    return scored.where(best >= least).select(
        ident, "unit", "position", F.get(names, F.array_position("scores", best).cast("int") - 1).alias("license"), best.alias("similarity")
    )


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least: float = 0.8,
    ident: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """What :func:`scan_licenses` and :func:`find_notices` find, with each notice
    reported once: one within a line, paragraph or text that is reported for the
    same licence is left out.

    All texts are read once; those that may hold a licence are written and
    searched.  Rows that share an id are taken for parts of one document.
    """
    short, long = ([pairs for _, pairs, _ in known_pairs(docs, known)] for known in (templates, long_licenses()))
    likely = docs.where(may_hold(F.col(text), short, long, least)).select(ident, text)
    scratch = Scratch(docs.sparkSession, "licenses")
    likely = scratch.write(likely, "texts")
    units = scratch.write(scan_licenses(likely, templates, least, ident, text), "units")

    parts = F.when(F.col("unit") == "line", F.split(text, "\n")).when(F.col("unit") == "paragraph", F.split(text, BLANK_LINES)).otherwise(F.array(text))
    count = lambda passages: F.size(F.filter(plain_words(F.array_join(passages, "\n")), lambda word: word != "")).alias("words")
    same_id = lambda a, b: a[ident].eqNullSafe(b["covered_id"])
    reported = units.select(F.col(ident).alias("covered_id"), "unit", "position", "license")
    covered = (
        likely.join(reported, same_id(likely, reported))
        .select("covered_id", "license", count(F.slice(parts, 1, F.col("position"))).alias("start"), count(F.slice(parts, 1, F.col("position") + 1)).alias("stop"))
        .groupBy("covered_id")
        .agg(F.collect_set(F.struct("license", "start", "stop")).alias("covered"))
    )
    notices = find_notices(likely, templates, least, ident, text)
    inside = F.exists("covered", lambda c: (c["license"] == F.col("license")) & F.col("position").between(c["start"], c["stop"] - 1))
    within = notices.join(covered, same_id(notices, covered), "left").where(~F.coalesce(inside, F.lit(False)))
    return units.unionByName(within.select(units.columns))
