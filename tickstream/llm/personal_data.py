"""Personal data in texts: fixed patterns, and looser candidates judged by
boosted trees.

Text that matches one of four strict patterns and passes its check is always
reported.  Generators with high recall propose more spans, which may overlap:
runs of 7 to 19 digits with or without separators, and spelt-out mail addresses.  Boosted trees score them by format and by the words before;
those above a threshold set on held-out examples are reported too.  The trees
become one SQL expression, so texts never leave the JVM and are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.common import uniform, with_outputs

KINDS = ["email", "ip", "card", "phone"]

# Strict forms.  Possessive quantifiers and the guards before the first character
# change no match; they keep long runs from being read again from every place.
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Loose forms that may be personal data of a kind.
LOOSE = {
    "email": r"(?i)[a-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]{1,63}+)++",
    "card": r"(?<![0-9])[0-9](?:[./_ -]{0,3}[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z.(+/-])\(?[0-9](?:[()./ -]{0,3}[0-9]){6,18}(?![0-9A-Za-z/-])",
}

CUES = r"(?i)(?:tel|phone|call|fax|mobile|cell|card|visa|mail|contact)[a-z]{0,6}[:.\x20]{0,3}$"

#: Made-up formats to learn from: kind, whether it is personal data, words before,
#: and the span, where # is any digit.
EXAMPLES = [
    ("email", 1, "write to ", "jo.doe (at) example (dot) org"),
    ("email", 1, "mail: ", "info##[at]example[dot]com"),
    ("email", 0, "meet ", "us @ noon . then"),
    ("email", 0, "price ", "## @ #.##"),
    ("card", 1, "card ", "####.####.####.####"),
    ("card", 1, "paid with ", "#### / #### / #### / ####"),
    ("card", 1, "card ", "#### ###### #####"),
    ("card", 1, "card ", "###############"),
    ("card", 0, "code ", "####_####_####_####"),
    ("phone", 1, "phone: ", "(###) ###-####"),
    ("phone", 1, "call ", "###-###-####"),
    ("phone", 1, "reach me at ", "(###) ###-####"),
    ("phone", 1, "tel. ", "### ### ####"),
    ("phone", 1, "mobile ", "#### ######"),
    ("phone", 1, "mobile ", "#### #######"),
    ("phone", 1, "tel. ", "###/########"),
    ("phone", 1, "call ", "##########"),
    ("phone", 0, "order ", "##########"),
    ("phone", 0, "id ", "########"),
    ("phone", 0, "card ", "#### ###### #####"),
    ("phone", 0, "card ", "###############"),
    ("phone", 0, "card ", "####.####.####.####"),
    ("phone", 0, "card ", "################"),
    ("phone", 0, "on ", "####-##-##"),
    ("phone", 0, "on ", "##.##.####"),
    ("phone", 0, "until ", "##/##/####"),
    ("phone", 0, "a total of ", "### ###"),
    ("phone", 0, "from ", "####-####"),
    ("phone", 0, "version ", "##.##.##"),
    ("phone", 0, "isbn ", "###-##-#####-##"),
    ("phone", 0, "scores of ", "## ## ## ##"),
]


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    at = F.sequence(F.lit(1), F.length(digits))

    def added(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(at, F.lit(0), added) % 10 == 0


def digits_of(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: span.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda span: F.when(F.length(digits_of(span)).between(16, 19), luhn(digits_of(span))).otherwise(False),
    "phone": lambda span: F.length(digits_of(span)).between(8, 15),
}


def find_spans(text: Column, pattern: str, keep: Callable[[Column, Column], Column]) -> Column:
    """The matches of a pattern as structs of ``start``, ``stop``, in code points.

    ``keep`` sees a match and the text between it and the match before.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("span"))
    nothing = F.array().cast("array<struct<start:int,stop:int>>")

    def step(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["span"]), F.lit(0))
        good = part["span"].isNotNull() & keep(part["span"], part["gap"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(good, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda found: found["spans"])).otherwise(nothing)


def features(kind: Column, span: Column, before: Column) -> dict[str, Column]:
    """What the trees know about a candidate."""
    digits = digits_of(span)
    groups = F.split(F.regexp_replace(span, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")
    size = lambda at: F.length(F.element_at(groups, at)).cast("double")
    count = lambda pattern: F.length(F.regexp_replace(span, pattern, "")).cast("double")
    return {
        "kind": F.when(kind == "email", 0.0).when(kind == "card", 1.0).otherwise(2.0),
        "digits": F.length(digits).cast("double"),
        "groups": F.size(groups).cast("double"),
        "first": size(1),
        "last": size(-1),
        "brackets": count(r"[^()\[\]]+"),
        "dots": count(r"[^.]+"),
        "slashes": count("[^/]+"),
        "spelt": span.rlike(r"(?i)[(\[](?:at|dot)[)\]]").cast("double"),
        "luhn": F.when(kind == "card", luhn(digits).cast("double")).otherwise(0.0),
        "cue": F.right(before, F.lit(24)).rlike(CUES).cast("double"),
    }


@dataclass(frozen=True)
class Judge:
    """Boosted trees as nested (feature, limit, left, right) with leaf values."""

    trees: list[tuple[float, object]]
    threshold: float

    def accepts(self, values: dict[str, Column]) -> Column:
        names = list(values)

        def walk(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(values[names[feature]] <= limit, walk(left)).otherwise(walk(right))

        margin = sum((F.lit(weight) * walk(tree) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= self.threshold


def labelled_examples(spark: SparkSession, per_format: int) -> DataFrame:
    """``per_format`` candidates of each format with random digits.  A card
    number is only personal data if it passes the Luhn check."""
    formats = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("kind", "label", "before", "span"), e, strict=True)]) for e in EXAMPLES])
    rows = spark.range(per_format * len(EXAMPLES)).select("id", F.get(formats, (F.col("id") % len(EXAMPLES)).cast("int")).alias("e"))
    letters = F.split("e.span", "")
    digit = lambda i: F.pmod(F.xxhash64(F.col("id"), i), F.lit(10)).cast("string")
    span = F.array_join(F.transform(letters, lambda c, i: F.when(c == "#", digit(i)).otherwise(c)), "")
    rows = rows.select("id", "e.kind", "e.label", "e.before", span.alias("span"))
    label = F.when(F.col("kind") == "card", F.col("label") * luhn(digits_of(F.col("span"))).cast("int")).otherwise(F.col("label"))
    return rows.select("id", label.cast("double").alias("label"), *[c.alias(n) for n, c in features(*map(F.col, ("kind", "span", "before"))).items()])


def train_judge(spark: SparkSession, per_format: int = 100, precision: float = 0.99) -> Judge:
    """Fit the trees on three quarters of the examples; the threshold is the
    lowest with at least this precision on the others."""
    rows = labelled_examples(spark, per_format)
    names = rows.columns[2:]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).coalesce(1).persist()
    held_out = uniform(F.lit(5), F.col("id")) < 0.25
    model = GBTClassifier(maxDepth=4, maxIter=8, stepSize=0.3, seed=1).fit(rows.where(~held_out))

    def plain(node) -> object:
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction())
        return (node.split().featureIndex(), node.split().threshold(), plain(node.leftChild()), plain(node.rightChild()))

    trees = [(w, plain(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    grid = [k / 20 for k in range(10, 20)]
    values = {n: F.col(n) for n in names}
    counts = rows.where(held_out).agg(
        *[F.count_if(Judge(trees, t).accepts(values) & (F.col("label") == good)) for t in grid for good in (1, 0)]
    ).first()
    rows.unpersist()
    fits = [t for i, t in enumerate(grid) if counts[2 * i] >= precision * (counts[2 * i] + counts[2 * i + 1])]
    return Judge(trees, fits[0] if fits else 1.1)


def find_personal_data(docs: DataFrame, judge: Judge | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of ``kind``, ``start`` and
    ``stop`` in code points, by kind (email, ip, card, phone), then start; these
    replace columns of the same name.

    ``base_spans`` holds the strict matches, ``spans`` also the candidates that
    the trees accept.  A null text is empty and has none.
    """
    judge = judge or train_judge(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    strict = [find_spans(F.col("text"), STRICT[k], lambda span, gap, k=k: CHECKS[k](span)).alias(k) for k in KINDS]
    rows = rows.select("doc", "text", *strict)
    loose = {
        k: find_spans(F.col("text"), LOOSE[k], lambda span, gap, k=k: judge.accepts(features(F.lit(k), span, gap))) for k in LOOSE
    }
    rows = rows.select("doc", *KINDS, *[c.alias(f"more_{k}") for k, c in loose.items()])

    taken = F.concat(*KINDS)
    free = lambda span: ~F.exists(taken, lambda t: (t["start"] < span["stop"]) & (span["start"] < t["stop"]))
    named = lambda kind, spans: F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    every = {k: F.array_sort(F.concat(k, F.filter(f"more_{k}", free))) if k in LOOSE else F.col(k) for k in KINDS}
    return with_outputs(
        rows,
        "doc",
        {
            "base_spans": F.concat(*[named(k, F.col(k)) for k in KINDS]),
            "spans": F.concat(*[named(k, every[k]) for k in KINDS]),
        },
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span's characters replaced by one mark per span."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        out = F.concat(done["out"], before, F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), out.alias("out"))

    return F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
