"""JSON frame checks, written as Spark variant expressions.

A frame is admitted only if its text is exactly one JSON object with keys
``data`` and ``type``, ``type`` is a string and every trade in ``data`` has the
wire types.  ``from_json`` is too lax for that (it turns ``"s": 7`` into
``'7'`` and fills absent fields with NULL), so the checks parse the text into a
VARIANT, which keeps the exact JSON type of every value.

``parse_json`` stops after the first JSON value and ignores what follows.  To
insist that the whole text is one value, the text is parsed twice, once wrapped
as ``[text]`` and once as ``{"k": text}``; trailing text after the first value
cannot be valid in both wrappings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream.functions.trade_fields import narrow_float

# Rejection reasons, in the order the checks run; the first failing one wins.
NOT_JSON = "not_json"
NO_DATA = "no_data"
NO_TYPE = "no_type"
BAD_DATA = "bad_data"
BAD_TRADE = "bad_trade"
REASONS = [NOT_JSON, NO_DATA, NO_TYPE, BAD_DATA, BAD_TRADE]

_TRADE_FIELDS = "struct<c:variant,s:variant,p:variant,t:variant,v:variant>"
# Type names schema_of_variant gives JSON numbers: integers, then the rest
# (DECIMAL(p,s) names carry their precision, so they are matched by prefix).
_INTEGERS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FRACTIONALS = ["FLOAT", "DOUBLE"]
# schema_of_variant of an array holding only strings and nulls.
_STRING_LISTS = ["ARRAY<STRING>", "ARRAY<VOID>"]


def _jtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def envelope_variant(raw: Column) -> Column:
    """``struct<data: variant, type: variant>`` of a frame, or NULL if the text
    is not exactly one JSON object.  Absent keys are SQL NULL; a JSON ``null``
    value is a variant null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"k":'), raw, F.lit("}")))
    first = F.try_variant_get(wrapped, "$[0]", "struct<data:variant,type:variant>")
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    return F.when(keyed.isNotNull() & second.isNull(), first)


def trade_variants(data: Column) -> Column:
    """``data`` as an array of per-trade field variants; NULL unless ``data`` is
    an array, and a non-object item becomes a NULL element."""
    return F.transform(
        F.try_variant_get(data, "$", "array<variant>"),
        lambda x: F.try_variant_get(x, "$", _TRADE_FIELDS),
    )


def _field_issue(value: Column, type_ok: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(~type_ok, F.lit("wrong_type"))
    )


def _is_string(v: Column) -> Column:
    return _jtype(v) == "STRING"


def _is_number(v: Column) -> Column:
    t = _jtype(v)
    return t.isin(_INTEGERS + _FRACTIONALS) | t.startswith("DECIMAL")


def _is_integer(v: Column) -> Column:
    return _jtype(v).isin(_INTEGERS)


def _is_string_list(v: Column) -> Column:
    return _jtype(v).isin(_STRING_LISTS)


def _conditions_ok(c: Column) -> Column:
    return c.isNull() | F.is_variant_null(c) | _is_string_list(c)


def trade_issues(x: Column) -> Column:
    """Array of ``struct<field, issue>`` for one trade item (a struct of field
    variants, NULL for a non-object item).  Empty for a conformant trade."""
    per_field = F.array(
        F.struct(F.lit("s").alias("field"), _field_issue(x["s"], _is_string(x["s"])).alias("issue")),
        F.struct(F.lit("p").alias("field"), _field_issue(x["p"], _is_number(x["p"])).alias("issue")),
        F.struct(F.lit("t").alias("field"), _field_issue(x["t"], _is_integer(x["t"])).alias("issue")),
        F.struct(F.lit("v").alias("field"), _field_issue(x["v"], _is_number(x["v"])).alias("issue")),
        F.struct(
            F.lit("c").alias("field"),
            F.when(~_conditions_ok(x["c"]), F.lit("wrong_type")).alias("issue"),
        ),
    )
    return F.when(
        x.isNull(),
        F.array(F.struct(F.lit("*").alias("field"), F.lit("not_object").alias("issue"))),
    ).otherwise(F.filter(per_field, lambda e: e["issue"].isNotNull()))


def _trade_ok(x: Column) -> Column:
    return (
        x.isNotNull()
        & x["s"].isNotNull() & _is_string(x["s"])
        & x["p"].isNotNull() & _is_number(x["p"])
        & x["t"].isNotNull() & _is_integer(x["t"])
        & x["v"].isNotNull() & _is_number(x["v"])
        & _conditions_ok(x["c"])
    )


def rejection_reason(env: Column, items: Column) -> Column:
    """First failing admission check for a frame, or NULL if it is admitted.

    ``env`` is :func:`envelope_variant` of the text and ``items`` is
    :func:`trade_variants` of ``env.data``."""
    return (
        F.when(env.isNull(), F.lit(NOT_JSON))
        .when(env["data"].isNull(), F.lit(NO_DATA))
        .when(env["type"].isNull(), F.lit(NO_TYPE))
        .when(
            ~_is_string(env["type"])
            | items.isNull()
            | F.exists(items, lambda x: x.isNull()),
            F.lit(BAD_DATA),
        )
        .when(~F.forall(items, _trade_ok), F.lit(BAD_TRADE))
    )


def typed_trades(items: Column) -> Column:
    """Trades with wire types: strings, 32-bit floats nearest the JSON number
    read as a double, integer milliseconds.  A field that is absent or of
    another JSON type is NULL.  NULL if any item is not an object."""
    def one(x: Column) -> Column:
        return F.struct(
            F.when(
                _is_string_list(x["c"]),
                F.try_variant_get(x["c"], "$", "array<string>"),
            ).alias("c"),
            F.when(_is_string(x["s"]), F.variant_get(x["s"], "$", "string")).alias("s"),
            F.when(_is_number(x["p"]), narrow_float(F.variant_get(x["p"], "$", "double"))).alias("p"),
            F.when(_is_integer(x["t"]), F.variant_get(x["t"], "$", "bigint")).alias("t"),
            F.when(_is_number(x["v"]), narrow_float(F.variant_get(x["v"], "$", "double"))).alias("v"),
        )

    return F.when(
        items.isNotNull() & ~F.exists(items, lambda x: x.isNull()),
        F.transform(items, one),
    )


def string_type(env: Column) -> Column:
    """The envelope's ``type`` when it is a JSON string, else NULL."""
    return F.when(_is_string(env["type"]), F.variant_get(env["type"], "$", "string"))
