"""Parsing captured model replies into typed columns.

Topic and article replies are tagged lines, parsed with array functions and
higher-order lambdas.  JSON replies are parsed as variants, which accept strict
JSON only.  All of it runs in the JVM, and reply text is never evaluated as code.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scale import GENERATABLE_RATINGS
from .text import strip_ws

# Topic categories, numbered 1 to 14 in this order.
TOPICS = ["earnings", "market_performance", "merger_acquisition", "regulatory", "product_launch",
          "leadership_change", "industry_trends", "financial_results", "strategic_initiative",
          "market_expansion", "partnership", "investment", "restructuring", "others"]

# Tags that open the fields of a generated-article reply.
ARTICLE_TAGS = ["HEADLINE:", "SOURCE:", "AUTHOR:", "CATEGORY:", "ARTICLE:"]

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

def _tag_values(lines: Column, tag: str) -> Column:
    """Values (rest of line, stripped) of the lines starting with ``tag``, in order."""
    n = len(tag)
    return F.transform(F.filter(lines, lambda l: l.startswith(tag)),
                       lambda l: strip_ws(F.substring(l, n + 1, 1 << 30)))


def _valid_topic_number(v: Column) -> Column:
    num = v.try_cast("bigint")
    return v.rlike(_INT_PATTERN) & num.isNotNull() & (num >= 1) & (num <= len(TOPICS))


def _topic_name(v: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in TOPICS]), v.cast("int"))


def _last(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.element_at(arr, -1))


def _topic_fields(reply: Column) -> tuple[Column, Column, Column, Column, Column]:
    """Values of the four tags, and whether one of them breaks its rule."""
    lines = F.transform(F.split(reply, "\n"), strip_ws)
    prim = _tag_values(lines, "PRIMARY:")
    conf = _tag_values(lines, "CONFIDENCE:")
    sec = F.filter(_tag_values(lines, "SECONDARY:"), lambda v: F.lower(v) != "none")
    bad = (F.exists(prim, lambda v: ~_valid_topic_number(v))
           | F.exists(sec, lambda v: ~_valid_topic_number(v))
           | F.exists(conf, lambda v: ~v.rlike(_DECIMAL_PATTERN)))
    return prim, conf, sec, _tag_values(lines, "KEYWORDS:"), bad


def states_topic(reply: Column) -> Column:
    """Whether a reply names a topic and none of its values breaks a rule, so that its topic is the model's."""
    prim, _, _, _, bad = _topic_fields(reply)
    return F.coalesce((F.size(prim) > 0) & ~bad, F.lit(False))


def parse_topic_reply(reply: Column) -> Column:
    """A struct ``primary_topic, confidence, secondary_topics, keywords`` from a tagged reply.

    Lines are split on line feeds and stripped; tags match case-sensitively and
    the last line per tag wins (a ``SECONDARY: none`` line, any case, is
    skipped).  Any tagged value that breaks its rule gives ``others, 0.5,
    NULL, []``; a NULL reply or one without ``PRIMARY:`` gives ``others, 0.0,
    NULL, NULL``.
    """
    prim, conf, sec, kw, bad = _topic_fields(reply)
    empty = F.array().cast("array<string>")
    null_list = F.lit(None).cast("array<string>")
    failed = F.struct(F.lit("others").alias("primary_topic"), F.lit(0.5).alias("confidence"),
                      null_list.alias("secondary_topics"), empty.alias("keywords"))
    missing = F.struct(F.lit("others").alias("primary_topic"), F.lit(0.0).alias("confidence"),
                       null_list.alias("secondary_topics"), null_list.alias("keywords"))
    last_kw = _last(kw)
    keywords = F.when(last_kw.isNull(), empty).otherwise(
        F.transform(F.split(last_kw, ","), strip_ws))
    parsed = F.struct(
        _topic_name(_last(prim)).alias("primary_topic"),
        F.coalesce(_last(conf).cast("double"), F.lit(0.0)).alias("confidence"),
        F.when(F.size(sec) > 0, F.array(_topic_name(_last(sec)))).alias("secondary_topics"),
        keywords.alias("keywords"))
    return (F.when(F.coalesce(bad, F.lit(False)), failed)
            .when(reply.isNull() | (F.size(prim) == 0), missing)
            .otherwise(parsed))


def parse_article_reply(reply: Column) -> Column:
    """A struct ``headline, source, author, category, text, status`` from a tagged reply.

    A tag counts only at the very start of an untrimmed line and the last line
    per tag wins.  The body is the ``ARTICLE:`` value plus every following
    line up to the next tag line, joined by line feeds and stripped.  A NULL
    reply, or an empty headline or body, gives status ``failed`` and NULL
    fields; empty source, author or category become NULL.
    """
    lines = F.split(reply, "\n")

    def is_tag(l: Column) -> Column:
        cond = None
        for t in ARTICLE_TAGS:
            c = l.startswith(t)
            cond = c if cond is None else (cond | c)
        return cond

    def last_index(tag: str) -> Column:
        idx = F.array_max(F.transform(lines, lambda l, i: F.when(l.startswith(tag), i)
                                      .otherwise(F.lit(-1))))
        return F.when(idx >= 0, idx)

    def value(tag: str) -> Column:
        i = last_index(tag)
        return F.when(i.isNotNull(),
                      strip_ws(F.substring(F.element_at(lines, i + 1), len(tag) + 1, 1 << 30)))

    a = last_index("ARTICLE:")
    after = F.filter(F.transform(lines, lambda l, i: F.when(is_tag(l) & (i > a), i)),
                     lambda x: x.isNotNull())
    end = F.coalesce(F.array_min(after), F.size(lines))
    following = F.slice(lines, a + 2, end - a - 1)
    body = F.when(a.isNotNull(), strip_ws(F.array_join(
        F.concat(F.array(value("ARTICLE:")), following), "\n")))
    headline = value("HEADLINE:")
    ok = reply.isNotNull() & (F.coalesce(headline, F.lit("")) != "") & (F.coalesce(body, F.lit("")) != "")

    def opt(tag: str) -> Column:
        v = value(tag)
        return F.when(ok & (v != ""), v)

    return F.struct(
        F.when(ok, headline).alias("headline"),
        opt("SOURCE:").alias("source"),
        opt("AUTHOR:").alias("author"),
        opt("CATEGORY:").alias("category"),
        F.when(ok, body).alias("text"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"))


# ---------------------------------------------------------------- JSON replies

PROFILE_STRINGS_REQUIRED = ["industry", "size", "country"]
METRIC_NUMBERS = ["revenue", "debt_ratio", "current_ratio", "quick_ratio", "roa", "roe",
                  "operating_margin", "ebitda_margin", "net_profit_margin", "asset_turnover"]
RATING_STRINGS_REQUIRED = ["rating", "outlook"]
RATING_FIELDS = [*RATING_STRINGS_REQUIRED, "rationale"]

JSON_FIELDS: list[tuple[str, T.DataType]] = (
    [("industry", T.StringType()), ("size", T.StringType()), ("country", T.StringType()),
     ("region", T.StringType()), ("main_product", T.StringType()), ("year_founded", T.LongType()),
     ("sector", T.StringType()), ("employee_count", T.LongType()),
     ("market_cap_category", T.StringType())]
    + [(c, T.DoubleType()) for c in METRIC_NUMBERS]
    + [("rating", T.StringType()), ("outlook", T.StringType()), ("rationale", T.StringType())])


def parse_json_reply(reply: Column, kind: Column) -> Column:
    """A struct of ``status`` and all :data:`JSON_FIELDS` from a profile, metrics or rating reply.

    Code fences are removed; what remains must be exactly one strict JSON object.
    ``malformed`` when it is not, when the reply is NULL or when the kind is unknown; ``incomplete`` when a required key is missing, NULL or
    of the wrong type (a number has to fit a double); ``rejected`` for a rating
    outside AAA..B-; else ``ok``.  Only ``ok`` replies fill fields, those of their
    kind.  Optional values of the wrong type become NULL; of a repeated key the last value counts.
    """
    text = strip_ws(F.replace(F.replace(reply, F.lit("```json"), F.lit("")), F.lit("```"), F.lit("")))
    # The parser ignores what follows the first value.  Text that goes on after its
    # object can close one of these two wrappers early, but not both.
    plain = _strict_json(F.concat(F.lit('{"reply":'), text, F.lit("}")), f"struct<{_VARIANT_FIELDS}>")
    listed = _strict_json(F.concat(F.lit('{"reply":['), text, F.lit("]}")), "array<string>")
    typed = F.transform(F.array(F.when(listed.isNotNull(), plain)), _typed_fields)
    return F.transform(typed, lambda fields: _checked_fields(fields, kind))[0]


_VARIANT_FIELDS = ", ".join(f"{key}: variant" for key, _ in JSON_FIELDS)


def _strict_json(text: Column, schema: str) -> Column:
    """The value under ``reply``, or NULL if the text isn't strict JSON of that schema."""
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(text, f"reply {schema}, broken string", options)
    return F.when(parsed["broken"].isNull(), parsed["reply"])


def _typed_fields(values: Column) -> Column:
    """All :data:`JSON_FIELDS`, NULL where missing or of the wrong type, and whether there is an object at all."""
    def field(key: str, dtype: T.DataType) -> Column:
        kind = F.schema_of_variant(values[key])
        if isinstance(dtype, T.StringType):
            return F.when(kind == "STRING", F.try_variant_get(values[key], "$", "string"))
        number = F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(values[key], "$", "double"))
        if isinstance(dtype, T.DoubleType):
            return F.when(F.abs(number) < float("inf"), number)
        return (F.when(kind == "BIGINT", F.try_variant_get(values[key], "$", "bigint"))
                .when((number % 1 == 0) & (F.abs(number) < 2.0 ** 63), number.cast("bigint")))

    return F.struct(values.isNotNull().alias("is_object"), *[field(key, dtype).alias(key) for key, dtype in JSON_FIELDS])


def _checked_fields(fields: Column, kind: Column) -> Column:
    """The status of a reply, and its fields if that is ``ok``."""
    def has(keys: list[str]) -> Column:
        return reduce(and_, [fields[key].isNotNull() for key in keys])

    complete = (F.when(kind == "profile", has(PROFILE_STRINGS_REQUIRED))
                .when(kind == "metrics", has(METRIC_NUMBERS))
                .when(kind == "rating", has(RATING_STRINGS_REQUIRED)))
    status = (F.when(~fields["is_object"] | complete.isNull(), "malformed")
              .when(~complete, "incomplete")
              .when((kind == "rating") & ~fields["rating"].isin(GENERATABLE_RATINGS), "rejected")
              .otherwise("ok"))

    def kept(key: str) -> Column:
        owner = "metrics" if key in METRIC_NUMBERS else "rating" if key in RATING_FIELDS else "profile"
        return F.when((status == "ok") & (kind == owner), fields[key]).alias(key)

    return F.struct(status.alias("status"), *[kept(key) for key, _ in JSON_FIELDS])
