"""Generating issuer data with a user-supplied language model.

Each request is a row: a prompt built with column expressions, a reply from
:func:`complete_prompts`, and a parse step that marks failed rows instead of
inventing values.  Every table is generated once and written once, so the
saved tables agree with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.replies import JSON_FIELDS, METRIC_NUMBERS, parse_article_reply, parse_json_reply
from ..functions.scale import GENERATABLE_RATINGS, OUTLOOKS
from ..operators.combine import rating_context, table_summary
from ..operators.generation import COMPLETED_COLUMNS, completion_columns
from ..operators.metrics import coverage_ratios
from ..session import ship_package
from ..sources.tables import read_csv, write_csv
from .calls import BackendFactory, complete_prompts, linear_wait

# Focus areas and tones an article request is written around.
FOCUS_AREAS = ["bond issue or refinancing", "covenant breach", "cash flow warning", "supplier dispute",
               "plant closure", "tender won", "dividend decision", "auditor's remarks"]
TONES = ["factual", "worried", "confident"]

PROFILE_FIELDS = ["industry", "size", "country", "region", "main_product", "year_founded", "sector",
                  "employee_count", "market_cap_category"]


def _complete(df: DataFrame, backend_factory: BackendFactory, partitions: int | None,
              pause: float) -> DataFrame:
    return complete_prompts(df, backend_factory, "prompt", max_attempts=3, wait=linear_wait(1.0),
                            pause=pause, partitions=partitions, strip=True)


def _json_columns(kind_fields: list[str]) -> list:
    return [F.col(f"_p.{name}").alias(name) for name, _ in JSON_FIELDS if name in kind_fields]


def generate_profiles(ids: DataFrame, backend_factory: BackendFactory,
                      partitions: int | None = None, pause: float = 0.0) -> DataFrame:
    """Ask for nine profile fields per ``company_id``; returns parsed fields and ``status``."""
    ship_package(ids.sparkSession)
    prompt = F.concat(
        F.lit("Invent a plausible profile for the company with id "), F.col("company_id"),
        F.lit(". Reply with one JSON object only, with keys industry, size (small, medium or "
              "large), country, region, main_product, year_founded (integer), sector, "
              "employee_count (integer) and market_cap_category."))
    asked = _complete(ids.select("company_id").distinct().withColumn("prompt", prompt),
                      backend_factory, partitions, pause)
    parsed = asked.withColumn("_p", parse_json_reply(F.col("reply"), F.lit("profile")))
    return parsed.select("company_id", *_json_columns(PROFILE_FIELDS), F.col("_p.status"),
                         "attempts", "error")


def article_requests(companies: DataFrame, per_company: int, focus_areas: list[str] = FOCUS_AREAS,
                     tone_choices: list[str] = TONES) -> DataFrame:
    """``per_company`` requests per company, each with a hash-chosen focus area and tone."""
    ids = companies.select("company_id").distinct()
    rows = ids.select("company_id", F.explode(F.sequence(F.lit(1), F.lit(per_company))).alias("n"))
    focus = F.array(*[F.lit(x) for x in focus_areas])
    tones = F.array(*[F.lit(x) for x in tone_choices])
    # Masking the sign bit keeps hashes non-negative without abs() overflowing.
    pick = F.xxhash64("company_id", "n").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return rows.withColumns({
        "request_id": F.xxhash64(F.lit("article"), "company_id", "n")
        .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)),
        "focus_area": F.element_at(focus, (pick % len(focus_areas) + 1).cast("int")),
        "tone": F.element_at(tones, ((pick / len(focus_areas)).cast("bigint") % len(tone_choices) + 1)
                             .cast("int")),
    })


def generate_articles(companies: DataFrame, backend_factory: BackendFactory, per_company: int = 5,
                      run_date: dt.date = dt.date(2026, 9, 30), partitions: int | None = None,
                      pause: float = 0.0, default_source: str = "Newswire",
                      default_category: str = "Corporate News", focus_areas: list[str] = FOCUS_AREAS,
                      tone_choices: list[str] = TONES) -> DataFrame:
    """Ask for ``per_company`` articles per company and parse them.

    Returns completed articles (id, date, URL, word count) for parsed
    replies plus ``status``; failed rows keep their request and company
    with NULL fields.
    """
    req = article_requests(companies, per_company, focus_areas, tone_choices)
    prompt = F.concat(
        F.lit("HEADLINE:\nSOURCE:\nAUTHOR:\nCATEGORY:\nARTICLE:\n\nFill in this form for an invented press "
              "report. Each of the first four takes the rest of its line; the report itself follows the last "
              "and may run over several paragraphs. Issuer: "), F.col("company_id"),
        F.lit(". Event: "), F.col("focus_area"), F.lit(". Voice: "), F.col("tone"), F.lit("."))
    asked = _complete(req.withColumn("prompt", prompt), backend_factory, partitions, pause)
    parsed = asked.select("request_id", "company_id", "focus_area", "tone",
                          parse_article_reply(F.col("reply")).alias("_p"), "attempts", "error") \
        .select("request_id", "company_id", "focus_area", "tone", "_p.*", "attempts", "error")
    # Completed in the same projection: a join back to the parsed rows would send every
    # request to the model a second time.
    ok = F.col("status") == "ok"
    filled = {name: F.when(ok, expr) for name, expr in
              completion_columns(run_date, default_source, default_category).items()}
    out = parsed.withColumns(filled)
    return out.select("request_id", "company_id", "focus_area", "tone", "status", "attempts",
                      "error", *[c for c in COMPLETED_COLUMNS if c not in ("request_id",
                                                                            "company_id")])


def generate_metrics(profiles: DataFrame, backend_factory: BackendFactory,
                     partitions: int | None = None, pause: float = 0.0) -> DataFrame:
    """Ask for ten financial metrics per company given its size and industry, then
    add the floored coverage ratio and debt-to-equity."""
    ship_package(profiles.sparkSession)
    prompt = F.concat(
        F.lit("Give realistic financial metrics for a "), F.coalesce("size", F.lit("unknown-size")),
        F.lit(" company in the "), F.coalesce("industry", F.lit("unknown")),
        F.lit(" industry. Reply with one JSON object only, numbers only, with keys "
              + ", ".join(METRIC_NUMBERS) + " (revenue in millions)."))
    # One request per company even when the profile table repeats rows.
    rows = profiles.select("company_id", "size", "industry").dropDuplicates(["company_id"])
    asked = _complete(rows.withColumn("prompt", prompt), backend_factory, partitions, pause)
    parsed = asked.withColumn("_p", parse_json_reply(F.col("reply"), F.lit("metrics")))
    out = parsed.select("company_id", *_json_columns(METRIC_NUMBERS), F.col("_p.status"),
                        "attempts", "error")
    return coverage_ratios(out)


def generate_ratings(metrics: DataFrame, companies: DataFrame, backend_factory: BackendFactory,
                     partitions: int | None = None, pause: float = 0.0) -> DataFrame:
    """Ask for a rating, outlook and rationale per company from its newest metrics.

    Ratings outside AAA..B- are rejected (status ``rejected``)."""
    ship_package(metrics.sparkSession)
    ctx = rating_context(metrics, companies)

    # Only known figures are listed, under their column names.
    facts = ["industry", "size", "revenue", "debt_ratio", "interest_coverage", "roe", "operating_margin"]
    known = F.to_json(F.struct(*facts))
    prompt = F.concat(
        F.lit("Choose a credit rating and outlook for the issuer with these accounts, given as JSON: "), known,
        F.lit('\nAnswer with a JSON object {"rating": ..., "outlook": ..., "rationale": ...} and nothing else. '
              "Allowed ratings: " + " ".join(GENERATABLE_RATINGS) + ". Allowed outlooks: " + " ".join(OUTLOOKS)
              + ". The rationale is one sentence."))
    asked = _complete(ctx.withColumn("prompt", prompt), backend_factory, partitions, pause)
    parsed = asked.withColumn("_p", parse_json_reply(F.col("reply"), F.lit("rating")))
    return parsed.select("company_id", "date", *_json_columns(["rating", "outlook", "rationale"]),
                         F.col("_p.status"), "attempts", "error")


def _save(df: DataFrame, path: str, fmt: str) -> DataFrame:
    """Write ``df`` once to ``path`` (which must not exist yet) and return the saved rows."""
    if fmt == "csv":
        write_csv(df, path)
        return read_csv(df.sparkSession, path, df.schema)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def generate_dataset(ids: DataFrame, backend_factory: BackendFactory, folder: str,
                     per_company: int = 5, run_date: dt.date = dt.date(2026, 9, 30),
                     partitions: int | None = None, fmt: str = "csv") -> DataFrame:
    """Generate profiles, articles, metrics and ratings once each, write the four
    tables under ``folder`` (headed CSV by default, or ``fmt="parquet"``) and
    return their summary.

    Each table is written before the next step reads it, so every model call
    happens once per request and later steps see exactly the saved rows.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unknown format {fmt!r}")
    profiles = _save(generate_profiles(ids, backend_factory, partitions),
                     f"{folder}/companies", fmt)
    good_profiles = profiles.filter(F.col("status") == "ok")
    articles = _save(generate_articles(good_profiles, backend_factory, per_company, run_date,
                                       partitions), f"{folder}/news_articles", fmt)
    metrics = _save(generate_metrics(good_profiles, backend_factory, partitions)
                    .withColumn("date", F.lit(run_date).cast("date")),
                    f"{folder}/financial_metrics", fmt)
    ratings = _save(generate_ratings(metrics.filter(F.col("status") == "ok"), good_profiles,
                                     backend_factory, partitions), f"{folder}/credit_ratings", fmt)
    saved = {"companies": profiles, "news_articles": articles, "financial_metrics": metrics,
             "credit_ratings": ratings}
    frames = [table_summary(df, name) for name, df in saved.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
