"""Declared schemas of the source tables, typed loaders and CSV round trips.

Every loader binds columns by name (never by position), casts them to the
declared types, keeps extra columns, and fails before reading any rows when a
required column is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I, DT, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                      T.DateType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


METRIC_VALUE_COLUMNS = [
    "revenue", "debt_ratio", "current_ratio", "quick_ratio", "roa", "roe",
    "operating_margin", "ebitda_margin", "net_profit_margin", "asset_turnover",
]

SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        ("company_id", S), ("industry", S), ("size", S), ("country", S), ("region", S),
        ("main_product", S), ("year_founded", L), ("sector", S), ("employee_count", L),
        ("market_cap_category", S)),
    "news_articles": _schema(
        ("article_id", S), ("company_id", S), ("date", DT), ("headline", S), ("text", S),
        ("source", S), ("author", S), ("category", S), ("url", S), ("word_count", L),
        ("publish_time", TS)),
    "financial_metrics": _schema(
        ("company_id", S), ("date", DT), *[(c, D) for c in METRIC_VALUE_COLUMNS]),
    "credit_ratings": _schema(
        ("action_id", L), ("company_id", S), ("date", DT), ("rating", S), ("outlook", S),
        ("rationale", S), ("previous_rating", S), ("review_type", S)),
    "industry_adjustments": _schema(
        ("entry_no", L), ("industry", S), ("adjustment_factor", D)),
    "market_conditions": _schema(("indicator", S), ("value", D)),
    "topic_replies": _schema(
        ("request_id", L), ("article_id", S), ("reply", S), ("attempts", I), ("error", S),
        ("replied_at", TS)),
    "generation_replies": _schema(
        ("request_id", L), ("kind", S), ("company_id", S), ("reply", S), ("attempts", I),
        ("error", S)),
    "sentiment_logits": _schema(
        ("article_id", S), ("logit_negative", D), ("logit_neutral", D), ("logit_positive", D)),
    "rating_predictions": _schema(
        ("prediction_id", L), ("company_id", S), ("predicted_rating", S),
        ("model_version", S), ("scored_at", TS)),
    "market_history": _schema(("reading_id", L), ("indicator", S), ("date", DT), ("value", D)),
}

# Columns a loader insists on; anything else is optional and kept if present.
REQUIRED: dict[str, list[str]] = {
    "news_articles": ["article_id", "company_id", "text", "date"],
    "companies": ["company_id", "industry", "size", "country"],
    "credit_ratings": ["company_id", "rating", "date"],
    "financial_metrics": ["company_id", "date", "revenue", "debt_ratio", "current_ratio"],
    "industry_adjustments": ["industry", "adjustment_factor"],
    "market_conditions": ["indicator", "value"],
    "market_history": ["indicator", "date", "value"],
}


def require_columns(df: DataFrame, required: list[str], table: str) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required columns {missing}")


def bind_schema(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Select declared columns by name and cast them; extra columns follow unchanged.

    A declared column absent from ``df`` is added as a typed NULL column.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet source table from folder ``base``, typed by its declared schema.

    Required columns are checked against the file's own schema before any
    rows are read.
    """
    raw = spark.read.parquet(table_path(base, name))
    if name in REQUIRED:
        require_columns(raw, REQUIRED[name], name)
    if name in SCHEMAS:
        return bind_schema(raw, SCHEMAS[name])
    return raw


def load_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A source table from headed CSV files, typed like its Parquet form.

    Columns bind by their names in the header, in any order; extra ones stay as text.
    A value that doesn't fit its column's type is an error.
    """
    raw = spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False).csv(path)
    require_columns(raw, REQUIRED.get(name, []), name)
    return bind_schema(raw, SCHEMAS[name])


def load_news(spark: SparkSession, base: str) -> DataFrame:
    """Every stored article, typed; repeats and values kept as stored."""
    return read_table(spark, base, "news_articles")


def load_companies(spark: SparkSession, base: str) -> DataFrame:
    """Every stored company profile, typed."""
    return read_table(spark, base, "companies")


def load_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every stored rating action, typed."""
    return read_table(spark, base, "credit_ratings")


def load_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every stored quarterly metrics row, typed."""
    return read_table(spark, base, "financial_metrics")


# CSV options that make text round-trip exactly: quote every field, keep
# leading and trailing white space, allow newlines inside quoted values, keep
# microseconds on timestamps, and never turn words such as NA into NULL.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as headed CSV files into ``folder``; returns the folder."""
    writer = df.write.mode(mode)
    for key, value in _CSV_OPTIONS.items():
        if key in ("multiLine", "mode"):
            continue
        writer = writer.option(key, value)
    writer.csv(folder)
    return folder


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by :func:`write_csv` with a declared schema.

    The header is checked against the schema so that columns bind by name.
    """
    header = spark.read.option("header", "true").option("multiLine", "true") \
        .option("escape", '"').csv(folder).columns
    require_columns_list = [f.name for f in schema.fields]
    if sorted(header) != sorted(require_columns_list):
        raise ValueError(f"CSV header {header} does not match schema {require_columns_list}")
    ordered = T.StructType([schema[name] for name in header])
    reader = spark.read.schema(ordered)
    for key, value in _CSV_OPTIONS.items():
        if key in ("quoteAll",):
            continue
        reader = reader.option(key, value)
    return reader.csv(folder).select(*[f.name for f in schema.fields])
