"""Comparison helpers: run reference SQL in DuckDB and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["companies", "news_articles", "financial_metrics", "credit_ratings",
          "industry_adjustments", "market_conditions", "topic_replies", "generation_replies",
          "sentiment_logits", "rating_predictions", "market_history"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def sql_rows(folder: str, sql: str, columns: list[str]) -> list:
    con = duck(folder)
    df = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    idx = [names.index(c) for c in columns]
    return normalise([tuple(r[i] for i in idx) for r in df])


def spark_rows(df, columns: list[str]) -> list:
    return normalise([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])
