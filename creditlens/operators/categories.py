"""Category codes: each distinct value's position in code-point order.

:func:`category_codes` numbers the values of whole tables, however many there are:
the distinct values stay a distributed table, and one join serves all columns.

:func:`fit_categories` is for models: it gathers the values of the training
companies, like a fitted ``StringIndexer``, so that they can be saved with the
model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import with_position

CATEGORY_COLUMNS = ["industry", "size", "country", "region"]
MISSING = "UNKNOWN"


def _values(columns: list[str]) -> Column:
    """A row ``_s`` (column, value) for each of ``columns``; NULL is ``UNKNOWN``."""
    return F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(MISSING)).alias("value"))
        for c in columns])).alias("_s")


def fit_categories(companies: DataFrame, columns: list[str] | None = None) -> dict[str, list[str]]:
    """Sorted distinct values (NULL as ``UNKNOWN``) of each category column."""
    cols = columns or CATEGORY_COLUMNS
    stacked = companies.select(_values(cols)).select("_s.*").distinct()
    values: dict[str, list[str]] = {c: [] for c in cols}
    for row in stacked.collect():
        values[row["column"]].append(row["value"])
    return {c: sorted(v) for c, v in values.items()}


def apply_categories(df: DataFrame, fitted: dict[str, list[str]], unseen: str = "error",
                     suffix: str = "_code") -> DataFrame:
    """Add ``<column>_code`` for each fitted column.

    ``unseen`` decides what happens to a value not seen when fitting:
    ``"error"`` fails the job, ``"keep"`` gives it the extra code
    ``len(values)``.
    """
    spark = df.sparkSession
    out = df
    for c, vals in fitted.items():
        lookup = spark.createDataFrame([(v, i) for i, v in enumerate(vals)],
                                       f"_v_{c} string, {c}{suffix} int")
        key = F.coalesce(F.col(c), F.lit(MISSING))
        out = out.withColumn(f"_k_{c}", key).join(
            lookup, F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left")
        code = F.col(f"{c}{suffix}")
        if unseen == "keep":
            code = F.coalesce(code, F.lit(len(vals)))
        else:
            code = F.when(code.isNull(), F.raise_error(
                F.concat(F.lit(f"unseen {c} value: "), F.col(f"_k_{c}")))).otherwise(code)
        out = out.withColumn(f"{c}{suffix}", code.cast("int")).drop(f"_k_{c}", f"_v_{c}")
    return out


def category_codes(companies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``company_id`` and ``<column>_code`` of companies with distinct ids.

    A code is the value's place among its column's distinct values in code-point order.
    """
    cols = columns or CATEGORY_COLUMNS
    values = companies.select("company_id", _values(cols)).select("company_id", "_s.*")
    placed = with_position(values.select("column", "value").distinct(), "column", "value")
    first = {r["column"]: r["first"] for r in placed.groupBy("column").agg(F.min("position").alias("first")).collect()}
    coded = values.join(placed, ["column", "value"])
    return coded.groupBy("company_id").agg(*[
        (F.max(F.when(F.col("column") == c, F.col("position"))) - first.get(c, 0)).cast("int").alias(f"{c}_code")
        for c in cols])


def encode_categories(companies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Codes of industry, size, country and region for each distinct company."""
    return category_codes(companies.dropDuplicates(["company_id"]), columns)
