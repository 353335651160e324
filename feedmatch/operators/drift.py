"""Which field of a table changed: how every column is filled, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField) -> Column:
    """The value as text, equal exactly where the values are: there is one zero and one NaN."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return value.cast("string").alias(field.name)


def column_profile(rows: DataFrame, day: Column, columns: list[str]) -> DataFrame:
    """Per column and day (NULL is a day of its own): rows, nulls, null_rate, distinct_values, and
    top_rows, the rows with the most frequent value.

    Equal values are counted within each task first, so a value that fills a column travels
    as a few rows.
    """
    fields = [rows.schema[c] for c in columns]
    names = [f"_{i}" for i in range(len(columns))]  # unpivoted names, apart from "day"
    texts = rows.select(day.alias("day"), *[_as_text(f).alias(n) for f, n in zip(fields, names)])
    values = texts.unpivot("day", names, "_name", "_value").groupBy("_name", "day", "_value").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.when(F.col("_value").isNotNull(), F.col("_n"))
    days = values.groupBy("_name", "day").agg(
        F.sum("_n").alias("rows"), F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count("_value").alias("distinct_values"), F.coalesce(F.max(filled), F.lit(0)).alias("top_rows"))
    named = F.element_at(F.array(*map(F.lit, columns)), F.substring("_name", 2, 9).cast("int") + 1)
    return days.select(named.alias("column_name"), "day", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_rate"),
                       "distinct_values", "top_rows")
