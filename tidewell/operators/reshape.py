"""Counting, category mixes, wide-to-long reshaping and date spines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def category_mix(column: str, values: Sequence[str], total: str, count_name: str,
                 share_name: str, scale: int = 2) -> tuple[list[Column], dict[str, Column]]:
    """Aggregates that pivot a fixed value list into counts and shares.

    Returns ``(aggregates, derived)`` for a grouped aggregation: ``total`` counts
    every row, ``count_name.format(v)`` the rows equal to each value (an absent
    value counts 0, NULL and other values only in the total), and
    ``share_name.format(v)`` is that count over the total, rounded half-up.
    """
    aggs = [F.count(F.lit(1)).alias(total)]
    derived: dict[str, Column] = {}
    for v in values:
        n = count_name.format(v.lower())
        aggs.append(F.count_if(F.col(column) == F.lit(v)).alias(n))
        derived[share_name.format(v.lower())] = F.round(
            F.col(n).cast("decimal(20,0)") / F.col(total), scale).cast(f"decimal(18,{scale})")
    return aggs, derived


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                    name: str = "metric_name", value: str = "metric_value",
                    value_type: str = "double") -> DataFrame:
    """Wide to long: one row per id and metric, upper-case names, NULL values dropped."""
    long = df.select(*ids, *[F.col(m).cast(value_type).alias(m) for m in metrics]).unpivot(
        list(ids), list(metrics), name, value)
    return long.where(F.col(value).isNotNull()).withColumn(name, F.upper(F.col(name)))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day",
               ) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias(name))
