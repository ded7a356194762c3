"""Data checks. A check returns the offending rows and passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.reshape import group_count

CHECK_COLUMNS = ["model", "column_name", "check_name", "failures"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value found on more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each value outside ``values``, with its row count; NULL passes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"))


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent.field``."""
    right = parent.select(F.col(field).alias("_parent_key"))
    return (df.where(F.col(column).isNotNull())
              .join(right, F.col(column) == right["_parent_key"], "left_anti"))


def _short(text: Column) -> Column:
    """At most 16 bytes that stand for ``text``."""
    return F.when(F.octet_length(text) > 16, F.unhex(F.md5(text))).otherwise(text.cast("binary"))


def key_check_counts(df: DataFrame, model: str, not_null: Sequence[str] = (),
                     unique: Sequence[str] = ()) -> DataFrame:
    """Failure counts of not-null and unique rules on one table, zeros included.

    All rules of a table share one scan and one shuffle: every row emits one
    ``(column, value)`` pair per checked column and a grouped count with a
    map-side partial step follows. Unique columns emit their value, those of more
    than 16 bytes as a 128-bit hash; not-null-only columns emit just "set" or NULL, so they
    add at most two groups each. A hot value is combined before the shuffle.
    """
    cols = list(dict.fromkeys([*unique, *not_null]))
    if not cols:
        return df.sparkSession.createDataFrame([], "model string, column_name string, "
                                                   "check_name string, failures bigint")
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      (_short(F.col(c).cast("string")) if c in unique
                       else F.when(F.col(c).isNotNull(), F.lit("").cast("binary"))).alias("value"))
             for c in cols]
    counts = group_count(df.select(F.inline(F.array(*pairs))), ["column_name", "value"], "n")
    of = F.col("column_name")
    nulls = F.when(F.col("value").isNull(), F.col("n"))
    repeated = F.col("value").isNotNull() & (F.col("n") > 1)
    rules = ([(c, "not_null", F.sum(F.when(of == c, nulls))) for c in not_null]
             + [(c, "unique", F.count_if((of == c) & repeated)) for c in unique])
    totals = counts.agg(*[F.coalesce(failed, F.lit(0)).cast("bigint").alias(f"_{i}")
                          for i, (_, _, failed) in enumerate(rules)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                 F.lit(check).alias("check_name"), F.col(f"_{i}").alias("failures"))
        for i, (column, check, _) in enumerate(rules)])))
