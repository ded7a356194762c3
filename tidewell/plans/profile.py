"""Profile of the raw tables before a load: missing values, distinct values, ranges, lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.sources.readers import read_raw
from tidewell.sources.schemas import RAW_SCHEMAS

SKETCH_SIZE = 14  # log2 of the buckets: a standard error under one percent


def sketch(value: Column) -> Column:
    """Sketch of the distinct values. The sign keeps empty text, which sketches skip."""
    return F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), F.lit(SKETCH_SIZE))


def _measures(field: T.StructField) -> Column:
    """The aggregates of one column. Text gets no range, as it may hold personal data."""
    value = F.col(field.name)
    is_text = isinstance(field.dataType, T.StringType)

    def bound(found: Column) -> Column:
        if is_text or isinstance(field.dataType, T.BooleanType):
            return F.lit(None).cast("string")
        text = found.cast("string")
        return F.substring(text, 1, 19) if isinstance(field.dataType, T.DatetimeType) else text

    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        (F.count_if(F.trim(value) == "") if is_text else F.lit(0).cast("long")).alias("blank_count"),
        F.hll_sketch_estimate(sketch(value)).cast("double").alias("distinct_count"),
        bound(F.min(value)).alias("min_value"), bound(F.max(value)).alias("max_value"),
        (F.max(F.length(value)) if is_text else F.lit(None).cast("int")).alias("longest_text"))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``, from one scan; an empty table has rows too."""
    measured = df.agg(F.array(*[_measures(f) for f in df.schema.fields]).alias("columns"))
    return measured.select(F.lit(name).alias("table_name"), F.inline("columns"))


def raw_tables_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every column of all raw tables, older versions and repeats included."""
    return reduce(DataFrame.unionByName,
                  [profile_table(read_raw(spark, raw_dir, t), t) for t in RAW_SCHEMAS])
