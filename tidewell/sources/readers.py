"""Readers for raw landing tables and CSV seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.sources.schemas import RAW_SCHEMAS


def table_path(raw_dir: str, table: str) -> str:
    """Location of a raw table stored as ``<raw_dir>/<table>.parquet``."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def scan_source(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet landing table with a declared schema.

    Declaring the schema skips footer-based inference and keeps the plan stable;
    Catalyst still prunes unused columns and pushes filters into the scan.
    """
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read raw table ``table`` from ``raw_dir`` with its declared schema."""
    return scan_source(spark, table_path(raw_dir, table), RAW_SCHEMAS[table])


def load_csv_seed(spark: SparkSession, path: str, headers: list[str]) -> DataFrame:
    """Load a header CSV seed, every column as text.

    Seeds are read as strings because type inference would turn identifiers
    such as ``00501`` into numbers; staging casts what needs a type. Padding is
    kept (it is cleaned in staging), an unquoted empty field is NULL and a
    quoted empty field is the empty string.
    """
    schema = ", ".join(f"`{h}` STRING" for h in headers)
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )
