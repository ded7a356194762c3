import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewell.functions import (
    clamp_rounded,
    guarded_ratio,
    hash_key,
    null_out_of_range,
    snake_case,
    standardize_zip,
)


def test_hash_key_trims_and_treats_null_as_empty(spark):
    df = spark.createDataFrame([("P001",), ("  P001 ",), (None,), ("",)], "k string")
    got = [r.h for r in df.select(hash_key("k").alias("h")).collect()]
    assert got[0] == got[1] == "df1e40051eff4bcf9b4ebc93083bfcad7f5195746b3e657de6b72bf3cb8897c3"
    assert got[2] == got[3] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_zip_repair(spark):
    vals = ["12345-6789", "501", "123456789", "n/a", None, "12345\n"]
    df = spark.createDataFrame([(v,) for v in vals], "z string")
    got = [r.z for r in df.select(standardize_zip("z").alias("z")).collect()]
    assert got == ["12345-6789", "00501", "12345", "00000", None, "12345"]


def test_amount_rules(spark):
    df = spark.createDataFrame(
        [(Decimal("100"), Decimal("-20")), (None, Decimal("5")), (Decimal("10"), None),
         (Decimal("0"), Decimal("3"))], "billed decimal(18,4), paid decimal(18,4)")
    rows = df.select(clamp_rounded("paid", 2).alias("p"),
                     guarded_ratio("paid", "billed").alias("r")).collect()
    assert [(r.p, r.r) for r in rows] == [
        (Decimal("0.00"), Decimal("-0.20")), (Decimal("5.00"), Decimal("0.00")),
        (None, None), (Decimal("3.00"), Decimal("0.00"))]


def test_half_up_share(spark):
    df = spark.createDataFrame([(Decimal("29"), Decimal("200"))], "n decimal(18,4), d decimal(18,4)")
    assert df.select(guarded_ratio("n", "d").alias("r")).first().r == Decimal("0.15")


def test_mileage_range(spark):
    vals = [Decimal("-1"), Decimal("500"), Decimal("500.04"), None, Decimal("12.35")]
    df = spark.createDataFrame([(v,) for v in vals], "m decimal(18,4)")
    got = [r.m for r in df.select(null_out_of_range("m", 0, 500, 1).alias("m")).collect()]
    assert got == [None, Decimal("500.0"), None, None, Decimal("12.4")]


def test_snake_case():
    assert snake_case("PatID") == "pat_id"
    assert snake_case("AttendPhysNPI") == "attend_phys_npi"
    assert snake_case("IPU_Beds") == "ipu_beds"
    assert snake_case("_loaded_at") == "loaded_at"
    assert snake_case("NPIName") == "npi_name"
    assert snake_case("ssn4") == "ssn4"
    assert snake_case("Payer Name (Primary)") == "payer_name_primary"


def test_no_python_in_expressions(spark):
    df = spark.range(3).select(hash_key(F.col("id")).alias("h"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
