import datetime as dt

from tidewell.plans.auto import auto_stage, plan_table, table_kind, mart_name


def test_table_kinds_and_names():
    assert table_kind("RAW_PATIENTS") == "dim"
    assert table_kind("RAW_FACILITIES") == "fact"
    assert table_kind("lineitem") == "dim"
    assert mart_name("raw_patients") == "patients"
    assert mart_name("prefix_raw_x") == "prefix_raw_x"


def test_plan_and_stage_messy_headers(spark):
    df = spark.createDataFrame(
        [("  p1 ", " ana ", dt.date(1950, 1, 1), 3, "x", dt.datetime(2024, 1, 1))],
        "PatID string, fName string, DOB date, BedCount int, _src string, modifyDt timestamp_ntz")
    plan = plan_table("raw_patients_seed", df)
    assert plan.key == "pat_id" and plan.time_column is None and plan.kind == "dim"
    assert plan.roles == {"pat_id": "key", "f_name": "attribute", "dob": "attribute",
                          "bed_count": "numeric", "src": "meta", "modify_dt": "attribute"}
    row = auto_stage(df, plan).first()
    assert row.asDict() == {"pat_id": "  p1 ", "f_name": "ANA", "dob": dt.date(1950, 1, 1),
                            "bed_count": 3, "src": "x", "modify_dt": dt.datetime(2024, 1, 1)}
