"""Physical-plan properties the operators rely on at scale."""

import datetime as dt

from tidewell.operators import attach_group_metrics, join_latest, keys_not_in, version_order
from tidewell.operators.reshape import category_mix
from tidewell.plans.staging import staged


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_not_in_is_not_a_broadcast_null_aware_join(spark):
    left = spark.createDataFrame([("1",)], "k string")
    right = spark.createDataFrame([("1",)], "k string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(keys_not_in(left, right, "k"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "isNullAwareAntiJoin=true" not in plan and "BroadcastHashJoin" not in plan
    assert "LeftAnti" in plan


def test_lookup_drops_null_keys_before_ranking(spark):
    df = spark.createDataFrame([("r1",)], "referral_id string")
    lookup = spark.createDataFrame(
        [("a1", "r1", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "h")],
        "admission_id string, referral_id string, modified_date timestamp_ntz, "
        "_loaded_at timestamp_ntz, _row_hash string")
    out = join_latest(df, lookup, "referral_id", "referral_id", {"admission_id": "admission_id"},
                      version_order(tiebreak=("admission_id", "_row_hash")))
    plan = _plan(out)
    assert "isnotnull(referral_id" in plan and "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    df = staged(spark, f"{data_dir}/sf0.01", "raw_census")
    q = df.where("facility_id = 'FAC000000001'").select("census_id", "level_of_care")
    plan = _plan(q)
    assert "PushedFilters: [IsNotNull(facility_id), EqualTo(facility_id,FAC000000001)]" in plan
    assert "ReadSchema: struct<census_id:string,facility_id:string,level_of_care:string>" in plan


def test_group_metrics_aggregate_partially_before_the_shuffle(spark):
    df = spark.createDataFrame([("d", "f", "ROUTINE")], "census_date string, facility_id string, "
                                                         "level_of_care string")
    aggs, shares = category_mix("level_of_care", ["ROUTINE"], "total", "{}_n", "{}_pct")
    plan = _plan(attach_group_metrics(df, ["census_date", "facility_id"], aggs, shares))
    assert "partial_count" in plan
