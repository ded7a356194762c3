import datetime as dt

from pyspark.sql import functions as F

from tidewell.operators import (
    find_orphans,
    incremental_load,
    keys_not_in,
    latest_per_key,
    merge_upsert,
    scd2_history,
    unpivot_metrics,
)
from tidewell.operators.quality import _short, key_check_counts
from tidewell.sources.tables import TableStore, read_table

T = dt.datetime


def _versions(spark, rows):
    return spark.createDataFrame(
        rows, "k string, v string, modified_date timestamp_ntz, _loaded_at timestamp_ntz, "
              "_row_hash string")


def test_latest_prefers_modified_then_loaded(spark):
    df = _versions(spark, [
        ("a", "jan1", T(2024, 1, 1), T(2024, 1, 5), "h1"),
        ("a", "jan2", T(2024, 1, 2), T(2024, 1, 3), "h2"),
        ("a", "null", None, T(2024, 2, 1), "h3"),
        ("b", "8am", T(2024, 1, 1), T(2024, 1, 1, 8), "h4"),
        ("b", "9am", T(2024, 1, 1), T(2024, 1, 1, 9), "h5"),
    ])
    got = {r.k: r.v for r in latest_per_key(df, "k").collect()}
    assert got == {"a": "jan2", "b": "9am"}


def test_latest_ignores_row_order(spark):
    rows = [(f"k{i % 7}", f"v{i}", T(2024, 1, 1 + i % 5), T(2024, 2, 1 + i % 3), f"h{i}")
            for i in range(60)]
    a = latest_per_key(_versions(spark, rows), "k").collect()
    b = latest_per_key(_versions(spark, list(reversed(rows))).repartition(5), "k").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_latest_plans_a_map_side_group_limit(spark):
    df = _versions(spark, [("a", "x", T(2024, 1, 1), T(2024, 1, 1), "h")])
    plan = latest_per_key(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_history_intervals(spark):
    df = spark.createDataFrame(
        [("p", "old", T(2024, 1, 1), T(2024, 1, 1), T(2024, 1, 2), "h1"),
         ("p", "new", T(2024, 1, 1), T(2024, 3, 1), T(2024, 3, 2), "h2")],
        "k string, v string, created_date timestamp_ntz, modified_date timestamp_ntz, "
        "_loaded_at timestamp_ntz, _row_hash string")
    h = {r.v: r for r in scd2_history(df, "k", F.col("created_date")).collect()}
    assert h["new"].version_number == 1 and h["new"].is_current and h["new"].effective_to is None
    assert h["old"].version_number == 2 and not h["old"].is_current
    assert h["old"].effective_to == h["old"].effective_from


def test_history_of_a_busy_key_matches_numbering_in_order(spark):
    schema = ("k string, n int, created_date timestamp_ntz, modified_date timestamp_ntz, "
              "_loaded_at timestamp_ntz, _row_hash string")
    start = T(2023, 1, 1)
    rows = [("busy" if i % 3 else f"k{i % 12}", i, start + dt.timedelta(hours=i),
             None if i % 50 == 7 else start + dt.timedelta(days=i * 37 % 400),
             start + dt.timedelta(days=i % 9), f"h{i:03d}") for i in range(300)]
    rows += [(None, 1000, start, start, start, "h"), (None, 1001, None, None, None, None)]
    expected = {}
    for key in {r[0] for r in rows}:
        versions = sorted((r for r in rows if r[0] == key), reverse=True,
                          key=lambda r: (r[3] or dt.datetime.min, r[4] or dt.datetime.min,
                                         r[5] or ""))
        for number, row in enumerate(versions, 1):
            expected[row[1]] = (number, versions[number - 2][2] if number > 1 else None)
    out = scd2_history(spark.createDataFrame(rows, schema), "k", "created_date").collect()
    assert {r.n: (r.version_number, r.effective_to) for r in out} == expected
    assert len(out) == len(rows)


def test_not_in_versus_anti_join(spark):
    left = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    right = spark.createDataFrame([("1",), (None,)], "k string")
    assert sorted(map(str, [r.k for r in find_orphans(left, right, "k").collect()])) == ["2", "None"]
    assert keys_not_in(left, right, "k").count() == 0
    right_no_null = spark.createDataFrame([("1",)], "k string")
    assert [r.k for r in keys_not_in(left, right_no_null, "k").collect()] == ["2"]
    empty = spark.createDataFrame([], "k string")
    assert keys_not_in(left, empty, "k").count() == 3


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int")
    delta = spark.createDataFrame([("b", 20), ("c", 30)], "k string, x int")
    once = merge_upsert(target, delta, "k")
    twice = merge_upsert(once, delta, "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("a", 1), ("b", 20), ("c", 30)]


def test_high_water_mark_and_new_column(spark):
    store = TableStore.fresh(spark, "test_incremental")
    path = store.path("marts", "f")
    first = spark.createDataFrame([("a", T(2024, 1, 1, 10))], "k string, _loaded_at timestamp_ntz")
    incremental_load(first, path, "k")
    delta = spark.createDataFrame(
        [("b", T(2024, 1, 1, 9), "x"), ("c", T(2024, 1, 1, 10), "y"),
         ("d", T(2024, 1, 1, 11), "z")], "k string, _loaded_at timestamp_ntz, extra string")
    out = incremental_load(delta, path, "k")
    rows = {r.k: r.extra for r in out.collect()}
    assert rows == {"a": None, "d": "z"}
    fresh = TableStore.fresh(spark, "test_incremental_empty").path("marts", "f")
    assert incremental_load(delta, fresh, "k").count() == 3


def test_an_empty_first_load_keeps_its_columns(spark):
    path = TableStore.fresh(spark, "test_empty").path("marts", "f")
    rows = spark.createDataFrame([("a", T(2024, 1, 1))], "k string, _loaded_at timestamp_ntz")
    assert incremental_load(rows.where("false"), path, "k").columns == rows.columns
    assert incremental_load(rows, path, "k").count() == 1


def test_failed_write_leaves_previous_snapshot(spark):
    store = TableStore.fresh(spark, "test_atomic")
    path = store.path("marts", "f")
    incremental_load(spark.createDataFrame([("a", T(2024, 1, 1))], "k string, _loaded_at timestamp_ntz"), path, "k")
    bad = spark.createDataFrame([("b", T(2024, 2, 1), "0")],
                                "k string, _loaded_at timestamp_ntz, n string")
    bad = bad.withColumn("n", F.col("n").cast("int") / F.col("n").cast("int"))
    try:
        incremental_load(bad, path, "k")
    except Exception:
        pass
    assert [r.k for r in read_table(spark, path).collect()] == ["a"]


def test_unpivot_drops_nulls_and_upper_cases(spark):
    df = spark.createDataFrame([("b1", 1.0, None)], "id string, adc double, fte double")
    rows = unpivot_metrics(df, ["id"], ["adc", "fte"]).collect()
    assert [(r.metric_name, r.metric_value) for r in rows] == [("ADC", 1.0)]


def test_long_values_are_counted_by_short_hashes(spark):
    long = "k" * 64
    rows = spark.createDataFrame([(long,), (long,), (long + "2",), ("a",), ("a",), (None,)], "k string")
    checks = key_check_counts(rows, "m", not_null=["k"], unique=["k"])
    assert {r.check_name: r.failures for r in checks.collect()} == {"not_null": 1, "unique": 2}
    sizes = rows.select(F.max(F.octet_length(_short(F.col("k"))))).first()[0]
    assert sizes == 16
