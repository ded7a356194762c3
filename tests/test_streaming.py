"""Stream loads equal a batch load over the same rows, across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from tidewell.operators import merge
from tidewell.operators.merge import incremental_load
from tidewell.plans.warehouse import INTERMEDIATE, Warehouse
from tidewell.sources import tables
from tidewell.streaming import stream_fact, stream_patient_history
from tidewell.streaming.visits import stream_overdue_visits
from tidewell.sources.schemas import RAW_SCHEMAS, raw_columns

T = dt.datetime


def _census(spark, rows):
    cols = raw_columns("raw_census")
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["raw_census"])


def test_stream_keeps_greatest_version_whatever_the_arrival_order(spark):
    wh = Warehouse.fresh(spark, "test_stream")
    folder = wh.store.path("landing", "raw_census")
    newer = {"census_id": "C1", "level_of_care": "GIP", "modified_date": T(2024, 3, 1),
             "_loaded_at": T(2024, 3, 2), "_row_hash": "b", "_source_file": "x"}
    older = {"census_id": "C1", "level_of_care": "ROUTINE", "modified_date": T(2024, 1, 1),
             "_loaded_at": T(2024, 4, 1), "_row_hash": "a", "_source_file": "y"}
    other = {"census_id": "C2", "level_of_care": None, "modified_date": None,
             "_loaded_at": T(2024, 1, 1), "_row_hash": "c", "_source_file": "z"}
    _census(spark, [newer, other]).write.mode("append").parquet(folder)
    first = stream_fact(wh, "fact_census", "raw_census", folder)
    assert {r.census_id: r.level_of_care for r in first.collect()} == {"C1": "GIP", "C2": None}
    _census(spark, [older, other]).write.mode("append").parquet(folder)
    second = stream_fact(wh, "fact_census", "raw_census", folder)
    rows = {r.census_id: r for r in second.collect()}
    assert rows["C1"].level_of_care == "GIP" and len(rows) == 2
    assert second.where(F.col("pk_census").isNull()).count() == 0


def test_stream_history_renumbers_on_late_versions(spark):
    wh = Warehouse.fresh(spark, "test_stream_history")
    folder = wh.store.path("landing", "raw_patients")
    cols = raw_columns("raw_patients")

    def pats(rows):
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                     RAW_SCHEMAS["raw_patients"])

    v2 = {"patient_id": "P1", "status": "b", "created_date": T(2024, 1, 1),
          "modified_date": T(2024, 2, 1), "_loaded_at": T(2024, 2, 2), "_row_hash": "2"}
    v1 = {"patient_id": "P1", "status": "a", "created_date": T(2024, 1, 1),
          "modified_date": T(2024, 1, 1), "_loaded_at": T(2024, 3, 1), "_row_hash": "1"}
    pats([v2]).write.mode("append").parquet(folder)
    stream_patient_history(wh, folder)
    pats([v1]).write.mode("append").parquet(folder)
    h = {r.status: r for r in stream_patient_history(wh, folder).collect()}
    assert h["B"].version_number == 1 and h["B"].is_current
    assert h["A"].version_number == 2 and h["A"].effective_to == T(2024, 1, 1)


def _row(key, **values):
    return {"census_id": key, "modified_date": T(2024, 1, 1), "_loaded_at": T(2024, 1, 2),
            "_row_hash": key, "_source_file": "x", **values}


def test_stream_keeps_what_a_batch_load_stored(spark):
    wh = Warehouse.fresh(spark, "test_backfill")
    wh.load_fact("fact_census", {"raw_census": _census(spark, [_row("C1"), _row("C2")])})
    folder = wh.store.path("landing", "raw_census")
    _census(spark, [_row("C3"), _row("C2", level_of_care="GIP")]).write.parquet(folder)
    out = {r.census_id: r.level_of_care
           for r in stream_fact(wh, "fact_census", "raw_census", folder).collect()}
    assert out == {"C1": None, "C2": "GIP", "C3": None}


def test_a_late_older_version_does_not_replace_a_batch_loaded_row(spark):
    wh = Warehouse.fresh(spark, "test_older")
    newer = _row("C1", level_of_care="GIP") | {"modified_date": T(2024, 3, 1)}
    wh.load_fact("fact_census", {"raw_census": _census(spark, [newer])})
    folder = wh.store.path("landing", "raw_census")
    older = _row("C1", level_of_care="ROUTINE") | {"_loaded_at": T(2024, 5, 1)}
    undated = _row("C1", level_of_care="RESPITE") | {"modified_date": None, "_loaded_at": T(2024, 6, 1)}
    _census(spark, [older, undated, _row("C2")]).write.parquet(folder)
    out = stream_fact(wh, "fact_census", "raw_census", folder)
    assert "modified_date" not in out.columns
    assert {r.census_id: r.level_of_care for r in out.collect()} == {"C1": "GIP", "C2": None}


def test_loading_a_fact_leaves_the_intermediate_table_alone(spark):
    wh = Warehouse.fresh(spark, "test_inputs")
    raws = {"raw_census": _census(spark, [_row("C1", facility_id="F", census_date=None)])}
    wh.write_intermediate(INTERMEDIATE["int_census_deduplicated"], wh.staged(raws))
    before = wh.table("intermediate", "int_census_deduplicated").columns
    wh.load_fact("fact_census", raws)
    assert wh.table("intermediate", "int_census_deduplicated").columns == before


def test_rows_without_a_time_are_loaded_on_later_runs(spark):
    wh = Warehouse.fresh(spark, "test_null_time")
    path, schema = wh.store.path("marts", "t"), "k string, at timestamp_ntz"
    incremental_load(spark.createDataFrame([("a", T(2024, 1, 1))], schema), path, "k", ts="at")
    out = incremental_load(spark.createDataFrame([("b", None), ("c", T(2023, 1, 1))], schema),
                           path, "k", ts="at")
    assert {r.k for r in out.collect()} == {"a", "b"}


def _months(spark, path):
    """Files of each month's partition of the stored table."""
    found = {}
    for row in spark.read.parquet(tables.newest_copy(spark, path)).select(
            tables.PART, F.input_file_name().alias("file")).distinct().collect():
        found.setdefault(row[0], set()).add(row[1])
    return found


def test_loads_and_streams_rewrite_only_the_months_of_their_keys(spark):
    wh = Warehouse.fresh(spark, "test_months")
    path = wh.store.path("marts", "fact_census")
    old = [_row(f"C{i}", _loaded_at=T(2023, 1 + i % 3, 1)) for i in range(20)]
    wh.load_fact("fact_census", {"raw_census": _census(spark, old)})
    before = _months(spark, path)
    late = T(2024, 2, 1)
    changed = _row("C1", level_of_care="GIP") | {"modified_date": late, "_loaded_at": late}
    raws = {"raw_census": _census(spark, [*old, changed, _row("C20", _loaded_at=late)])}
    wh.load_fact("fact_census", raws)
    after = _months(spark, path)
    assert set(before) == {202301, 202302, 202303} and set(after) == {*before, 202402}
    assert [m for m in before if before[m] != after[m]] == [202302]
    wh.load_fact("fact_census", raws)
    assert _months(spark, path) == after

    folder = wh.store.path("landing", "raw_census")
    newest = _row("C1", level_of_care="RESPITE") | {"modified_date": T(2024, 3, 1)}
    _census(spark, [newest, _row("C30")]).coalesce(1).write.parquet(folder)
    out = stream_fact(wh, "fact_census", "raw_census", folder)
    rows = {r.census_id: r.level_of_care for r in out.collect()}
    assert len(rows) == out.count() == 22 and rows["C1"] == "RESPITE" and rows["C2"] is None
    assert [m for m in after if after[m] != _months(spark, path)[m]] == [202302]


def test_an_interrupted_load_is_ended_by_the_next(spark, monkeypatch):
    path = Warehouse.fresh(spark, "test_interrupted").store.path("marts", "t")
    schema = "k string, _loaded_at timestamp_ntz"
    first = spark.createDataFrame([("a", T(2024, 1, 1)), ("b", T(2024, 2, 1))], schema)
    incremental_load(first, path, "k")
    more = spark.createDataFrame([("c", T(2024, 1, 5)), ("a", T(2024, 3, 1)), ("d", T(2024, 4, 1))],
                                 schema)

    def stop(spark, aside, copy):
        """Moves in the last month only, as if the session had died after it."""
        part = spark.read.parquet(aside).where(F.col(tables.PART) == 202404)
        tables._write(part, copy, "overwrite")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_move", stop)
        try:
            incremental_load(more, path, "k")
        except KeyboardInterrupt:
            pass
    assert {r.k for r in tables.read_table(spark, path).collect()} == {"a", "b", "d"}
    out = {r.k: r._loaded_at for r in incremental_load(more, path, "k").collect()}
    assert out == {"a": T(2024, 3, 1), "b": T(2024, 2, 1), "d": T(2024, 4, 1)}
    again = spark.createDataFrame([("a", T(2024, 5, 1))], schema)
    incremental_load(again, path, "k")
    assert {r.k: r._loaded_at for r in incremental_load(more, path, "k").collect()} == {
        **out, "a": T(2024, 5, 1)}


def test_a_history_stream_continues_a_batch_load_with_its_rows_only(spark):
    wh = Warehouse.fresh(spark, "test_history_backfill")
    cols = raw_columns("raw_patients")

    def patients(*rows):
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                     RAW_SCHEMAS["raw_patients"])

    def version(patient, month):
        return {"patient_id": patient, "status": str(month), "modified_date": T(2024, month, 1),
                "_loaded_at": T(2024, month, 2), "_row_hash": str(month)}

    raws = {"raw_patients": patients(version("P1", 1), version("P2", 1))}
    wh.build_dim("dim_patients", raws)
    folder = wh.store.path("landing", "raw_patients")
    patients(version("P1", 2)).write.parquet(folder)
    try:
        stream_patient_history(wh, folder)
        raise AssertionError("started without the versions of the stored history")
    except ValueError:
        pass
    out = stream_patient_history(wh, folder, backfill=raws["raw_patients"]).collect()
    assert sorted((r.patient_id, r.version_number, r.status) for r in out) == [
        ("P1", 1, "2"), ("P1", 2, "1"), ("P2", 1, "1")]


def test_full_refresh_recovers_rows_below_the_mark(spark):
    wh = Warehouse.fresh(spark, "test_refresh")
    wh.load_fact("fact_census", {"raw_census": _census(spark, [_row("C1")])})
    both = {"raw_census": _census(spark, [_row("C1"), _row("C2")])}
    assert wh.load_fact("fact_census", both).count() == 1
    assert wh.load_fact("fact_census", both, full_refresh=True).count() == 2


def test_deltas_keep_rows_without_a_key_and_columns_they_lack(spark):
    path = Warehouse.fresh(spark, "test_odd_deltas").store.path("marts", "t")
    schema = "k string, at timestamp_ntz, x int"
    incremental_load(spark.createDataFrame([("a", T(2024, 1, 1), 1), (None, T(2024, 1, 1), 2)],
                                           schema), path, "k", ts="at")
    incremental_load(spark.createDataFrame([(None, T(2024, 1, 2), 3)], schema), path, "k", ts="at")
    out = incremental_load(spark.createDataFrame([("a", T(2024, 1, 3)), (None, T(2024, 1, 3))],
                                                 "k string, at timestamp_ntz"), path, "k", ts="at")
    assert sorted((r.k or "", r.x or 0) for r in out.collect()) == [
        ("", 0), ("", 2), ("", 3), ("a", 1)]


def test_a_fact_stream_remembers_keys_in_the_fact_alone(spark):
    wh = Warehouse.fresh(spark, "test_no_state")
    folder = wh.store.path("landing", "raw_census")
    _census(spark, [_row("C1"), _row("C1")]).write.parquet(folder)
    assert stream_fact(wh, "fact_census", "raw_census", folder).count() == 1
    assert not tables._exists(spark, wh.store.path("checkpoints", "fact_census") + "/state")


def test_overdue_visits_follow_moves_and_restarts_without_a_state_per_visit(spark):
    wh = Warehouse.fresh(spark, "test_overdue")
    folder, cols = wh.store.path("landing", "raw_visits"), raw_columns("raw_visits")

    def land(*rows):
        full = [{"visit_status": " scheduled", "_row_hash": str(r), **r} for r in rows]
        spark.createDataFrame([tuple(r.get(c) for c in cols) for r in full],
                              RAW_SCHEMAS["raw_visits"]).coalesce(1).write.mode("append").parquet(folder)
        out = stream_overdue_visits(wh, folder)
        return sorted((r.visit_id, r.visit_date.day) for r in out.collect())

    def visit(key, day, landed, **values):
        return {"visit_id": key, "visit_date": dt.date(2024, 1, day), "modified_date": landed,
                "_loaded_at": landed, **values}

    first = [visit("A", 2, T(2024, 1, 1)), visit("B", 2, T(2024, 1, 1)), visit("C", 2, T(2024, 1, 1))]
    assert land(*first) == []
    done = visit("B", 2, T(2024, 1, 3), visit_status="COMPLETED")
    assert land(done, visit("C", 5, T(2024, 1, 4))) == []
    assert land(visit("D", 30, T(2024, 1, 9))) == [("A", 2)]
    assert land(visit("A", 2, T(2024, 1, 12), visit_status="COMPLETED")) == [("A", 2), ("C", 5)]
    assert not tables._exists(spark, wh.store.path("checkpoints", "overdue_visits") + "/state")


def test_a_load_writes_its_rows_once_and_sets_replaced_months_aside(spark):
    path = Warehouse.fresh(spark, "test_renamed").store.path("marts", "t")
    schema = "k string, _loaded_at timestamp_ntz"
    incremental_load(spark.createDataFrame([("a", T(2024, 1, 1))], schema), path, "k")
    before = _months(spark, path)[202401]
    out = incremental_load(spark.createDataFrame([("a", T(2024, 2, 1))], schema), path, "k")
    assert [r._loaded_at for r in out.collect()] == [T(2024, 2, 1)]
    aside = tables._folders(spark, f"{path}/replaced")
    kept = spark.read.parquet(f"{path}/replaced/{aside[0]}").inputFiles()
    assert {f.rsplit("/", 1)[1] for f in kept} == {f.rsplit("/", 1)[1] for f in before}


def test_stored_tables_shorten_hexadecimal_text(spark):
    path = Warehouse.fresh(spark, "test_codec").store.path("marts", "t")
    tables.write_table(spark.range(3).select(F.sha2(F.col("id").cast("string"), 256)), path)
    files = tables.read_table(spark, path).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") or f.endswith(".zst.parquet") for f in files)


def test_a_merge_of_few_keys_does_not_shuffle_the_stored_table(spark, monkeypatch):
    schema, plans = "k string, _loaded_at timestamp_ntz, x int", []
    stored = [("a", T(2024, 1, 1), 1), ("b", T(2024, 1, 2), 2), (None, T(2024, 1, 3), 3)]
    delta = [("a", T(2024, 2, 1), 4), ("c", T(2024, 2, 2), 5), (None, T(2024, 2, 3), 6)]

    def keep_plan(df, path):
        plans.append(df._jdf.queryExecution().toString())
        tables.replace_partitions(df, path)

    def merged(label, few):
        monkeypatch.setattr(merge, "FEW_KEYS", few)
        path = Warehouse.fresh(spark, label).store.path("marts", "t")
        merge.upsert_table(spark.createDataFrame(stored, schema), path, "k")
        merge.upsert_table(spark.createDataFrame(delta, schema), path, "k")
        return sorted((r.k or "", r.x) for r in tables.read_table(spark, path).collect())

    monkeypatch.setattr(merge, "replace_partitions", keep_plan)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        expected = [("", 3), ("", 6), ("a", 4), ("b", 2), ("c", 5)]
        assert merged("test_few_keys", 3) == merged("test_many_keys", 2) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    few, many = plans
    assert "LeftSemi, BuildRight" in few and "LeftAnti, BuildRight" in few
    assert "SortMergeJoin" in many and "BuildRight" not in many
