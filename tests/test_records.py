"""Reports that follow records through time agree with SQL, and with brute force on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.test_reference_sql import _rows, tables
from tidewell.operators.linkage import match_records
from tidewell.operators.timeline import join_as_of, number_events, overlapping_pairs
from tidewell.plans import profile, records, records_sql

CASES = {
    "patient_care_timeline": records_sql.PATIENT_CARE_TIMELINE,
    "patient_changes": records_sql.PATIENT_CHANGES,
    "claims_with_patient_as_of_service": records_sql.CLAIMS_WITH_PATIENT_AS_OF_SERVICE,
    "overlapping_staff_visits": records_sql.OVERLAPPING_STAFF_VISITS,
    "concurrent_medications_by_patient": records_sql.CONCURRENT_MEDICATIONS_BY_PATIENT,
    "collections_by_payer_and_site": records_sql.COLLECTIONS_BY_PAYER_AND_SITE,
}
T = dt.datetime


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(records, name)(spark, folder)
    rel = con.execute(CASES[name])
    assert df.columns == [d[0] for d in rel.description]
    assert _rows(df.collect()) == _rows(rel.fetchall())


def test_numbering_crosses_months_and_starts_with_undated_events(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["p", None]), dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(200)), i)
            for i in range(300)] + [("p", None, 300), ("q", None, 301)]
    got = number_events(spark.createDataFrame(rows, "k string, day date, i int"), "k", "day", ["i"],
                        ["i"]).collect()
    assert len(got) == len(rows)
    for key in ("p", "q", None):
        order = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] or dt.date.min, r[2]))
        mine = sorted((r for r in got if r.k == key), key=lambda r: r.event_number)
        assert [r.i for r in mine] == [r[2] for r in order]
        assert [r.event_number for r in mine] == list(range(1, len(order) + 1))
        assert [r.previous and r.previous.i for r in mine] == [None, *[r[2] for r in order[:-1]]]
        assert {r.first.i for r in mine} == {order[0][2]}


def test_as_of_join_takes_the_version_of_the_day(spark):
    rng = random.Random(2)

    def moment():
        return T(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(400_000))

    versions = [(rng.choice(["a", "b"]), moment(), i) for i in range(60)]
    versions += [("a", versions[0][1], 60), (None, moment(), 61), ("c", None, 62)]
    days = [(i, rng.choice(["a", "b", "c", None]), rng.choice([moment().date(), None]))
            for i in range(200)] + [(200, "a", dt.date(2023, 1, 1))]
    got = join_as_of(spark.createDataFrame(days, "id int, k string, day date"),
                     spark.createDataFrame(versions, "k string, since timestamp_ntz, v int"),
                     "k", "day", "since", ["v"], ["v", "since"]).collect()
    assert len(got) == len(days)
    for row in got:
        valid = [(v[1], v[2]) for v in versions if row.k and row.day and v[0] == row.k and v[1]
                 and v[1].date() <= row.day]
        assert (row.since, row.v) == max(valid, default=(None, None))


def test_overlaps_of_short_and_very_long_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        start = T(2024, 1, 1, 23) + dt.timedelta(minutes=rng.randrange(20_000))
        length = dt.timedelta(minutes=rng.choice([1, 30, 60, 61, 240, 5000, 3_000_000]))
        rows.append((f"v{i}", rng.choice("ab"), start, start + length))
    rows += [("x1", "c", T(2024, 1, 1, 1), T(2024, 1, 1, 2)), ("x2", "c", T(2024, 1, 1, 2), T(2024, 1, 1, 3))]
    df = spark.createDataFrame(rows, "id string, k string, s timestamp_ntz, e timestamp_ntz")
    got = [(r.a.id, r.b.id) for r in overlapping_pairs(df, "k", "id", "s", "e").collect()]
    expected = {(a[0], b[0]) for a in rows for b in rows
                if a[0] < b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]}
    assert len(got) == len(set(got)) and set(got) == expected
    assert overlapping_pairs(df.where("false"), "k", "id", "s", "e").isEmpty()


def test_people_are_found_despite_errors_and_common_names(spark, monkeypatch):
    """All people are made up."""
    monkeypatch.setattr("tidewell.operators.linkage.BLOCK_ROWS", 20)
    rng = random.Random(4)
    fields = ["first", "last", "born", "phone"]
    people = [(f"a{i}", rng.choice(["Ann", "Bob"]), rng.choice(["Smith", "Jones", "Lee"]),
               str(dt.date(1940, 1, 1) + dt.timedelta(rng.randrange(20_000))),
               str(rng.randrange(10**9))) for i in range(400)]
    copies = []
    for person in people:
        values = [f" {v.lower()} " for v in person[1:]]
        at = rng.randrange(4)
        values[at] = rng.choice([None, "", values[at][:3] + values[at][4:]])
        copies.append((f"b{person[0]}", *values))
    copies += [("none", None, None, None, None), ("other", "Zoe", "Quist", "2001-01-01", "5")]
    schema = "id string, " + ", ".join(f"{f} string" for f in fields)
    got = match_records(spark.createDataFrame(people, schema), spark.createDataFrame(copies, schema),
                        "id", fields).collect()
    right = [r for r in got if r.right_id == "b" + r.left_id]
    assert len(right) >= 0.97 * len(people) and len(got) - len(right) <= 0.01 * len(got)
    assert len({r.right_id for r in got}) == len(got)


def test_profile_of_a_table(spark):
    rows = [("ab", dt.date(2024, 1, 2), T(2024, 1, 1, 5, 6, 7, 999), True), (" ", None, None, None),
            ("", dt.date(2023, 1, 2), None, False), (None, None, None, True)]
    df = spark.createDataFrame(rows, "a string, d date, t timestamp_ntz, b boolean")
    got = [tuple(r) for r in profile.profile_table(df, "x").collect()]
    assert got == [("x", "a", 4, 1, 2, 3.0, None, None, 2),
                   ("x", "d", 4, 2, 0, 2.0, "2023-01-02", "2024-01-02", None),
                   ("x", "t", 4, 3, 0, 1.0, "2024-01-01 05:06:07", "2024-01-01 05:06:07", None),
                   ("x", "b", 4, 1, 0, 2.0, None, None, None)]
    assert [r.row_count for r in profile.profile_table(df.where("false"), "x").collect()] == [0] * 4
