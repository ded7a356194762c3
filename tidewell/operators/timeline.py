"""Operators over events in time: numbering, as-of joins and overlaps.

One key, such as a patient in care for years, may hold a large share of all events.
Events are therefore dealt out by key and month. What a month needs to know of earlier
ones is joined from a summary with one short row per key and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_WIDTH = 3600  # seconds in the narrowest time bucket; each next level is four times as wide


def number_events(events: DataFrame, key: str, at: str, then: Sequence[str],
                  carry: Sequence[str]) -> DataFrame:
    """Number the events of each key from 1, by ``at`` (NULL first), then by ``then``.

    Adds ``event_number`` and two structs with the columns ``carry``: ``previous``, of the
    event before (NULL for the first), and ``first``. ``at`` is a date or a timestamp.
    """
    rows = events.withColumn("_month", F.trunc(at, "month"))
    order, kept = F.struct(at, *then), F.struct(*carry)
    by_month = Window.partitionBy("_key").orderBy(F.col("_in_month").asc_nulls_first())
    months = (rows.groupBy(F.col(key).alias("_key"), F.col("_month").alias("_in_month"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min_by(kept, order).alias("_begin"),
                   F.max_by(kept, order).alias("_end"))
              .select("_key", "_in_month", (F.sum("_n").over(by_month) - F.col("_n")).alias("_before"),
                      F.lag("_end").over(by_month).alias("_last"),
                      F.first("_begin").over(by_month).alias("first")))
    within = Window.partitionBy(key, "_month").orderBy(at, *then)
    numbered = rows.withColumns({"_rank": F.row_number().over(within),
                                 "_lag": F.lag(kept).over(within)})
    return (numbered.join(months, numbered[key].eqNullSafe(months["_key"])
                          & numbered["_month"].eqNullSafe(months["_in_month"]))
            .withColumns({"event_number": (F.col("_rank") + F.col("_before")).cast("int"),
                          "previous": F.when(F.col("_rank") == 1, F.col("_last"))
                          .otherwise(F.col("_lag"))})
            .drop("_month", "_key", "_in_month", "_before", "_last", "_rank", "_lag"))


def join_as_of(df: DataFrame, versions: DataFrame, key: str, on: str, valid_from: str,
               then: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add the columns of the version that was valid on each row's date ``on``.

    That is the version of the same ``key`` with the greatest ``valid_from`` whose calendar
    day is not after ``on``; ties go to the greatest ``then``. A row without such a version,
    key or date stays, with NULLs. No row of ``df`` is repeated.
    """
    version = F.struct(valid_from, *then, F.struct(*columns).alias("found"))
    events = (df.select(F.struct(*df.columns).alias("row"), F.col(key).alias("_key"),
                        F.col(on).alias("_day"), F.lit(None).alias("version"))
              .unionByName(versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
                           .select(F.lit(None).alias("row"), F.col(key).alias("_key"),
                                   F.to_date(valid_from).alias("_day"), version.alias("version")))
              .withColumn("_month", F.trunc("_day", "month")))
    # Rows that can't match are spread by their content; others of one month stay together.
    spread = F.when(F.col("_key").isNull() | F.col("_day").isNull(), F.xxhash64("row"))
    events = events.withColumn("_spread", F.coalesce(spread, F.lit(0)))
    earlier = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (events.where("_key is not null and _day is not null").groupBy("_key", "_month")
              .agg(F.max("version").alias("_newest"))
              .select("_key", "_month", F.max("_newest").over(earlier).alias("_before")))
    so_far = Window.partitionBy("_key", "_month", "_spread").orderBy("_day")  # with its whole day
    return (events.withColumn("_within", F.max("version").over(so_far)).where("row is not null")
            .join(months, ["_key", "_month"], "left")
            .withColumn("_valid", F.when(F.col("_key").isNotNull() & F.col("_day").isNotNull(),
                                         F.coalesce("_within", "_before")))
            .select("row.*", *[F.col(f"_valid.found.{c}").alias(c) for c in columns]))


def _seconds(ts: str) -> Column:
    """Seconds on the wall clock, whatever the session's time zone."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def overlapping_pairs(df: DataFrame, key: str, row_id: str, start: str, end: str) -> DataFrame:
    """``a`` and ``b``: every two rows of one ``key`` that overlap in time, once.

    ``a`` has the smaller ``row_id``, which must be unique. Each row must end after it starts;
    rows that only touch don't overlap.

    Rows are joined over time buckets about as wide as they are long, so rows of any length
    lie in few buckets. The longer row of a pair names the bucket width, and the pair counts
    in the bucket in which the later row starts.
    """
    length = _seconds(end) - _seconds(start)
    level = F.greatest(F.ceil(F.log(4.0, F.greatest(length, F.lit(1)) / FIRST_WIDTH)), F.lit(0))
    rows = df.select(F.col(key).alias("_key"), F.struct(*df.columns).alias("row"),
                     _seconds(start).alias("_start"), _seconds(end).alias("_end"),
                     level.cast("int").alias("_level"))
    levels = sorted(r[0] for r in rows.select("_level").distinct().collect())  # a dozen or two

    def in_buckets(side: DataFrame, name: str) -> DataFrame:
        width = FIRST_WIDTH * F.pow(F.lit(4), F.col("_level")).cast("long")
        buckets = F.sequence(F.floor(F.col("_start") / width), F.floor(F.col("_end") / width))
        return side.select("_key", "_level", F.explode(buckets).alias("_bucket"),
                           F.col("row").alias(name), F.col("_start").alias(f"_{name}_start"),
                           F.col("_own").alias(f"_{name}_own"))

    own = rows.withColumn("_own", F.col("_level"))
    wider = F.filter(F.array(*[F.lit(x) for x in levels]).cast("array<int>"),
                     lambda x: x >= F.col("_own"))
    every = own.withColumn("_level", F.explode(wider))
    pairs = in_buckets(own, "long").join(in_buckets(every, "short"), ["_key", "_level", "_bucket"])
    width = FIRST_WIDTH * F.pow(F.lit(4), F.col("_level")).cast("long")
    smaller = F.col(f"long.{row_id}") < F.col(f"short.{row_id}")
    return (pairs.where((F.col(f"long.{start}") < F.col(f"short.{end}"))
                        & (F.col(f"short.{start}") < F.col(f"long.{end}")))
            .where(smaller | (F.col("_short_own") < F.col("_long_own")))
            .where(F.floor(F.greatest("_long_start", "_short_start") / width) == F.col("_bucket"))
            .select(F.when(smaller, F.col("long")).otherwise(F.col("short")).alias("a"),
                    F.when(smaller, F.col("short")).otherwise(F.col("long")).alias("b")))
