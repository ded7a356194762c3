"""Record linkage: find records of two tables that describe the same thing, without a shared key.

Candidates are records that agree on two fields. Where many records share two values, such as
a common name, they must agree on a third field as well, and so on; so no block of records
grows with the table. A pair's fields are compared as equal, close (one character apart) or
different; a missing value says nothing. How much each outcome tells is learned from the data:
among chance pairs directly, among true pairs by expectation maximisation. Only counts per
outcome reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.versions import latest_per_key
from tidewell.sources.tables import store_aside

BLOCK_ROWS = 200
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
ROUNDS = 30


def _clean(records: DataFrame, row_id: str, fields: Sequence[str], side: int) -> DataFrame:
    """``side``, ``id`` and the fields as upper-case text; blanks count as missing."""
    texts = [F.upper(F.trim(F.col(f).cast("string"))) for f in fields]
    return records.select(F.lit(side).alias("side"), F.col(row_id).alias("id"), F.array(
        *[F.when(t != "", t) for t in texts]).alias("values"))


def _with_field(used: Column, block: Column, n_fields: int) -> Column:
    """Blocks that also ask for a further field behind the last one used."""
    more = F.filter(F.sequence(F.lit(0), F.lit(n_fields - 1)), lambda i: (i > used)
                    & F.get("values", i).isNotNull())
    return F.transform(more, lambda i: F.struct(
        i.alias("used"), F.xxhash64(block, i, F.get("values", i)).alias("block")))


def candidate_pairs(records: DataFrame, n_fields: int) -> DataFrame:
    """``left`` and ``right`` ids of records that share a block, each pair once."""
    rows = records.select("side", "id", "values", F.inline(
        _with_field(F.lit(-1), F.lit(0).cast("long"), n_fields)))
    found = []
    for _ in range(1, n_fields):
        rows = store_aside(rows.select("side", "id", "values", F.inline(
            _with_field(F.col("used"), F.col("block"), n_fields))), "blocks")
        size = rows.groupBy("block").agg(F.count(F.lit(1)).alias("size"),
                                         F.count_distinct("side").alias("sides"))
        rows = rows.join(size.where("sides = 2").drop("sides"), "block")
        small = rows.where(F.col("size") <= BLOCK_ROWS)
        found.append(small.where("side = 0").select("block", F.col("id").alias("left")).join(
            small.where("side = 1").select("block", F.col("id").alias("right")), "block")
            .select("left", "right"))
        rows = rows.where(F.col("size") > BLOCK_ROWS).drop("size")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).distinct()


def _outcome(a: Column, b: Column) -> Column:
    return (F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
            .when(F.levenshtein(a, b, 1) >= 0, CLOSE).otherwise(DIFFERENT))


def _outcomes(n_fields: int) -> Column:
    return F.array(*[_outcome(F.get("a", F.lit(i)), F.get("b", F.lit(i))) for i in range(n_fields)])


def _counted(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct outcomes, at most four to the number of fields, and how often each occurs."""
    rows = pairs.groupBy("outcomes").count().collect()
    return (np.array([r["outcomes"] for r in rows], dtype=int),
            np.array([r["count"] for r in rows], dtype=float))


def _shares(outcomes: np.ndarray, weights: np.ndarray, start: float) -> np.ndarray:
    """Per field, the share of each outcome among pairs where the field is known."""
    shares = np.full((outcomes.shape[1], 4), start)
    for field, column in enumerate(outcomes.T):
        shares[field] += np.bincount(column, weights, minlength=4)
    shares[:, MISSING] = 0
    shares /= shares.sum(axis=1, keepdims=True)
    shares[:, MISSING] = 1
    return shares


def match_records(left: DataFrame, right: DataFrame, row_id: str, fields: Sequence[str],
                  least_probability: float = 0.5) -> DataFrame:
    """``left_id``, ``right_id`` and ``probability`` of the pairs judged to be the same.

    Each right record is matched with its most probable left one at most. The ids take no
    part in judging, nor do case, outer blanks and the order of rows.
    """
    n = len(fields)
    records = store_aside(_clean(left, row_id, fields, 0).unionByName(
        _clean(right, row_id, fields, 1)), "records")
    a, b = (records.where(F.col("side") == side).select(F.col("id").alias(name),
                                                        F.col("values").alias(value))
            for side, name, value in ((0, "left", "a"), (1, "right", "b")))
    pairs = store_aside(candidate_pairs(records, n).join(a, "left").join(b, "right")
                        .select("left", "right", _outcomes(n).alias("outcomes")), "pairs")
    # Neighbours in an order by hash are pairs by chance.
    mixed = F.xxhash64("id", "side")
    by_chance = Window.partitionBy(F.pmod(mixed, F.lit(1024))).orderBy(mixed)
    chance, times = _counted(records.select(F.col("values").alias("a"), F.lag("values").over(
        by_chance).alias("b")).where("b is not null").select(_outcomes(n).alias("outcomes")))
    seen, count = _counted(pairs)
    if not len(seen):
        return pairs.select(F.col("left").alias("left_id"), F.col("right").alias("right_id"),
                            F.lit(0.0).alias("probability"))
    by_luck = _shares(chance.reshape(-1, n), times, 0.5)
    if_same = np.tile([1, 0.05, 0.05, 0.9], (n, 1))
    prior = 1 / max(records.where("side = 0").count(), 2)
    column = np.arange(n)
    for _ in range(ROUNDS):
        odds = prior / (1 - prior) * np.prod(if_same[column, seen] / by_luck[column, seen], axis=1)
        probability = odds / (1 + odds)
        if_same = _shares(seen, count * probability, 0.5)
    chances = left.sparkSession.createDataFrame(
        [(o.tolist(), float(p)) for o, p in zip(seen, probability) if p >= least_probability],
        "outcomes array<int>, probability double")
    judged = pairs.join(F.broadcast(chances), "outcomes")  # one row per outcome, not per pair
    return latest_per_key(judged, "right", [F.desc("probability"), F.xxhash64("left")]).select(
        F.col("left").alias("left_id"), F.col("right").alias("right_id"), "probability")
