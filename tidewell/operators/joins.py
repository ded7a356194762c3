"""Enrichment joins and anti-joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.versions import latest_per_key


def join_latest(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                columns: Mapping[str, str], order: Sequence[Column]) -> DataFrame:
    """Left-join the newest ``lookup`` row per ``right_key``; never adds rows.

    ``columns`` maps lookup columns to the names they get on ``df``. Lookup
    rows with a NULL key can never match, so they are dropped before ranking;
    otherwise all of them would land in one window partition.
    """
    ranked = latest_per_key(lookup.where(F.col(right_key).isNotNull()), right_key, order)
    side = ranked.select(F.col(right_key).alias("_lookup_key"),
                         *[F.col(src).alias(dst) for src, dst in columns.items()])
    return (df.join(side, df[left_key] == side["_lookup_key"], "left")
              .drop("_lookup_key"))


def enrich_with_fallback(df: DataFrame, lookup: DataFrame, key: str,
                         fill: Mapping[str, str], carry: Mapping[str, str] | None = None,
                         ) -> DataFrame:
    """Left-join ``lookup`` on ``key`` and fill the row's NULLs from it.

    ``fill`` maps a column of ``df`` to the lookup column that replaces its
    NULLs; ``carry`` adds lookup columns under new names. Every matching lookup
    row yields an output row, so a lookup with repeated keys repeats rows.
    """
    carry = dict(carry or {})
    side = lookup.select(F.col(key).alias("_lookup_key"),
                         *[F.col(src).alias(f"_fill_{dst}") for dst, src in fill.items()],
                         *[F.col(src).alias(dst) for src, dst in carry.items()])
    joined = df.join(side, df[key] == side["_lookup_key"], "left")
    return (joined.withColumns({dst: F.coalesce(F.col(dst), F.col(f"_fill_{dst}"))
                                for dst in fill})
                  .drop("_lookup_key", *[f"_fill_{dst}" for dst in fill]))


def attach_group_metrics(df: DataFrame, keys: Sequence[str], metrics: Sequence[Column],
                         derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Join per-group aggregates back onto each detail row.

    ``metrics`` are aggregate expressions over each group of ``keys``;
    ``derived`` adds columns computed from them. The aggregate has a partial
    (map-side) step, so a hot group is combined before the shuffle, and the
    join back is many-to-one, which adaptive execution can split when one
    group's partition is skewed. A row with a NULL key matches no group and
    gets NULL metrics.
    """
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    totals = keyed.groupBy(*keys).agg(*metrics)
    if derived:
        totals = totals.withColumns(dict(derived))
    right = totals.select(*[F.col(k).alias(f"_grp_{k}") for k in keys],
                          *[c for c in totals.columns if c not in keys])
    cond = [df[k] == right[f"_grp_{k}"] for k in keys]
    return df.join(right, cond, "left").drop(*[f"_grp_{k}" for k in keys])


def find_orphans(df: DataFrame, parent: DataFrame, key: str,
                 parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` matches no parent row (a NULL key never matches)."""
    parent_key = parent_key or key
    right = parent.select(F.col(parent_key).alias("_parent_key"))
    return df.join(right, df[key] == right["_parent_key"], "left_anti")


def keys_not_in(df: DataFrame, other: DataFrame, key: str,
                other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` where ``key NOT IN (other.other_key)``, with SQL semantics.

    A NULL in ``other`` makes the predicate unknown for every row, so nothing
    is returned; a NULL ``key`` is returned only when ``other`` is empty.
    Written as a shuffled anti join plus a one-row guard computed as a scalar
    subquery, because Spark plans a single-column ``NOT IN`` as a null-aware
    anti join that broadcasts the whole right side.
    """
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias("_other_key"))
    guard = keys.agg(F.count_if(F.col("_other_key").isNull()).alias("n_null"),
                     F.count(F.lit(1)).alias("n"))
    n_null = guard.select("n_null").scalar()
    n_rows = guard.select("n").scalar()
    misses = df.join(keys, df[key] == keys["_other_key"], "left_anti")
    return misses.where((n_null == 0) & (F.col(key).isNotNull() | (n_rows == 0)))
