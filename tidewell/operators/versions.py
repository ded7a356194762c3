"""Record versions: keep the latest row per key, or number every version.

A key may land several times. Versions are ordered by ``modified_date``
(newest first, NULL lowest), then by ``_loaded_at`` (newest first); the row's
own fingerprint breaks any remaining tie so results never depend on the order
rows arrive in. Rows that tie on all of these are exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODIFIED = "modified_date"
LOADED = "_loaded_at"
FINGERPRINT = "_row_hash"


def version_order(modified: str | None = MODIFIED, loaded: str | None = LOADED,
                  tiebreak: Sequence[str] = (FINGERPRINT,)) -> list[Column]:
    """Sort order that puts the newest version first."""
    order = []
    if modified:
        order.append(F.col(modified).desc_nulls_last())
    if loaded:
        order.append(F.col(loaded).desc_nulls_last())
    order.extend(F.col(c).desc_nulls_last() for c in tiebreak)
    return order


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(df: DataFrame, key, order: Sequence[Column] | None = None) -> DataFrame:
    """The newest row of each key.

    Written as ``row_number() = 1`` over a window so Catalyst plans a
    ``WindowGroupLimit``: each map task keeps only its local newest row per key
    before the shuffle, which bounds what a hot key sends to one reducer.
    """
    order = list(order) if order is not None else version_order()
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def scd2_history(df: DataFrame, key: str, start: Column | str) -> DataFrame:
    """Every version of every key with its validity interval.

    Adds ``version_number`` (1 is the newest), ``is_current`` (version 1),
    ``effective_from`` (``start``) and ``effective_to`` (the ``effective_from``
    of the next newer version, NULL on the newest).

    Versions are numbered within the calendar months of a key. One short row per
    key and month then says how many newer versions other months hold and where
    the next newer month begins. No task has to sort all versions of a key.
    """
    month = F.trunc(MODIFIED, "month")
    rows = df.withColumns({"effective_from": F.col(start) if isinstance(start, str) else start,
                           "_month": month})
    age = F.struct(MODIFIED, LOADED, FINGERPRINT)  # NULL sorts lowest, as in version_order
    newest_month_first = Window.partitionBy("_key").orderBy(F.col("_in_month").desc_nulls_last())
    months = (rows.groupBy(F.col(key).alias("_key"), F.col("_month").alias("_in_month"))
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.min_by(F.struct("effective_from"), age).alias("_oldest"))
              .select("_key", "_in_month",
                      (F.sum("_n").over(newest_month_first) - F.col("_n")).alias("_newer"),
                      F.lag("_oldest.effective_from").over(newest_month_first).alias("_next")))
    within = Window.partitionBy(key, "_month").orderBy(*version_order())
    numbered = rows.withColumns({"_rank": F.row_number().over(within),
                                 "_to": F.lag("effective_from").over(within)})
    return (numbered.join(months, numbered[key].eqNullSafe(months["_key"])
                          & numbered["_month"].eqNullSafe(months["_in_month"]))
            .withColumn("version_number", (F.col("_rank") + F.col("_newer")).cast("int"))
            .withColumn("effective_to", F.when(F.col("_rank") == 1, F.col("_next"))
                        .otherwise(F.col("_to")))
            .withColumn("is_current", F.col("version_number") == 1)
            .drop("_month", "_rank", "_to", "_key", "_in_month", "_newer", "_next"))


def current_versions(history: DataFrame, flag: str = "is_current") -> DataFrame:
    """The current row of each key in a history table."""
    return history.where(F.col(flag))
