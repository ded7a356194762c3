"""Surrogate keys and change fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*cols) -> Column:
    """Lower-case hex SHA-256 of the values joined by ``-``.

    Each value is cast to text (dates as ``YYYY-MM-DD``) and space-trimmed, and
    a NULL counts as the empty string, so NULL and ``''`` hash alike. Used as
    the surrogate key of every mart row and as a row fingerprint.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(F.trim(col.cast("string")), F.lit("")))
    return F.sha2(F.concat_ws("-", *parts), 256)
