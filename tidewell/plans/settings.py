"""Run settings shared by the jobs.

Ages, open stays and audit stamps depend on the clock. Jobs take the
reference date ``as_of`` and the run stamp ``run_ts`` as parameters; the
defaults below are pinned so that a rerun over the same tables reproduces
the same rows. Pass today's date and the current time in production.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.date(2025, 6, 30)
DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, 0, 0, 0)


def ts_literal(value: dt.datetime | str):
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    from pyspark.sql import functions as F

    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(text))
