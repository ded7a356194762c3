"""tidewell: a Spark-native warehouse for hospice-care operations data.

Raw landing tables (patients, referrals, admissions, episodes, visits, daily
census, claims, budgets, ...) pass through three layers:

* staging: text cleanup, one output row per input row (``plans.staging``);
* intermediate: latest-version deduplication, version history, enrichment
  joins, derived measures and reshaping (``plans.intermediate``);
* marts: dimensions replaced in full and facts merged incrementally on their
  natural key above a ``_loaded_at`` high-water mark (``plans.marts``).

Reusable DataFrame operators live in ``operators``, column expressions in
``functions``, readers and table storage in ``sources``, and stream upserts in
``streaming``. Everything is built from Spark SQL expressions so Catalyst can
prune columns, push filters into the Parquet scan and plan the shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
