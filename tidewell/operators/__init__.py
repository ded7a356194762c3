"""Reusable DataFrame operators: versions, joins, reshaping, merges and checks."""

from tidewell.operators.joins import (
    attach_group_metrics,
    enrich_with_fallback,
    find_orphans,
    join_latest,
    keys_not_in,
)
from tidewell.operators.merge import (
    high_watermark_filter,
    incremental_load,
    merge_upsert,
)
from tidewell.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    key_check_counts,
)
from tidewell.operators.reshape import category_mix, date_spine, group_count, unpivot_metrics
from tidewell.operators.versions import (
    current_versions,
    latest_per_key,
    scd2_history,
    version_order,
)

__all__ = [
    "attach_group_metrics",
    "category_mix",
    "check_accepted_values",
    "check_not_null",
    "check_relationships",
    "check_unique",
    "current_versions",
    "date_spine",
    "enrich_with_fallback",
    "find_orphans",
    "group_count",
    "high_watermark_filter",
    "incremental_load",
    "join_latest",
    "key_check_counts",
    "keys_not_in",
    "latest_per_key",
    "merge_upsert",
    "scd2_history",
    "unpivot_metrics",
    "version_order",
]
