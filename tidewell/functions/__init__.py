"""Column expressions shared by the models: text, keys, dates and numbers.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions,
so it runs inside whole-stage code generation with no Python in the hot path.
"""
from tidewell.functions.keys import hash_key
from tidewell.functions.numeric import (
    absolute_rounded,
    clamp_rounded,
    daily_rate,
    guarded_ratio,
    null_out_of_range,
    round_half_up,
)
from tidewell.functions.text import (
    clean_code,
    full_name,
    lower_trim,
    snake_case,
    standardize_zip,
    trim_spaces,
    true_or_false,
)

__all__ = [
    "absolute_rounded",
    "clamp_rounded",
    "clean_code",
    "daily_rate",
    "full_name",
    "guarded_ratio",
    "hash_key",
    "lower_trim",
    "null_out_of_range",
    "round_half_up",
    "snake_case",
    "standardize_zip",
    "trim_spaces",
    "true_or_false",
]
