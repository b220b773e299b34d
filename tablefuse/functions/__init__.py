"""Column expressions used across the jobs; all are built-in Spark expressions."""

from tablefuse.functions.text import (
    PAD_CHARS,
    all_null,
    blank_to_null,
    lenient_double,
    model_key,
    parse_count,
    parse_int,
    parse_year,
    plain_key,
    strip_pad,
    state_key,
)
from tablefuse.functions.time import utc_day, utc_midnight

__all__ = [
    "PAD_CHARS",
    "all_null",
    "blank_to_null",
    "lenient_double",
    "model_key",
    "parse_count",
    "parse_int",
    "parse_year",
    "plain_key",
    "strip_pad",
    "state_key",
    "utc_day",
    "utc_midnight",
]
