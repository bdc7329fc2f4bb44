"""Column expressions shared by the operators (all built-in Spark functions)."""

from lakeyard.functions.dates import (
    date_from_key,
    date_key,
    iso_weekday,
    month_start,
    parse_utc_timestamp,
    week_start,
)
from lakeyard.functions.schema import conform
from lakeyard.functions.text import normalize_name, trim_whitespace

__all__ = [
    "conform",
    "date_from_key",
    "date_key",
    "iso_weekday",
    "month_start",
    "normalize_name",
    "parse_utc_timestamp",
    "trim_whitespace",
    "week_start",
]
