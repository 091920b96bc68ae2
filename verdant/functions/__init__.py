"""Column expressions shared by the jobs; all run inside Spark's code generation."""

from verdant.functions.text import (
    DECIMAL_PATTERN,
    decimal_or_null,
    is_decimal,
    leading_number,
    select_where,
    strip_ws,
)
from verdant.functions.noise import standard_normal
from verdant.functions.calendar import (
    calendar_parts,
    month_start,
    parse_wallclock,
    utc_date,
)

__all__ = [
    "DECIMAL_PATTERN",
    "calendar_parts",
    "decimal_or_null",
    "is_decimal",
    "leading_number",
    "month_start",
    "parse_wallclock",
    "select_where",
    "standard_normal",
    "strip_ws",
    "utc_date",
]
