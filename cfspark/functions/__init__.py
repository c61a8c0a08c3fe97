"""Column-expression helpers.  All of them are built-in Spark SQL expressions,
so they stay inside whole-stage code generation."""

from cfspark.functions.numeric import fixed_decimals, half_up_units, score_text
from cfspark.functions.text import all_digits, is_decimal, split_ws, strip_ws
from cfspark.functions.time import utc_day_text, utc_instant, utc_month_start

__all__ = [
    "all_digits",
    "fixed_decimals",
    "half_up_units",
    "is_decimal",
    "score_text",
    "split_ws",
    "strip_ws",
    "utc_day_text",
    "utc_instant",
    "utc_month_start",
]
