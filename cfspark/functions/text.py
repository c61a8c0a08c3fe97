"""Text predicates shared by the log, postings and triples parsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the rating files write it: optional minus, digits,
# then optionally a point followed by digits ("70", "70.0", "-1").
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space, tabs and carriage returns included."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def split_ws(c) -> Column:
    """Split already stripped text on runs of white space."""
    return F.split(_col(c), r"\s+")


def all_digits(c) -> Column:
    """True when the text is one or more ASCII digits; False for NULL."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def is_decimal(c) -> Column:
    """True when the text is a plain decimal number; False for NULL."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))
