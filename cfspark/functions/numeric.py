"""Exact decimal rounding and number formatting for double columns.

Similarities and scores are ranked after rounding to a fixed number of
decimals, so that last-bit noise from different summation orders cannot
reorder ties.  The rounding works on the exact binary value of the double
(``0.00015`` is really ``0.000149999...`` and rounds down), with halves going
away from zero.  It uses an error-free product split (Dekker / Veltkamp) in
plain column arithmetic, so no Python runs per row.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1, the Veltkamp splitting constant for IEEE doubles.
_SPLIT = 134217729.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_units(x, decimals: int) -> Column:
    """Round ``x`` to ``decimals`` places and return the count of units as a long.

    ``half_up_units(0.1234565, 6)`` is 123457 when the double is at or above the
    half, NULL stays NULL.  Valid for ``|x| * 10**decimals`` below 2**50.
    """
    if not 0 <= decimals <= 8:
        raise ValueError("decimals must be between 0 and 8")
    x = _col(x)
    scale = float(10**decimals)
    a = F.abs(x)
    p = a * F.lit(scale)
    c = a * F.lit(_SPLIT)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)  # p + err == a * scale exactly
    whole = F.floor(p)
    frac = p - whole
    round_up = (frac >= F.lit(0.25)) & (((frac - F.lit(0.5)) + err) >= F.lit(0.0))
    units = whole + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    return F.when(x < 0, -units).otherwise(units).cast("long")


def half_up_units_array(x: np.ndarray, decimals: int) -> np.ndarray:
    """:func:`half_up_units` for an array, inside tasks that work on whole columns."""
    scale = float(10**decimals)
    a = np.abs(x)
    p, c = a * scale, a * _SPLIT
    high = c - (c - a)
    error = (high * scale - p) + (a - high) * scale
    whole = np.floor(p)
    part = p - whole
    units = whole + ((part >= 0.25) & ((part - 0.5) + error >= 0.0))
    return np.where(x < 0, -units, units).astype(np.int64)


def fixed_decimals(x, decimals: int = 4) -> Column:
    """Format ``x`` with exactly ``decimals`` places, rounded half up on its exact value.

    ``1.0`` gives ``1.0000``, ``-1`` gives ``-1.0000`` and NULL stays NULL.
    """
    x = _col(x)
    units = F.abs(half_up_units(x, decimals))
    base = 10**decimals
    body = F.concat(
        (units / F.lit(base)).cast("long").cast("string"),
        F.lit("."),
        F.lpad((units % F.lit(base)).cast("string"), decimals, "0"),
    )
    return F.when(x < 0, F.concat(F.lit("-"), body)).otherwise(body)


def score_text(x) -> Column:
    """Print a score as the rating files do: whole numbers without a decimal
    point (``70``), other values as the shortest plain decimal that reads back
    (``0.0005``, never ``5.0E-4``), exact for scores of up to 18 decimals."""
    x = _col(x)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    shortest = x.cast("string")
    plain = F.regexp_replace(shortest.try_cast("decimal(38,18)").cast("string"), r"0+\z", "")
    exponent = F.coalesce(plain, shortest)
    return (
        F.when(whole, x.cast("long").cast("string"))
        .when(shortest.contains("E"), exponent)
        .otherwise(shortest)
    )
