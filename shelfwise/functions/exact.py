"""Exact decimal rounding with integer arithmetic.

Reports round means and Bayesian scores half away from zero.  Doing that on
doubles gives wrong answers at the boundary (201/200 is 1.005 exactly, and a
double may land on either side), and Spark's decimal ``avg`` rounds to six
places before any later ``round``.  Every rounded value here is therefore
computed as a ratio of integers and rounded with integer division, which is
exact for any input size that fits the integer type.

Values travel as scaled integers: "hundredths" for two-place results and
"thousandths" for three-place results, and become decimals only at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE = DecimalType(38, 0)


def _int_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL on a NULL divisor."""
    return F.call_function("div", num, den)


def half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, exactly.

    Both arguments must be integral (integer types or scale-0 decimals).  The
    result is a long; it is NULL when ``den`` is 0 or either side is NULL.
    Formula: sign(num)·sign(den) · ((2·|num| + |den|) div (2·|den|)).
    """
    a = F.abs(num)
    b = F.abs(den)
    q = _int_div(a * 2 + b, F.nullif(b * 2, F.lit(0)))
    return F.signum(num).cast("long") * F.signum(den).cast("long") * q


def hundredths_of(col: Column) -> Column:
    """Unscaled hundredths of a decimal with at most two places, as a long."""
    return (col * 100).cast("long")


def mean_hundredths(value: Column, scale_to_hundredths: int = 100) -> Column:
    """Aggregate: the mean of ``value`` in hundredths, rounded half away from zero.

    ``value`` must be integral after multiplying by ``scale_to_hundredths``
    (100 for whole stars, 1 for a value already in hundredths).  NULL values
    are skipped; the mean of no values is NULL.
    """
    total = F.sum(value.cast("long")) * scale_to_hundredths
    return half_up_div(total, F.count(value))


def bayesian_thousandths(n: Column, r_hundredths: Column, m: Decimal | float | str, c: int) -> Column:
    """Bayesian-smoothed rating ``(c·m + n·r) / (c + n)`` in thousandths, exact.

    ``n`` is a count, ``r_hundredths`` the mean in hundredths, ``m`` the prior
    mean (any decimal) and ``c`` the prior weight.  The arithmetic runs on
    38-digit decimals so that a file-supplied count cannot overflow it.
    NULL when ``c + n`` is 0 or an input is NULL.
    """
    m_dec = Decimal(str(m))
    m_places = max(0, -m_dec.as_tuple().exponent)
    scale = max(2, m_places)
    m_scaled = int(m_dec.scaleb(scale))
    n_wide = n.cast(WIDE)
    numerator = (F.lit(c).cast(WIDE) * F.lit(m_scaled).cast(WIDE)
                 + n_wide * r_hundredths.cast(WIDE) * F.lit(10 ** (scale - 2)).cast(WIDE))
    denominator = F.lit(c).cast(WIDE) + n_wide
    if scale <= 3:
        return half_up_div(numerator * F.lit(10 ** (3 - scale)).cast(WIDE), denominator)
    return half_up_div(numerator, denominator * F.lit(10 ** (scale - 3)).cast(WIDE))


def scaled_to_decimal(scaled: Column, places: int, precision: int) -> Column:
    """Turn a scaled integer (``places`` decimal places) into ``decimal(precision, places)``."""
    step = F.lit(Decimal(1).scaleb(-places)).cast(DecimalType(places + 1, places))
    return (scaled.cast(DecimalType(20, 0)) * step).cast(DecimalType(precision, places))
