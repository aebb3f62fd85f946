"""Generic numeric column helpers.

Casts use ``try_cast`` so that NaN, overflow and bad text give NULL instead of
failing the job under ANSI mode; means of published rates are computed in
integer hundredths so that the same half always rounds the same way.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(c: str):
    """A double column with 0 for NULL, NaN and infinite values."""
    return F.when(finite(F.col(c)), F.col(c)).otherwise(0.0)


def to_int(c):
    """Truncate toward zero to a 32-bit int; NULL, NaN and out-of-range give NULL."""
    return F.col(c).try_cast("int") if isinstance(c, str) else c.try_cast("int")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """True when the double is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def missing(c, is_double: bool) -> Column:
    """NULL, or NaN in a double column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def floor_div(a, b) -> Column:
    """Exact floor division of integers (b > 0), without a rounded quotient in between."""
    a = _col(a).cast("decimal(38,0)")
    b = _col(b).cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)").cast("long")


def rate_sum_count(c):
    """Aggregates (s, n): the sum of round(100 x rate) over finite rates, and their count."""
    c = _col(c)
    ok = finite(c)
    s = F.sum(F.when(ok, F.round(c * 100).cast("long")))
    n = F.count(F.when(ok, F.lit(1)))
    return s, n


def half_up_rate_mean(c) -> Column:
    """Mean of the finite rates, rounded half up to two places, as decimal(10,2).

    With s the sum of rates in hundredths and n their count the result is
    ((2s + n) div 2n) / 100; NULL when no rate is finite.
    """
    s, n = rate_sum_count(c)
    q = floor_div(s * 2 + n, n * 2)
    return F.when(n > 0, (q.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)"))


def mean_of_rounded_rates(c) -> Column:
    """Unrounded mean s / (100 n) of the finite rates taken in hundredths; NULL if none."""
    s, n = rate_sum_count(c)
    return F.when(n > 0, s / (n * 100.0))


def rounded_ratio_half_away(num, den, places: int = 3) -> Column:
    """num / den for integer num and den, rounded half away from zero to ``places``.

    The rounding is done on the exact rational, not on a double, so that
    published figures such as net run rates round like the hand calculation.
    NULL when den is 0 or either part is NULL.
    """
    num = _col(num).cast("decimal(38,0)")
    den = _col(den).cast("decimal(38,0)")
    scale = 10 ** places
    mag = floor_div(F.abs(num) * (2 * scale) + F.abs(den), F.abs(den) * 2)
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, sign * mag.cast("double") / scale)


def balls_from_overs(c) -> Column:
    """Balls of an overs.balls figure: 3.4 overs is 6 x 3 + 4 = 22 balls."""
    c = _col(c)
    tenths = F.when(finite(c), F.round(c * 10)).cast("long")
    return (F.floor(tenths / 10) * 6 + F.pmod(tenths, F.lit(10))).cast("long")


def one_spaced(c) -> Column:
    """Text without outer white space, and with one space for each white space inside."""
    return F.btrim(F.regexp_replace(_col(c), r"[ \t\r\n\f\x0B]+", " "))
