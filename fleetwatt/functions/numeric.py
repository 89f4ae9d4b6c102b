"""Sums, means and rounding that match decimal arithmetic.

Measures are recorded with a few decimal places, so aggregates often land exactly on a rounding tie.
A plain floating-point sum falls on either side of the tie, depending on how rows were partitioned.
Casting every reading to a decimal fixes that, but costs more than scanning the table. Feeds are
therefore summed as doubles in an order-independent way, and only the far fewer aggregated rows
are summed and rounded as decimals.

The ``*_sql`` functions return the same expressions as SQL strings, for use in catalog views.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quotient is treated as a rounding tie if it is within the error of sixteen floating-point operations of
# that tie, unless the two differ in the first five discarded digits.
_RELATIVE_TOLERANCE = 2.0**-49
_MAX_SCALED_TOLERANCE = 5e-6


def known(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise rank NaN above every number."""
    return F.nanvl(value, F.lit(None))


def exact_sum(value: str) -> Column:
    """Sum a column or SQL expression, ignoring null and NaN. Return null if no values remain."""
    return F.expr(sum_sql(value))


def sum_or_zero(value: str) -> Column:
    """Sum like ``exact_sum``, but return 0 instead of null."""
    return F.expr(f"coalesce({sum_sql(value)}, 0d)")


def exact_mean(value: str) -> Column:
    """Average a column or SQL expression, ignoring null and NaN. Return null if no values remain."""
    return F.expr(mean_sql(value))


def rounded_total(value: str, places: int) -> Column:
    """Sum as decimals, ignoring null and NaN, and round half away from zero. Return null if no values remain."""
    return F.expr(total_sql(value, places))


def round_half_away(value: Column, places: int) -> Column:
    """Round a mean or ratio to ``places`` decimals, with ties going away from zero."""
    scaled = value * 10.0**places
    return _unscale(F.round(scaled + _rounding_tolerance(scaled)), places)


def round_half_even(value: Column, places: int) -> Column:
    """Round a mean or ratio to ``places`` decimals, with ties going to the even digit."""
    scaled = value * 10.0**places
    # The two roundings differ only at a tie. Their midpoint is then exact, and rint rounds it to even.
    return _unscale(
        F.rint(
            (
                F.rint(scaled + _rounding_tolerance(scaled))
                + F.rint(scaled - _rounding_tolerance(scaled))
            )
            / 2
        ),
        places,
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Preserves null, which ``least`` alone would skip."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def sum_sql(value: str, divisor: str = "1") -> str:
    """Return SQL for the sum of ``value`` divided by an integer ``divisor``.

    Units and millionths are summed separately. Both are integers, which doubles add exactly up to 2**53,
    and a single division then gives the double nearest to the true result. Digits beyond the sixth
    decimal place go into a third sum, so nothing is truncated.
    """
    number = f"nanvl({value}, NULL)"
    units = f"rint({number})"
    millionths = f"rint({number} * 1e6)"
    fraction_sum = f"sum(if({number} = {units}, 0d, {millionths} - {units} * 1e6))"
    residual_sum = f"sum(if({number} = {units}, 0d, {number} - {millionths} / 1e6))"
    # 1e6 / 2**20. Scaling the numerator and denominator by a power of two is exact and prevents overflow.
    scaled_million = "0.95367431640625d"
    quotient = f"try_divide(sum({units}) * {scaled_million} + {fraction_sum} / 1048576, {divisor} * {scaled_million})"
    return f"({quotient} + try_divide({residual_sum}, {divisor}))"


def mean_sql(value: str) -> str:
    return sum_sql(value, divisor=f"count(nanvl({value}, NULL))")


def round_sql(value: str, places: int) -> str:
    """Return the SQL equivalent of ``round_half_away``."""
    scaled = f"({value}) * 1e{places}"
    tolerance = f"least(greatest({scaled} * {_RELATIVE_TOLERANCE}, -{_MAX_SCALED_TOLERANCE}), {_MAX_SCALED_TOLERANCE})"
    return f"(round({scaled} + {tolerance}) / 1e{places} + 0d)"


def total_sql(value: str, places: int, rounding: str = "round", shift: int = 0) -> str:
    """Return SQL for ``sum(value) / 10**shift``, rounded before the cast to double regardless of magnitude.

    ``rounding`` is ``round`` for ties away from zero, or ``bround`` for ties to even.
    Individual values of more than twenty digits have no fractional part and are summed as doubles.
    """
    decimal_value = f"try_cast({value} AS decimal(28, 8))"
    rounded_sum = (
        f"double({rounding}(sum({decimal_value}), {places - shift}) * 1e-{shift}BD)"
    )
    overflow_sum = f"sum(if(abs({value}) < 1e20, 0d, nanvl({value}, NULL))) / 1e{shift}"
    return f"(coalesce({rounded_sum}, 0d) + {overflow_sum})"


def _rounding_tolerance(scaled: Column) -> Column:
    return F.least(
        F.greatest(scaled * _RELATIVE_TOLERANCE, F.lit(-_MAX_SCALED_TOLERANCE)),
        F.lit(_MAX_SCALED_TOLERANCE),
    )


def _unscale(scaled: Column, places: int) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return scaled / 10.0**places + 0.0
