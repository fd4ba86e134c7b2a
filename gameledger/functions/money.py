"""Money arithmetic on decimals.

Doubles from the logs are first taken to 15 significant digits, so that the
noise of binary fractions (``0.7 + 0.105`` is ``0.80499999...``) does not decide
a half cent, and then rounded half away from zero.  Dollar amounts are a
decimal division of the rounded local amount by the rounded rate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gameledger.schemas import MONEY, SUM_MONEY

_SIGNIFICANT = T.DecimalType(38, 12)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(value, places: int) -> Column:
    """Round a double half away from zero after taking it to 15 significant digits.

    NULL, NaN and infinities give NULL.  The result is a decimal with
    ``places`` fractional digits.
    """
    v = _col(value)
    significant = F.format_string("%.14e", v).try_cast(_SIGNIFICANT)
    return F.when(v.isNull(), F.lit(None)).otherwise(F.round(significant, places))


def money(value) -> Column:
    """A double amount as stored money: 15 significant digits, then cents."""
    return round_half_away(value, 2).cast(MONEY)


def price_in_dollars(amount, rate) -> Column:
    """Dollars for a local amount at a rate of local units per dollar.

    ``rate`` comes rounded by ``money``, once per rate and not per purchase.  The
    amount is rounded to cents first, and the quotient half away from zero.  A rate that rounds to zero fails the job, since
    the amount cannot be priced and silently dropping it would hide revenue.
    """
    cents = money(amount)
    return (
        F.when(
            rate == 0,
            F.raise_error(F.lit("exchange rate rounds to 0.00; cannot price purchase")),
        )
        .otherwise(F.round(cents / rate, 2))
        .cast(MONEY)
    )


def sum_money(value) -> Column:
    """Exact sum of stored money, NULLs skipped, NULL when there is no value."""
    return F.sum(_col(value)).cast(SUM_MONEY)


def ratio(numerator, denominator, places: int, precision: int = 38) -> Column:
    """Decimal ratio rounded half away from zero; never integer division.

    A zero or NULL denominator gives NULL.  The numerator is taken as
    decimal(28,10) (exact for sums of cents and for counts) so the quotient
    keeps 20 fractional digits before rounding.
    """
    n = _col(numerator).cast(T.DecimalType(28, 10))
    d = _col(denominator)
    q = n / d.cast(T.DecimalType(20, 0))
    return (
        F.when(d == 0, F.lit(None))
        .otherwise(F.round(q, places))
        .cast(T.DecimalType(precision, places))
    )
