"""Exact rounding of ratios and seven-day period numbers.

Means and shares are reported rounded half away from zero.  Rounding a binary
float is not exact (41/40 is 1.025 only approximately), so ratios are computed
from integers: for a numerator ``n`` standing for ``n / 10**num_scale`` and a
positive integer denominator ``d``, the value rounded to ``places`` decimals is
``sign(n) * floor((2*|n|*10**(places-num_scale) + d) / (2*d)) / 10**places``,
with the floor taken by integer division.  The result is the double nearest to
that exact decimal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """``num / 10**num_scale / den`` rounded half away from zero; NULL when den is 0 or NULL."""
    if places < num_scale:
        raise ValueError("places must be at least num_scale")
    n = num.cast("long")
    d = den.cast("long")
    scaled = F.lit(2) * F.abs(n) * F.lit(10 ** (places - num_scale)) + d
    units = F.signum(n).cast("long") * F.call_function("div", scaled, F.lit(2) * d)
    return F.when(d > 0, units.cast("double") / F.lit(float(10 ** places)))


def exact_ratio_units(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """Like :func:`exact_ratio` but returns the rounded value times ``10**places`` as a long."""
    n = num.cast("long")
    d = den.cast("long")
    scaled = F.lit(2) * F.abs(n) * F.lit(10 ** (places - num_scale)) + d
    return F.when(d > 0, F.signum(n).cast("long") * F.call_function("div", scaled, F.lit(2) * d))


def period_number(day: Column, start: str | dt.date = "2021-01-01", period_days: int = 7) -> Column:
    """``floor(days from start to day / period_days) + 1`` as BIGINT; day 0..6 is period 1."""
    start_date = dt.date.fromisoformat(start) if isinstance(start, str) else start
    days = F.datediff(day, F.lit(start_date))
    return (F.floor(days / F.lit(period_days)) + F.lit(1)).cast("long")


def cents(amount: Column) -> Column:
    """A decimal(*,2) amount as a whole number of hundredths (long)."""
    return (amount * F.lit(100)).cast("long")
