"""Scalar column expressions.

Money is ``decimal(18,6)``; sums and averages are rounded half up (away from zero for
non-negative values) exactly, never through doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.config import BASE_TIME_MICROS, FRAUD_COST_MULTIPLIER, HIGH_VALUE_LIMIT

MICROS_PER_DAY = 86_400_000_000


def _event_micros(seconds_col: str) -> str:
    return f"({BASE_TIME_MICROS} + CAST(round({seconds_col} * 1000000) AS BIGINT))"


def event_ts(seconds_col: str = "time_seconds") -> Column:
    """Event instant: the clock start plus elapsed seconds, kept to the microsecond."""
    return F.expr(f"timestamp_micros({_event_micros(seconds_col)})")


def event_date(seconds_col: str = "time_seconds") -> Column:
    """UTC calendar date of :func:`event_ts`, independent of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST({_event_micros(seconds_col)} DIV {MICROS_PER_DAY} AS INT))"
    )


def cost_if_fraud(amount: str = "amount", multiplier: Decimal = FRAUD_COST_MULTIPLIER) -> Column:
    """Money lost if the payment is a fraud: amount times the multiplier, half up to 6 places."""
    return F.round(F.col(amount) * F.lit(multiplier), 6).cast("decimal(18,6)")


def high_value(amount: str = "amount", limit: Decimal = HIGH_VALUE_LIMIT) -> Column:
    """True for payments at or above the manual-review limit."""
    return F.col(amount) >= F.lit(limit)


def _rate_units(num: Column, den: Column) -> Column:
    top = (F.lit(2_000_000) * num.cast("long") + den.cast("long")).cast("decimal(20,0)")
    bottom = (F.lit(2) * den.cast("long")).cast("decimal(20,0)")
    # The quotient's fraction is a multiple of 1/bottom, far above the 18 decimals kept.
    return F.floor(top / bottom)


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half up to 4 places, as ``decimal(9,4)``.

    Integer arithmetic: ``floor((2e6 * num + den) / (2 * den))`` is the rate in units of 1e-4.
    """
    units = _rate_units(numerator, denominator).cast("decimal(18,0)")
    return F.when(denominator > 0, (units * F.lit(Decimal("0.0001"))).cast("decimal(9,4)"))


def money_sum(col: Column | str, places: int = 2) -> Column:
    """Exact sum of a decimal money column, rounded half up to ``places``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.sum(c.cast("decimal(38,6)")), places).cast(f"decimal(38,{places})")


def avg_half_up(col: Column | str, places: int = 2) -> Column:
    """Exact mean of a non-negative decimal column, rounded half up to ``places``.

    Spark divides at scale 6; when that quotient sits exactly on a rounding midpoint, the
    exact comparison ``sum < quotient * n`` decides whether the true mean lies below it.
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast("decimal(38,6)"))
    n = F.count(c).cast("decimal(20,0)")
    q = total / n
    rounded = F.round(q, places)
    shifted = q * F.lit(10 ** places)
    on_midpoint = (shifted - F.floor(shifted)) == F.lit(Decimal("0.5"))
    step = F.lit(Decimal(1).scaleb(-places))
    exact = F.when(on_midpoint & (total < q * n), rounded - step).otherwise(rounded)
    return F.when(F.count(c) > 0, exact.cast(f"decimal(38,{places})"))


def avg_from_totals(total: Column, n: Column, places: int = 2) -> Column:
    """``total / n`` rounded half up to ``places`` exactly, for non-negative totals; null when
    ``n`` is 0.  The same rule as :func:`avg_half_up`, from stored sums and counts."""
    t = total.cast("decimal(38,6)")
    nd = n.cast("decimal(20,0)")
    q = t / nd
    rounded = F.round(q, places)
    shifted = q * F.lit(10 ** places)
    on_midpoint = (shifted - F.floor(shifted)) == F.lit(Decimal("0.5"))
    step = F.lit(Decimal(1).scaleb(-places))
    exact = F.when(on_midpoint & (t < q * nd), rounded - step).otherwise(rounded)
    return F.when(n > 0, exact.cast(f"decimal(38,{places})"))


def tf_flag(col: Column | str) -> Column:
    """Render a boolean-like value as ``T`` or ``F``; any other value is returned unchanged.

    After trimming and lower-casing, ``t``, ``true`` and ``1`` mean true and ``f``, ``false``
    and ``0`` mean false.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    norm = F.lower(F.trim(c))
    return F.when(norm.isin("t", "true", "1"), F.lit("T")).when(
        norm.isin("f", "false", "0"), F.lit("F")
    ).otherwise(c)


def nan_label(col: Column | str) -> Column:
    """String form of a value for chart labels; a missing value prints as ``nan``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("nan"))
