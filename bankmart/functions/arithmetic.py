"""Exact money arithmetic.

Money is decimal throughout, so sums do not depend on partitioning. Ratios
are rounded half away from zero from the exact quotient: a decimal division
keeps only a limited number of places, which can round a value just below a
tie up to it before the final rounding, so ``ratio`` divides integers instead.
"""

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bankmart.constants import REVENUE_TYPES

_UNSCALED = "decimal(38,0)"


def is_revenue(type_col: Column, revenue_types=REVENUE_TYPES) -> Column:
    """True when the type is exactly one of the revenue types, False otherwise (NULL included)."""
    return F.coalesce(type_col.isin(*revenue_types), F.lit(False))


def revenue_amount(type_col: Column, amount: Column, revenue_types=REVENUE_TYPES) -> Column:
    """The amount for a revenue type, else 0, so a month without revenue still sums to 0.00."""
    return F.when(is_revenue(type_col, revenue_types), amount).otherwise(F.lit(Decimal("0.00")))


def _ansi_session() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.ansi.enabled", "true").lower() == "true"


def sum_money(col: Column) -> Column:
    """Sum of a decimal(18,2) column as decimal(22,2).

    Under ANSI mode (Spark's default) the rows are summed as whole cents in a
    64-bit integer, several times cheaper per row than the 28-digit decimal
    buffer of a decimal sum. It is just as exact: an overflow fails the job
    instead of wrapping, and the total becomes a decimal again once per group.
    Without ANSI mode the decimals are summed directly.
    """
    if not _ansi_session():
        return F.sum(col).cast("decimal(22,2)")
    cents = (col.cast("decimal(18,2)") * 100).cast("bigint")
    return (F.sum(cents).cast("decimal(22,0)") / 100).cast("decimal(22,2)")


def ratio(numerator: Column, denominator: Column, places: int, scale: int = 1,
          precision: int = None) -> Column:
    """``numerator * scale / denominator`` rounded half away from zero to ``places``.

    NULL when either side is NULL or the denominator is 0. Both sides are read
    as decimals with 2 places (money or counts); the result is
    ``decimal(precision, places)``, by default decimal(20,1) for one place and
    decimal(22,2) for two.
    """
    if precision is None:
        precision = 20 if places == 1 else 22
    # Unscaled integers: value * 100 for both sides, exact for 2-place decimals and counts.
    num = (numerator.cast("decimal(38,2)") * 100).cast(_UNSCALED)
    den = (denominator.cast("decimal(38,2)") * 100).cast(_UNSCALED)
    n = num * (scale * 10 ** places)
    # Half away from zero on magnitudes: floor((2|n| + |d|) / (2|d|)).
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((n < 0) != (den < 0), -magnitude).otherwise(magnitude)
    step = F.lit(Decimal(1).scaleb(-places)) if places > 0 else F.lit(Decimal(1))
    value = (signed.cast(_UNSCALED) * step).cast(f"decimal({precision},{places})")
    return F.when(den != 0, value)
