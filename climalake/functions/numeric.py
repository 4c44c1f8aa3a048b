"""Rounding, missing-value and averaging expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums behind means are taken on values fixed to six decimals, so the result
# does not depend on the order in which partial sums meet.
EXACT_SUM_TYPE = "decimal(28,6)"


def missing(c: Column) -> Column:
    """True when a value is null or NaN."""
    return c.isNull() | F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.nanvl(c, F.lit(None).cast("double"))


def positive_zero(c: Column) -> Column:
    """Turns -0.0 into 0.0 and leaves every other value alone."""
    return c + F.lit(0.0)


def round_half_even_scaled(c: Column, decimals: int = 2) -> Column:
    """Round by scaling in double precision and rounding halves to even.

    ``x * 10**d`` is rounded to the nearest integer with ties to even and
    scaled back, which is how array libraries round; 0.125 gives 0.12,
    1.015 gives 1.01 and 0.545 gives 0.55.
    """
    scale = float(10**decimals)
    return positive_zero(F.rint(c * F.lit(scale)) / F.lit(scale))


def round_half_even_decimal(c: Column, decimals: int = 1) -> Column:
    """Round a double to ``decimals`` places on its shortest decimal form, halves to even."""
    return positive_zero(F.bround(c, decimals))


def exact_sum(c: Column) -> Column:
    """Sum of values fixed to six decimals; returned as double."""
    return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: Column, n: Column | None = None) -> Column:
    """Sum of values fixed to six decimals divided by the row count."""
    return exact_sum(c) / (n if n is not None else F.count(F.lit(1)))
