"""Exact arithmetic on scale-3 decimal rates, and statistics that handle constant series safely."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    covar_pop,
    expr,
    rint,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)

from ratemill.functions.parsing import NUMBER_PATTERN

ZERO_TOLERANCE = 1e-12


def is_finite(value: Column) -> Column:
    """Check whether a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parse_finite_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null on invalid input or overflow."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(value), value)


def to_thousandths(rate: Column) -> Column:
    """Convert a scale-3 decimal to integer thousandths for exact comparison and addition."""
    return rint(rate.cast("double") * 1000).cast("long")


def from_thousandths(thousandths: Column, precision: int) -> Column:
    """Convert integer thousandths to a scale-3 decimal."""
    return (thousandths * expr("0.001")).cast(f"decimal({precision},3)")


def ratio(rate: Column, base_rate: Column) -> Column:
    """Return `rate / base_rate` as the nearest double. Equivalent fractions give identical results."""
    return to_thousandths(rate) / to_thousandths(base_rate)


def percent_change(rate: Column, previous_rate: Column) -> Column:
    """Return the unrounded percentage change from `previous_rate`, which must be positive."""
    return (
        100
        * (to_thousandths(rate) - to_thousandths(previous_rate))
        / to_thousandths(previous_rate)
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals, truncating the quotient towards zero."""
    return call_function("div", dividend, divisor)


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide by a positive divisor and round to the nearest integer, with ties away from zero."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return integer_divide(2 * dividend + rounding_offset, 2 * divisor)


def sum_rates(rate: Column) -> Column:
    """Sum a group's scale-3 rates exactly, widening the precision to avoid overflow."""
    return F.sum(rate.cast("decimal(18,3)"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded once to three decimal places, or null if there are no rates.

    `avg` is unsuitable: it rounds to seven places first, causing double-rounding errors near ties.
    """
    decimal_total = total.cast("decimal(28,3)") * 1000
    # Decimal division is slow, so use it only for totals that could overflow a long.
    long_total = when(F.abs(decimal_total) < 2**61, decimal_total.cast("long"))
    mean_thousandths = coalesce(
        _divide_half_up(long_total, count), _divide_half_up(decimal_total, count)
    )
    return from_thousandths(when(count > 0, mean_thousandths), 10)


def rounded_percent_change(rate: Column, previous_rate: Column) -> Column:
    """Return the percentage change from a positive `previous_rate`, rounded exactly to four decimal places."""
    delta = to_thousandths(rate) - to_thousandths(previous_rate)
    scaled_pct = _divide_half_up(delta * 1_000_000, to_thousandths(previous_rate))
    return (scaled_pct * expr("0.0001")).cast("decimal(16,4)")


def median_rate(sorted_rates: Column) -> Column:
    """Return the exact median of a sorted, non-empty array of scale-3 rates."""
    size = F.size(sorted_rates)
    lower, upper = (sorted_rates[shiftright(index, 1)] for index in (size - 1, size))
    return ((lower + upper) * expr("0.5")).cast("decimal(9,4)")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def has_variation(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation_from_covariance(
    covariance: Column, stddev_x: Column, stddev_y: Column
) -> Column:
    """Compute correlation from covariance and standard deviations, clamped to [-1, 1] to handle floating-point error."""
    return snap_to_zero(clamp(try_divide(covariance, stddev_x * stddev_y), -1.0, 1.0))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of a group's non-null pairs, or null if either column is constant (e.g. a pegged rate)."""
    return when(
        has_variation(x) & has_variation(y),
        correlation_from_covariance(covar_pop(x, y), stddev_pop(x), stddev_pop(y)),
    )
