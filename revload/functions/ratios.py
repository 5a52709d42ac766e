"""Ratios of decimal sums. Comparisons and rankings are exact; only reported ratios are doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue share above which support cost is flagged as toxic, and the cost per unit of load.
TOXIC_THRESHOLD = Decimal("0.30")
UNIT_COST = Decimal(1)

DIVERGENCE_FACTOR = 2


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(number, F.lit(0).cast("tinyint"))


def total(number: Column | str, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 if there are none."""
    number = F.col(number) if isinstance(number, str) else number
    return null_to_zero(F.sum(number if where is None else F.when(where, number)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(denominator > 0, ratio(numerator, denominator))


def growth(current: Column, previous: Column) -> Column:
    """Return the growth rate as a fraction, or null if the previous value is not positive."""
    return safe_divide(current - previous, previous)


def is_toxic(
    cost: Column, revenue: Column, threshold: Decimal = TOXIC_THRESHOLD
) -> Column:
    """Check whether revenue is positive and support cost exceeds ``threshold`` times revenue."""
    return (revenue > 0) & (cost > revenue * F.lit(threshold))


def is_diverging(
    mrr: Column, prior_mrr: Column, load: Column, prior_load: Column
) -> Column:
    """Check whether revenue grew and load grew at least twice as fast. Never returns null."""
    is_comparable = (prior_mrr > 0) & (prior_load > 0) & (mrr > prior_mrr)
    load_outpaces_mrr = (load - prior_load) * prior_mrr >= (
        mrr - prior_mrr
    ) * prior_load * DIVERGENCE_FACTOR
    return F.coalesce(is_comparable & load_outpaces_mrr, F.lit(False))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage as decimal(10,2), rounded half away from zero, or null on overflow.

    Integer division avoids the double rounding of a decimal division followed by a cast.
    """
    abs_num = F.abs(numerator)
    abs_denom = F.abs(denominator)
    basis_points = F.when(
        abs_num < abs_denom * 10**7,
        _integer_divide(abs_num * 20_000 + abs_denom, abs_denom * 2),
    )
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return (basis_points * sign * F.lit(Decimal("0.01"))).try_cast("decimal(10,2)")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient to 36 decimal places as a sortable struct; null if the denominator is 0.

    Equal ratios compare equal and distinct ratios stay distinct. Doubles guarantee neither.
    """
    fields = []
    for name in ("whole", "decimals", "further_decimals"):
        fields.append(_integer_divide(numerator, denominator).alias(name))
        numerator = (numerator % denominator) * 10**18
    return F.when(denominator != 0, F.struct(*fields))


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)
