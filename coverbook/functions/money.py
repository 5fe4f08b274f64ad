"""Convert floating-point source amounts to exact decimals, and compute their sums and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, try_divide
from pyspark.sql.types import DecimalType

from coverbook.schemas import AMOUNT, TOTAL


def is_missing_amount(amount: Column) -> Column:
    """Check whether a floating-point amount is null or NaN."""
    return amount.isNull() | isnan(amount)


def zero_if_missing(amount: Column) -> Column:
    """Replace null or NaN with zero."""
    return coalesce(nanvl(amount, lit(0.0)), lit(0.0))


def to_cents(amount: Column) -> Column:
    """Round the amount's decimal representation to the nearest cent, with ties away from zero.

    Return null for NaN, infinities and amounts that overflow decimal(12,2).
    """
    return amount.try_cast(AMOUNT)


def cents_or_zero(amount: Column) -> Column:
    """Apply ``to_cents`` to a delta, treating a missing value as zero (no change)."""
    return to_cents(zero_if_missing(amount))


def as_total(amount: Column, decimal_type: DecimalType = TOTAL) -> Column:
    """Cast an amount to the decimal type used for totals, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(decimal_type)


def total(amount: Column | str, decimal_type: DecimalType = TOTAL) -> Column:
    """Aggregate non-null amounts into an exact sum, or 0 if there are none."""
    return as_total(F.sum(amount), decimal_type)


def mean_amount(amount_sum: Column, amount_count: Column) -> Column:
    """Divide a sum by its count, rounding half up to the cent; return null if the count is 0.

    ``avg`` rounds to six decimal places first, so means just under half a cent would round up.
    """
    return try_divide(amount_sum.cast(TOTAL), amount_count).cast(AMOUNT)
