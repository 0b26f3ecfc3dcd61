"""Monetary arithmetic. Amounts use decimal types, so results do not depend on summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, struct, try_divide

from tallyard.functions.columns import ColumnOrName, as_column

AMOUNT = "decimal(18,2)"
AMOUNT_SUM = "decimal(28,2)"
ONE_CENT = Decimal("0.01")


def rounded_mean(
    amount: ColumnOrName, count: ColumnOrName, result_type: str = AMOUNT
) -> Column:
    """Return ``amount / count`` to 2 decimal places, rounding half away from zero; null when the count is 0."""
    return F.round(try_divide(amount, count), 2).cast(result_type)


def unrounded_mean(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``amount / count`` as a double; null when the count is 0."""
    return try_divide(as_column(amount).cast("double"), count)


def mean_sort_key(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Build a sort key for the exact ``amount / count``: a struct of whole cents and 18 fractional digits.

    Equal ratios get equal keys, which floating-point division does not guarantee.
    """
    cents = (as_column(amount) * 100).cast("decimal(30,0)")
    count = as_column(count)
    remainder = (cents % count).cast("decimal(19,0)") * lit(Decimal(10**18))
    return struct(
        call_function("div", cents, count), call_function("div", remainder, count)
    )


def exceeds_tolerance(
    left: ColumnOrName, right: ColumnOrName, tolerance: Decimal | float = ONE_CENT
) -> Column:
    """Check whether two values differ by more than ``tolerance``; null when either is null."""
    return F.abs(as_column(left) - as_column(right)) > lit(tolerance)
