"""Data quality rules that flag invalid order headers. A rule evaluates to null if a compared operand is null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, least

from tallyard.functions.money import exceeds_tolerance

HEADER_AMOUNTS = ("subtotal", "discount_amount", "total")
HEADER_TIMES = ("placed_at", "created_at", "updated_at")


def total_mismatch() -> Column:
    """Flag orders whose total differs from subtotal minus discount by more than one cent."""
    return exceeds_tolerance(col("subtotal") - col("discount_amount"), "total")


def total_above_subtotal() -> Column:
    """Flag orders whose total exceeds the subtotal."""
    return col("total") > col("subtotal")


def discount_above_subtotal() -> Column:
    """Flag orders whose discount exceeds the subtotal."""
    return col("discount_amount") > col("subtotal")


def negative_amount() -> Column:
    """Flag orders with at least one negative amount."""
    return least(*HEADER_AMOUNTS) < 0


def updated_before_created() -> Column:
    """Flag orders whose ``updated_at`` is earlier than ``created_at``."""
    return col("updated_at") < col("created_at")
