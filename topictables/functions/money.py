"""Revenue arithmetic.

Prices are doubles, and floating-point sums depend on the order of addition. Any sum reported in
cents is paired with an exact decimal sum, so that partitioning and batch boundaries cannot change
how a half cent is rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import DecimalType

from topictables.functions.columns import as_column, is_finite

MONEY_DECIMAL = DecimalType(38, 12)

# At this magnitude a double has lost cent precision, so the decimal sum adds no accuracy.
_CENT_PRECISION_LIMIT = 1e14


def is_valid_price(price: Column | str = "price") -> Column:
    """Return true if the price is finite and positive."""
    return (as_column(price) > 0) & is_finite(price)


def sum_where(condition: Column, amount: Column | str = "price") -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, as_column(amount)).otherwise(0.0))


def to_decimal(price: Column | str = "price") -> Column:
    """Cast a positive price to a decimal that sums without overflow, or null if too large for cent precision."""
    price = as_column(price)
    return when(price < _CENT_PRECISION_LIMIT, price.cast(MONEY_DECIMAL))


def round_to_dollar_amount(
    revenue: str = "revenue", exact_revenue: str = "exact_revenue"
) -> Column:
    """Round a revenue total half up to two decimal places."""
    return when(
        col(revenue) < _CENT_PRECISION_LIMIT, F.round(exact_revenue, 2).cast("double")
    ).otherwise(col(revenue))


def to_cents(revenue: str = "revenue", exact_revenue: str = "exact_revenue") -> Column:
    """Convert a revenue total to whole cents, rounded half up, or null on 64-bit overflow."""
    return when(
        col(revenue) < _CENT_PRECISION_LIMIT,
        (F.round(exact_revenue, 2) * 100).cast("long"),
    ).otherwise((col(revenue) * 100).try_cast("long"))
