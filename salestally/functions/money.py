"""Exact decimal arithmetic with half-up rounding (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, when

from salestally.functions.columns import ColumnOrName, as_column

CENTS_TYPE = "decimal(18,2)"
EXACT_AMOUNT_TYPE = "decimal(38,6)"
RATIO_SCALE = 3


def line_amount() -> Column:
    """Return unit price times quantity, or null if either is null."""
    return col("unit_price") * col("quantity")


def is_priced() -> Column:
    """Check whether a line item has both a unit price and a quantity."""
    return col("unit_price").isNotNull() & col("quantity").isNotNull()


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents."""
    return as_column(amount).cast(CENTS_TYPE)


def cast_exact_amount(amount: ColumnOrName) -> Column:
    """Cast to the standard decimal type for unrounded output amounts."""
    return as_column(amount).cast(EXACT_AMOUNT_TYPE)


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount or count with zero."""
    return coalesce(amount, lit(0))


def strict_sum(amount: ColumnOrName) -> Column:
    """Return the sum, or null if any value is null, so that missing data is visible in the report."""
    return when(count(amount) == count("*"), F.sum(amount))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide and round once to ``scale`` decimal places. Return null if the denominator is zero.

    Spark rounds the quotient of high-precision decimals to six places, so rounding again can
    change a digit. Truncating to ``scale + 1`` places avoids this double-rounding error.
    """
    scaled = as_column(numerator) * 10 ** (scale + 1)
    quotient = call_function(
        "div", scaled, when(as_column(denominator) != 0, as_column(denominator))
    )
    return F.round(quotient * lit(Decimal(1).scaleb(-scale - 1)), scale)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio for reporting: a double rounded to three places, or null if the denominator is null or zero."""
    return safe_divide(numerator, denominator, RATIO_SCALE).cast("double")


def growth_rate(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``current / base - 1``, rounded as in ``ratio``."""
    return ratio(as_column(current) - as_column(base), base)
