"""Expressions for numeric measures, which may be null, NaN or infinite in any source."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, rint, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Test whether a value is finite. Uses two comparisons to allow Parquet predicate pushdown."""
    column = _to_column(value)
    return (column > float("-inf")) & (column < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), _to_column(value))


def log_scale(value: Column | str) -> Column:
    """Compute ``ln(1 + x)``, clamping negative inputs to 0 and preserving nulls."""
    column = _to_column(value)
    return when(column > 0, log1p(column)).when(column <= 0, 0.0)


def linear_score(
    features: Sequence[Column], weights: Iterable[float], intercept: float
) -> Column:
    """Compute the weighted sum of the features plus the intercept, treating nulls as 0."""
    terms = (
        coalesce(value.cast("double"), lit(0.0)) * float(weight)
        for value, weight in zip(features, weights)
    )
    return sum(terms, lit(float(intercept)))


def cents(amount: Column | str) -> Column:
    """Convert a finite amount to whole cents, rounding its decimal representation half-up.

    The result is a decimal wide enough for amounts below 1e30, so ids misplaced in an amount column also fit.
    Casting a double to decimal is slow, so it is done only for very large amounts or those near a half cent.
    """
    scaled = _to_column(amount) * 100
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.4) & (F.abs(scaled) < 1e13)
    decimal_cents = _to_column(amount).cast("decimal(32,2)") * 100
    return when(use_fast_path, rint(scaled).cast("bigint")).otherwise(
        decimal_cents.cast("decimal(32,0)")
    )


def from_cents(amount: Column | str) -> Column:
    """Convert whole cents to currency units as a double."""
    return _to_column(amount).cast("double") / 100


def line_total(
    price: Column | str = "price", freight: Column | str = "freight_value"
) -> Column:
    """Compute order line revenue as price plus freight. Each line is one unit, so there is no quantity."""
    return _to_column(price) + _to_column(freight)


def line_cents(
    price: Column | str = "price", freight: Column | str = "freight_value"
) -> Column:
    """Compute the line total in whole cents, rounding each amount half-up first.

    Sums in cents are independent of row order, so they are safe to rank and compare for equality.
    """
    return cents(price) + cents(freight)
