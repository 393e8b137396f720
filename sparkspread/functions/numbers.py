"""Parsing, aggregation and formatting of exact decimal amounts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Keep amounts as decimals until a job outputs them, so that totals do not depend on summation order.
AMOUNT = DecimalType(36, 18)
AMOUNT_LIMIT = 1e18

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def is_decimal_number(text: Column) -> Column:
    """Check whether text is a number with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def exceeds_amount_limit(text: Column) -> Column:
    """Check whether a number written with a decimal point overflows `AMOUNT`."""
    return (F.abs(text.try_cast("double")) >= AMOUNT_LIMIT) & text.try_cast(
        AMOUNT
    ).isNull()


def point_amount(text: Column) -> Column:
    """Parse a number written with a decimal point. Return null if invalid and raise an error on overflow."""
    overflow_error = F.raise_error(
        F.concat(F.lit(f"An amount must be below {AMOUNT_LIMIT:g}, but one is "), text)
    )
    cast_fallback = (
        F.when(exceeds_amount_limit(text), overflow_error).otherwise(0).cast(AMOUNT)
    )
    return F.when(
        is_decimal_number(text), F.coalesce(text.try_cast(AMOUNT), cast_fallback)
    )


def normalize_decimal_separator(text: Column) -> Column:
    """Replace every comma with a decimal point."""
    return F.replace(text, F.lit(","), F.lit("."))


def comma_amount(text: Column) -> Column:
    """Parse a number written with a decimal comma or point. Return null if it also has thousands separators."""
    return point_amount(normalize_decimal_separator(text))


def truncate_to_euros(amount: Column) -> Column:
    """Truncate an amount toward zero, treating null as 0."""
    return F.coalesce(amount.cast("bigint"), F.lit(0))


def format_decimal_comma(amount: Column) -> Column:
    """Format an amount with a decimal comma, all significant digits, at least two decimals and no exponent."""
    digits = F.regexp_replace(amount.try_cast("string"), r"(\.\d\d\d*?)0+\z", "$1")
    return F.replace(digits, F.lit("."), F.lit(","))


def row_total(columns: Iterable[str]) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce(`{name}`, 0)" for name in columns))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def strict_sum(amount: Column | str) -> Column:
    """Sum the values in a group, returning null if any value is null."""
    return F.when(F.count(amount) == F.count("*"), F.sum(amount))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `part` as an integer percentage of `total`, rounded half to even, or null if `total` is 0."""
    return F.rint(F.try_divide(100 * part, total)).try_cast("bigint")


def cast_to_double(*columns: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that casts decimal amounts to double for reporting."""
    return {name: F.col(name).cast("double") for name in columns}
