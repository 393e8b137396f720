"""DuckDB SQL equivalents of this package's column expressions, used by the jobs' `sql` modules."""

from collections.abc import Iterable


def clean_text(expr: str) -> str:
    """Trim spaces and convert empty strings and NA to null."""
    return f"nullif(nullif(trim({expr}, ' '), ''), 'NA')"


def is_decimal_number(expr: str) -> str:
    """Check whether a string is a number with an optional decimal point."""
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def parse_point_amount(expr: str) -> str:
    """Parse a number written with a decimal point. Invalid input yields null."""
    return f"CASE WHEN {is_decimal_number(expr)} THEN try_cast(trim({expr}) AS DECIMAL(24, 6)) END"


def parse_comma_amount(expr: str) -> str:
    """Parse a number written with a decimal comma or point. Invalid input yields null."""
    return parse_point_amount(f"replace({expr}, ',', '.')")


def truncate_to_euros(amount: str) -> str:
    """Truncate an amount toward zero, treating null as 0."""
    return f"coalesce(trunc({amount}), 0)::BIGINT"


def row_total(columns: Iterable[str]) -> str:
    """Sum columns row-wise, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({name}, 0)" for name in columns) + ")"


def parse_timestamp_strict(expr: str, pattern: str = "%d/%m/%Y %H:%M:%S") -> str:
    """Parse a timestamp, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {expr} THEN {parsed} END"
