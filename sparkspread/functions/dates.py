"""Helpers for day-first dates and yyyyMM month keys. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate dates with a regex so that a trade's month can be extracted as a substring without parsing the date.
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1\d|2[0-8])/(?:0[1-9]|1[0-2])|(?:29|30)/(?:0[13-9]|1[0-2])|31/(?:0[13578]|1[02])"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DAY = rf"(?:(?:{_DAY_OF_ANY_YEAR})/\d{{4}}|29/02/(?:{_LEAP_YEAR}))"
_VALID_DAY = rf"\A{_DAY}\z"
_VALID_TIMESTAMP = rf"\A{_DAY} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# Epoch of spreadsheet serial dates. The bounds correspond to 0001-01-01 and 9999-12-31.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465


def _to_iso_date(text: Column) -> Column:
    return F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))


def parse_day(text: Column) -> Column:
    """Strictly parse a dd/MM/yyyy string as a date. Return null if invalid."""
    return F.when(text.rlike(_VALID_DAY), _to_iso_date(text).try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a dd/MM/yyyy HH:mm:ss string as a timestamp without time zone. Return null if invalid."""
    iso = F.concat(_to_iso_date(text), text.substr(11, 9))
    return F.when(text.rlike(_VALID_TIMESTAMP), iso.try_cast("timestamp_ntz"))


def day_of_timestamp(text: Column) -> Column:
    """Extract the date from a strict dd/MM/yyyy HH:mm:ss string. Return null if invalid."""
    return F.when(text.rlike(_VALID_TIMESTAMP), _to_iso_date(text).try_cast("date"))


def month_of_timestamp(text: Column) -> Column:
    """Extract the yyyyMM month key from a strict dd/MM/yyyy HH:mm:ss string. Return null if invalid."""
    return F.when(
        text.rlike(_VALID_TIMESTAMP), F.concat(text.substr(7, 4), text.substr(4, 2))
    )


def day_of_serial(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, discarding the fractional time of day."""
    days = F.floor(serial)
    in_range = days.between(_FIRST_SERIAL, _LAST_SERIAL)
    return F.when(
        in_range, F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), days.cast("int"))
    )


def month_key(day: Column) -> Column:
    """Format a date as a yyyyMM string."""
    return F.replace(day.cast("string").substr(1, 7), F.lit("-"), F.lit(""))


def month_start(month: Column) -> Column:
    """Return the first day of a yyyyMM month given as a string or number, or null if invalid."""
    text = month.cast("string")
    return F.when(
        is_six_digits(text),
        F.concat_ws("-", text.substr(1, 4), text.substr(5, 2)).try_cast("date"),
    )


def is_six_digits(month: Column) -> Column:
    """Check whether a month key is exactly six digits, as in yyyyMM."""
    return month.rlike(r"\A\d{6}\z")
