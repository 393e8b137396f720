"""Tests for text, numeric and date column expressions."""

from calendar import monthrange
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparkspread.functions import dates, numbers, text
from sparkspread.runtime import create_small_dataframe
from sparkspread.study import column_name


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts a column function's output for each input, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(function, cases, data_type="string"):
        input_df = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect()) == cases
        )

    return assert_outputs


def test_clean_text(check):
    check(
        text.clean_text,
        {
            " a b ": "a b",
            "": None,
            "  ": None,
            " NA ": None,
            "na": "na",
            "\tx": "\tx",
            None: None,
        },
    )


def test_exclusion_filter_keeps_nulls(check):
    check(
        lambda value: text.is_null_or_not_in(value, ["a"]),
        {"a": False, "A": True, None: True},
    )
    check(lambda value: text.is_null_or_not_in(value, []), {"a": True, None: True})


def test_repair_encoding_fixes_repeatedly_misdecoded_text(check):
    # The mojibake is intentional test data.
    variants = ["CATALUÑA €"]
    for _ in range(6):
        variants.append(variants[-1].encode().decode("iso-8859-1"))
    check(
        text.repair_encoding,
        {variant: (variants[0], steps) for steps, variant in enumerate(variants)},
    )
    check(text.repair_encoding, {"Ã\x91": ("Ñ", 1), "Ã\x83Â\x91": ("Ñ", 2)})


def test_repair_encoding_preserves_valid_text(check):
    check(
        text.repair_encoding,
        {value: (value, 0) for value in ("ATR", "Desvíos", "Ã", "Ã\x91€", "", None)},
    )


def test_point_amount(check):
    valid = {
        "12.5": "12.5",
        " -3 ": "-3",
        "1e+05": "100000",
        "+.5": "0.5",
        "7.": "7",
        "1E-3": "0.001",
    }
    invalid = [
        "12,5",
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "1e",
        "1 0",
        "5d",
        "1\n",
        "\t1",
        None,
    ]
    check(
        numbers.point_amount,
        {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(invalid),
    )


def test_comma_amount(check):
    check(
        numbers.comma_amount,
        {
            "12,5": Decimal("12.5"),
            "-310.5": Decimal("-310.5"),
            "1,5e+04": Decimal(15_000),
        },
    )
    check(numbers.comma_amount, dict.fromkeys(["-1.234,56", "1,2,3", ",", "#VALOR"]))


def test_truncate_to_euros_rounds_toward_zero(check):
    cases = {
        "12,75": 12,
        "-12,75": -12,
        "0,99999999999999": 0,
        "999999999999999,9": 999_999_999_999_999,
        "x": 0,
    }
    check(lambda value: numbers.truncate_to_euros(numbers.comma_amount(value)), cases)


def test_format_decimal_comma_preserves_precision(check):
    cases = {"0": "0,00", "-.5": "-0,50", "1e5": "100000,00", "1e-9": "0,000000001"}
    cases |= {"98765432101.456": "98765432101,456", None: None}
    check(
        lambda value: numbers.format_decimal_comma(numbers.point_amount(value)), cases
    )


def test_percentages_round_half_to_even(check):
    check(
        lambda total: numbers.rounded_percent(F.lit(1.0), total),
        {200.0: 0, 40.0: 2, -8.0: -12, 0.0: None},
        "double",
    )


def test_strict_sum_propagates_nulls(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 1), ("b", None)], "key string, amount int"
    )
    assert dict(df.groupBy("key").agg(numbers.strict_sum("amount")).collect()) == {
        "a": 3,
        "b": None,
    }


def test_date_parsing_is_strict(check):
    check(dates.parse_day, {"29/02/2016": date(2016, 2, 29)})
    check(
        dates.parse_day,
        dict.fromkeys(
            ["29/02/2018", "1/1/2018", "2017-12-31", "01/01/2018\n", "", None]
        ),
    )
    invalid = dict.fromkeys(
        [
            "15/13/2017 00:00:00",
            "01/01/2018 24:00:00",
            "01/01/2018 00:00:60",
            "01/01/2018",
        ]
    )
    check(dates.day_of_timestamp, {"31/12/2018 23:59:59": date(2018, 12, 31)} | invalid)


def test_month_of_timestamp_accepts_only_valid_calendar_dates(check):
    days = [
        *product(range(33), range(14), (2018, 2020)),
        *product([29], [2], range(1, 10_000)),
    ]
    expected = {}
    for day, month, year in days:
        is_valid = 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        expected[f"{day:02d}/{month:02d}/{year:04d} 00:00:00"] = (
            f"{year:04d}{month:02d}" if is_valid else None
        )
    check(dates.month_of_timestamp, expected)


def test_parse_timestamp_ignores_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "Europe/Madrid")
    check(
        dates.parse_timestamp,
        {"25/03/2018 02:30:00": datetime(2018, 3, 25, 2, 30), "pendiente": None},
    )


def test_excel_serial_dates(check):
    check(
        dates.day_of_serial,
        {43131.75: date(2018, 1, 31), 0.0: date(1899, 12, 30), 1e12: None},
        "double",
    )


def test_month_keys(check):
    check(dates.month_key, {date(2018, 3, 31): "201803", None: None}, "date")
    check(
        dates.month_start, {201803: date(2018, 3, 1), 201813: None, 20183: None}, "int"
    )


def test_concept_names_convert_to_ascii_snake_case():
    assert column_name("I. G. Desvíos y Terciaria") == "i_g_desvios_y_terciaria"
    assert column_name("CANON_NC_CATALUÑA") == "canon_nc_cataluna"


@pytest.mark.parametrize("text", ["1e18", "-12345678901234567890,5", "1e99999999999"])
def test_amount_overflow_raises(spark, text):
    with pytest.raises(Exception, match="An amount must be below"):
        spark.range(1).select(numbers.comma_amount(F.lit(text))).collect()


def test_parses_large_amounts_and_extreme_exponents(spark):
    values = ["2e15", "-999999999999999999", "1e-99999999999", "0e40"]
    assert list(
        spark.range(1)
        .select(*(numbers.point_amount(F.lit(value)) for value in values))
        .first()
    ) == [
        2 * 10**15,
        1 - 10**18,
        0,
        0,
    ]
