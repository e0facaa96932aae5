"""Unit tests for the text, number and date column expressions."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from planwright.functions import dates, numbers, text
from planwright.rules import STEP_KEYWORDS
from tests.support import create_df, collect_sorted


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column `value` maps each input in `cases` to its expected output."""

    def assert_cases(data_type, expression, cases):
        results = (
            create_df(spark, f"value {data_type}", [(value,) for value in cases])
            .select(expression)
            .toArrow()
        )
        assert results.column(0).to_pylist() == list(cases.values())

    return assert_cases


def test_code_trims_only_trailing_spaces(check):
    check(
        "string",
        text.code("value"),
        {"A  ": "A", " a": " a", "A\t": "A\t", "  ": "", None: None},
    )


def test_strip_removes_unicode_whitespace_but_not_zero_width_characters(check):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        "\t\xa0a b\N{IDEOGRAPHIC SPACE}\n": "a b",
        zero_width: zero_width,
        None: None,
    }
    check("string", text.strip("value"), cases)


def test_blank_string_becomes_null(check):
    check("string", text.blank_to_null("value"), {" \t": None, " a ": "a", None: None})


def test_null_becomes_empty_string(check):
    check("bigint", text.to_string_or_empty("value"), {12: "12", None: ""})


def test_classification_uses_keyword_priority_regardless_of_text_position(check):
    cases = {
        "PEGAR E IMPRIMIR": "IMPRESION",
        "TROQUELAR Y EMBALAR": "OTRO",
        "escala": "CALADO",
        "MÚLTIPLE": "OTRO",
        None: "OTRO",
    }
    check("string", text.classify_by_keywords("value", STEP_KEYWORDS, "OTRO"), cases)


def test_match_keywords_applies_include_and_exclude_lists(check):
    cases = {"Placa gris": True, "ADHESIVO placa": False, "tinta": False, None: False}
    check("string", text.match_keywords("value", ["placa"], ["ADHESIVO"]), cases)


def test_name_key_normalizes_case_accents_punctuation_and_compatibility_forms(check):
    cases = {
        "Viñas  Sur S.A.": "vinassursa",
        "\N{LATIN SMALL LIGATURE FI}no Nº2": "finono2",
        "...": "",
        None: None,
    }
    check("string", text.name_key("value"), cases)


def test_non_finite_numbers_become_null(check):
    check(
        "double",
        numbers.finite_or_null("value"),
        {1.5: 1.5, nan: None, inf: None, -inf: None, None: None},
    )


def test_invalid_numbers_default_to_zero(check):
    check(
        "string",
        numbers.to_double_or_zero("value"),
        {"2.5": 2.5, "NaN": 0.0, "doce": 0.0, None: 0.0},
    )


def test_percent_rounds_half_up_and_returns_null_for_zero_denominator(check):
    cases = {800: Decimal("0.13"), 3: Decimal("33.33"), 1: Decimal("100.00"), 0: None}
    check("bigint", numbers.percent(lit(1), col("value")), cases)


def test_format_iso_date_defaults_null_to_epoch(check):
    check(
        "timestamp_ntz",
        dates.format_iso_date("value"),
        {datetime(2024, 3, 9, 23, 59): "2024-03-09", None: "1970-01-01"},
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-30",
            "2024-1-5",
            "2024",
            " 2024-01-05",
            "14/01/2025",
            "0000-01-01",
            "",
            None,
        ]
    )
    check(
        "string",
        dates.parse_date("value"),
        {"2024-02-29 17:30:00": date(2024, 2, 29), **invalid_cases},
    )


def test_weeks_start_on_monday(check):
    cases = {date(2025, 8, 31): date(2025, 8, 25), date(2025, 8, 25): date(2025, 8, 25)}
    check("date", dates.week_start(col("value")), cases)


def test_hour_start_ignores_dst_gap_in_session_timezone(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-09-08 00:30:00' AS value")
    assert collect_sorted(dst_gap_df.select(dates.hour_start("value"))) == [
        (datetime(2024, 9, 8),)
    ]


def test_subtract_months_clamps_to_month_end():
    assert dates.subtract_months(date(2024, 8, 31), 6) == date(2024, 2, 29)
    assert dates.subtract_months(date(2025, 3, 15), 6) == date(2024, 9, 15)
