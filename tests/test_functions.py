"""Tests for column expressions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, concat_ws

from tests.helpers import at, create_df, collect_sorted_rows
from tilth.functions import agronomy, numeric, temporal, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts the result of ``expression`` for each ``(*inputs, expected)`` case."""

    def assert_expression(schema: str, expression, cases: list[tuple]):
        input_df = create_df(
            spark,
            f"place int, {schema}",
            [(index, *case[:-1]) for index, case in enumerate(cases)],
        )
        assert [
            value
            for _, value in collect_sorted_rows(input_df.select("place", expression))
        ] == [case[-1] for case in cases]

    return assert_expression


def test_anomaly_flags_and_severities_at_thresholds(check):
    flags = concat(*agronomy.anomaly_flags().values())
    flags_and_severities = concat_ws(
        " ", flags, agronomy.LOG_SEVERITY.grade(), agronomy.DASHBOARD_SEVERITY.grade()
    )
    cases = [
        (12, 16, 42, "0000 Critical Warning"),
        (43, 33, 88, "0000 Critical Warning"),
        (11.99, 25, 60, "1001 Critical Critical"),
        (43.01, 25, 60, "1001 Normal Normal"),
        (25, 33.01, 60, "0101 Critical Critical"),
        (25, 15.99, 60, "0101 Normal Normal"),
        (13, 25, 89, "0011 Critical Warning"),
        (14, 32, 41.99, "0011 Warning Warning"),
        (18, 30, 88.01, "0011 Normal Normal"),
        (None, None, None, "0000 Normal Normal"),
        (None, 34, None, "0101 Critical Critical"),
    ]
    check(
        "soil_moisture_pct double, temperature_c double, humidity_pct double",
        flags_and_severities,
        cases,
    )


def test_evapotranspiration_index(check):
    cases = [
        (25, 9, 0.12),
        (15, 4, 0.062),
        (35, 10, 0.157),
        (20, 0, 0.0),
        (20, -1, None),
        (None, 4, None),
    ]
    check("t double, s double", agronomy.et0_index(col("t"), col("s")), cases)


def test_days_check_counts_leap_day(check):
    season = (date(2024, 2, 1), date(2024, 3, 1))
    cases = [
        (*season, 29, 1),
        (*season, 28, 0),
        (*season, None, 0),
        (None, season[1], 29, 0),
    ]
    check(
        "a date, b date, n bigint",
        agronomy.days_check(col("a"), col("b"), col("n")),
        cases,
    )


def test_clamp_and_round_half_even_handle_nulls_and_ties(check):
    cases = [
        (9.2, 10),
        (45.5, 45),
        (20.126, 20.13),
        (20.125, 20.12),
        (20.375, 20.38),
        (None, None),
    ]
    check(
        "x double", numeric.round_half_even(numeric.clamp(col("x"), 10, 45), 2), cases
    )


def test_numbers_are_parsed_strictly(check):
    invalid_cases = [
        (value, None)
        for value in ("21,4", "17 mm", "12d", "0x10", "Infinity", "NAN", "", None)
    ]
    valid_cases = [("21.4", 21.4), (" -3 ", -3), (".5", 0.5), ("1e3", 1000)]
    check("x string", numeric.parse_number(col("x")), valid_cases + invalid_cases)
    integer_cases = [("120", 120), ("120.0", 120), ("120.5", None), ("9" * 20, None)]
    check("x string", numeric.parse_integer(col("x")), integer_cases + invalid_cases)


def test_case_conversion_matches_python(check):
    names = [
        "black-eyed PEA",
        "pearl MILLET",
        "épeautre ",
        "ÉPEAUTRE",
        " rice",
        "o'hare 2nd",
        "a",
        "",
    ]
    check(
        "x string",
        text.capitalize(col("x")),
        [(name, name.capitalize()) for name in names],
    )
    check(
        "x string", text.title_case(col("x")), [(name, name.title()) for name in names]
    )


def test_normalize_crop_name_is_idempotent(check):
    cases = [
        (" CORN ", "Maize"),
        ("maize", "Maize"),
        ("sweet corn", "Sweet Corn"),
        (None, None),
    ]
    normalized = text.normalize_crop_name(col("x"))
    check("x string", normalized, cases)
    check("x string", text.normalize_crop_name(normalized), cases)


def test_dates_and_timestamps_are_parsed_strictly_as_utc(check):
    invalid_dates = [
        "2025-02-30",
        "2025-2-1",
        "2025",
        "2025-02-01 ",
        "2025-02-01\n",
        "0000-01-01",
        "soon",
    ]
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        *((value, None) for value in invalid_dates),
    ]
    check("x string", temporal.parse_date(col("x")), cases)
    invalid_timestamps = [
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:60",
        "2025-03-09T02:30:00",
        "2025-03-09",
    ]
    cases = [
        ("2025-03-09 02:30:00", at("2025-03-09T02:30")),
        *((value, None) for value in invalid_timestamps),
    ]
    check("x string", temporal.parse_time(col("x")), cases)


def test_timestamps_are_truncated_and_formatted_in_utc(check):
    dst_gap_ts = at("2025-03-09T02:30:00.999")
    pre_epoch_ts = at("1969-12-31T23:59:59.5")
    formatted = concat_ws("|", temporal.format_utc("t"), temporal.utc_date("t"))
    cases = [
        (dst_gap_ts, "2025-03-09 02:30:00 UTC|2025-03-09"),
        (pre_epoch_ts, "1969-12-31 23:59:59 UTC|1969-12-31"),
        (None, ""),
    ]
    check("t timestamp", formatted, cases)
    cases = [
        (dst_gap_ts, at("2025-03-09T02:00")),
        (pre_epoch_ts, at("1969-12-31T23:00")),
    ]
    check("t timestamp", temporal.period_start("t", temporal.HOUR), cases)
