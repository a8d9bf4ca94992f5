from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.columns import (
    AMOUNT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    with_defaults,
)
from tillhouse.functions import dates, labels, money, text
from tillhouse.settings import Period


@pytest.fixture
def check(spark):
    """Return a helper that checks a one- or two-column function against `{input: expected}` cases."""

    def assert_cases(func, dtype, cases):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        columns = "xy"[: len(inputs[0])]
        df = create_df(spark, inputs, **dict.fromkeys(columns, dtype))
        results = df.select(func(*map(F.col, columns))).collect()
        assert dict(zip(cases, (result for (result,) in results), strict=True)) == cases

    return assert_cases


def test_date_keys_round_trip_with_sentinel_for_null(check):
    check(
        dates.date_key, DATE, {"2024-02-29": 20240229, "0987-01-02": 9870102, None: -1}
    )
    check(dates.key_to_date, INT, {20240229: date(2024, 2, 29), -1: None})


def test_shift_years_preserves_time_and_clamps_leap_day_in_non_leap_years(check):
    check(
        partial(dates.shift_years, years=8),
        TIMESTAMP,
        {"2016-02-29T23:30": datetime(2024, 2, 29, 23, 30)},
    )
    check(
        partial(dates.shift_years, years=1),
        TIMESTAMP,
        {"2016-02-29T23:30": datetime(2017, 2, 28, 23, 30)},
    )


@pytest.mark.parametrize("years", [1, 3, 4])
def test_in_period_after_shift_matches_filter_on_shifted_dates(spark, years):
    days = [
        datetime(year, 2, 26, 12) + timedelta(n)
        for year in (2016, 2017)
        for n in range(6)
    ]
    bounds = [
        date(year, 2, 27) + timedelta(n) for year in (2017, 2020) for n in range(4)
    ]
    shifted = dates.shift_years(F.col("x"), years).cast("date")
    comparisons = (
        dates.in_period_after_shift(F.col("x"), years, Period(start, end))
        == shifted.between(start, end)
        for start in bounds
        for end in bounds
    )
    assert all(
        map(
            all,
            create_df(spark, [(day,) for day in days], x=TIMESTAMP)
            .select(*comparisons)
            .collect(),
        )
    )


def test_elapsed_days_are_floored(check):
    start = "2017-08-12T00:30"
    cases = {
        (start, "2017-08-13T00:29:59.999999"): 0,
        (start, "2017-08-13T00:30"): 1,
        (start, "2017-08-12T00:29:59.999999"): -1,
        (start, "2017-08-11T00:30"): -1,
        (start, "2017-08-11T00:29"): -2,
        (start, None): None,
    }
    check(dates.elapsed_days, TIMESTAMP, cases)


def test_margin_rounds_half_away_from_zero_and_is_zero_when_undefined(check):
    cases = {
        ("0.01", "200.00"): Decimal("0.0001"),
        ("-0.01", "200.00"): Decimal("-0.0001"),
        ("0.01", "200.01"): 0,
        ("-40.00", "0.00"): 0,
        (None, "150.00"): 0,
    }
    check(money.line_margin, AMOUNT, cases)


def test_relative_change(check):
    cases = {
        ("130", "100"): 0.3,
        (None, "100"): -1.0,
        ("5", "0"): None,
        ("5", None): None,
    }
    check(money.relative_change, AMOUNT, cases)


def test_age_band_bounds_are_inclusive(check):
    cases = {
        17: None,
        18: "18-25",
        25: "18-25",
        26: "26-35",
        55: "46-55",
        56: "55+",
        100: "55+",
        101: None,
    }
    check(labels.age_band, INT, cases)


def test_stock_statuses(check):
    low_stock_cases = {
        0: "Out of Stock",
        -1: "Low Stock",
        9: "Low Stock",
        10: "Healthy",
        None: "Healthy",
    }
    check(partial(labels.low_stock_status, below=10), INT, low_stock_cases)
    reorder_cases = {
        (0, 5): "Out of Stock",
        (5, 5): "Reorder",
        (6, 5): "Healthy",
        (1, None): "Healthy",
    }
    check(labels.reorder_status, INT, reorder_cases)


def test_integers_are_parsed_strictly(check):
    valid_cases = {
        " 7 ": 7,
        "007": 7,
        "+3": 3,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid_cases = dict.fromkeys(
        ["", "NA", "12kg", "1.5", "1 2", "7\n", "\t7", "٧", "-", str(2**63)]
    )
    check(text.whole_number, TEXT, valid_cases | invalid_cases)


def test_conform_with_defaults_reorders_casts_and_fills_columns(spark):
    df = with_defaults(
        create_df(spark, [("5", "unused")], x=TEXT, y=TEXT), {"x": "0", "z": 1}
    )
    conformed_df = conform_to_schema(df, {"z": AMOUNT, "x": INT})
    assert conformed_df.dtypes == [("z", AMOUNT), ("x", INT)]
    assert conformed_df.collect() == [(1, 5)]
