"""Test `evaluate` against a row-by-row reference implementation of the measures."""

from __future__ import annotations

from calendar import monthrange
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillhouse.functions.money import ratio
from tillhouse.measures.catalog import MEASURES, DerivedMeasure, SumMeasure
from tillhouse.measures.evaluate import evaluate
from tillhouse.measures.subtotals import Grouping, Totals
from tillhouse.registry import expected_sql
from tillhouse.settings import Period
from tillhouse.star.model import load_source_star
from tillhouse.star.queries import fact_sales
from tillhouse.star.slicers import NO_SLICERS, Between, Slicers

TESTED_MEASURES = [
    "net_revenue",
    "total_orders",
    "customers",
    "repeat_customers",
    "mtd_revenue",
    "ytd_revenue",
    "revenue_ly",
]
CALENDAR = {date(2022, 1, 1) + timedelta(offset) for offset in range(3287)}
DATE_PARTS = {
    "full_date": lambda day: day,
    "year": lambda day: day.year,
    "quarter": lambda day: (day.month + 2) // 3,
    "is_weekend": lambda day: day.weekday() > 4,
}


@pytest.fixture(scope="module")
def star(spark, odd_data):
    return load_source_star(spark, odd_data)


@pytest.fixture(scope="module")
def lines(odd_data):
    result = run_sql(odd_data, expected_sql(fact_sales, "sales_lines"))
    columns = [name for name, *_ in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def matches_selection(selection, value) -> bool:
    if isinstance(selection, Between):
        return value is not None and (selection.low or value) <= value <= (
            selection.high or value
        )
    return value in selection


def part(name: str, day: date | None):
    return day and DATE_PARTS[name](day)


def revenue(lines):
    amounts = [line["revenue"] for line in lines if line["revenue"] is not None]
    return sum(amounts) if amounts else None


def get_date_windows(days: set) -> list[set]:
    """Return the selected, month-to-date, year-to-date and prior-year dates for a result row."""
    valid_days = days - {None}
    if not valid_days:
        return [days, set(), set(), set()]
    last_day = max(valid_days)
    ytd_days = {
        last_day - timedelta(offset) for offset in range(last_day.timetuple().tm_yday)
    }
    prior_year_days = {
        date(d.year - 1, d.month, min(d.day, monthrange(d.year - 1, d.month)[1]))
        for d in valid_days
    }
    for year in (2025, 2029):
        if all(date(year, 2, day) in valid_days for day in range(1, 29)):
            prior_year_days.add(date(year - 1, 2, 29))
    return [
        days,
        {day for day in ytd_days if day.month == last_day.month},
        ytd_days,
        prior_year_days,
    ]


def brute_force_measures(lines, by, slicers, level) -> list[tuple]:
    group_cols = [
        name for index, name in enumerate(by) if not level >> (len(by) - 1 - index) & 1
    ]
    date_filters = {
        name: selection
        for name, selection in slicers.choices.items()
        if name in DATE_PARTS
    }
    line_filters = {
        name: selection
        for name, selection in slicers.choices.items()
        if name not in DATE_PARTS
    }

    periods = defaultdict(set)
    for day in [*CALENDAR, None]:
        in_period = slicers.period is None or (
            day and slicers.period.first <= day <= slicers.period.last
        )
        if in_period and all(
            matches_selection(selection, part(name, day))
            for name, selection in date_filters.items()
        ):
            periods[
                tuple(
                    (name, part(name, day)) for name in group_cols if name in DATE_PARTS
                )
            ].add(day)
    groups = defaultdict(list)
    for line in lines:
        if all(
            matches_selection(selection, line[name])
            for name, selection in line_filters.items()
        ):
            groups[
                tuple(
                    (name, line[name]) for name in group_cols if name not in DATE_PARTS
                )
            ].append(line)

    rows = []
    for period_key, days in periods.items():
        windows = get_date_windows(days)
        for group_key, group_lines in groups.items():
            selected_lines, *lines_by_window = (
                [
                    line
                    for line in group_lines
                    if (line["sale_date"] if line["in_calendar"] else None) in window
                ]
                for window in windows
            )
            if selected_lines or any(lines_by_window):
                orders = {
                    line["order_id"]: line["customer_unique_id"]
                    for line in selected_lines
                }
                repeat_customers = sum(
                    n > 1
                    for unique_id, n in Counter(orders.values()).items()
                    if unique_id
                )
                customer_ids = {line["customer_id"] for line in selected_lines}
                counts = (len(orders), len(customer_ids), repeat_customers or None)
                group_values = map(dict(period_key + group_key).get, by)
                rows.append(
                    (
                        level,
                        *group_values,
                        revenue(selected_lines),
                        *counts,
                        *map(revenue, lines_by_window),
                    )
                )
    return rows


@pytest.mark.parametrize(
    ("by", "slicers", "totals"),
    [
        (["year", "category", "gender"], NO_SLICERS, Totals.CUBE),
        (
            ["brand", "quarter"],
            Slicers(year=Between(high=2025), city=["Velmora", None]),
            Totals.GRAND,
        ),
        (["customer_id", "year"], Slicers(is_weekend=[False]), Totals.ROLLUP),
        (
            ["full_date"],
            Slicers(Period(date(2025, 2, 20), date(2025, 4, 2))),
            Totals.GRAND,
        ),
    ],
)
def test_measures_and_totals_match_brute_force(star, lines, by, slicers, totals):
    levels = Grouping.of(by, totals).levels
    expected = [
        row
        for level in levels
        for row in brute_force_measures(lines, by, slicers, level)
    ]
    assert_same_rows(
        evaluate(star, TESTED_MEASURES, by, slicers, totals).collect(), expected
    )


@pytest.mark.parametrize("measure", TESTED_MEASURES)
def test_measure_is_independent_of_other_requested_measures(star, lines, measure):
    by = ["order_id", "year"]
    slicers = Slicers(Period(date(2025, 2, 1), date(2026, 6, 15)))
    rows = [
        row
        for level in range(4)
        for row in brute_force_measures(lines, by, slicers, level)
    ]
    expected = [(*row[:3], row[3 + TESTED_MEASURES.index(measure)]) for row in rows]
    actual = evaluate(star, [measure], by, slicers, Totals.CUBE).collect()
    assert_same_rows(
        [row for row in actual if row[3]], [row for row in expected if row[3]]
    )


def test_measure_repeats_across_values_of_unrelated_attribute(star, lines):
    returns_by_gender = Counter(
        line["gender"] for line in lines if line["order_status"] == "canceled"
    )
    rows = evaluate(
        star, ["units", "returned_lines"], ["brand", "gender"], totals=Totals.CUBE
    ).collect()
    assert len({row.brand for row in rows}) > 1
    for row in rows:
        assert row.returned_lines == (
            returns_by_gender.total()
            if row.level & 1
            else returns_by_gender[row.gender]
        )


def test_fact_unrelated_to_grouping_attributes_avoids_nested_loop_join(star, lines):
    result_df = evaluate(star, ["units", "returned_lines"], ["brand"])
    returned_count = sum(line["order_status"] == "canceled" for line in lines)
    assert {row.returned_lines for row in result_df.collect()} == {returned_count}
    assert "NestedLoop" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_supports_custom_measures(star, lines):
    catalog = {
        **MEASURES,
        "freight": SumMeasure("fact_sales", "freight_cost"),
        "freight_per_unit": DerivedMeasure(("freight", "units"), ratio),
    }
    total_freight = sum(line["freight"] or 0 for line in lines)
    result_df = evaluate(star, ["freight_per_unit"], catalog=catalog)
    assert collect_sorted_rows(result_df) == [
        (pytest.approx(float(total_freight) / len(lines)),)
    ]


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        ({"measures": ["revenues"]}, "unknown measure: revenues"),
        (
            {"measures": ["units"], "slicers": Slicers(town="x")},
            "unknown attributes: town",
        ),
        ({"measures": ["marketing_spend"], "by": ["city"]}, "none of the measures"),
        (
            {"measures": ["units"], "by": ["city"], "every_period": True},
            "calendar attributes only",
        ),
    ],
)
def test_invalid_request_raises_value_error(star, request_, message):
    with pytest.raises(ValueError, match=message):
        evaluate(star, **request_)
