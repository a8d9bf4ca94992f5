"""Test each built-in query against its reference SQL."""

from __future__ import annotations

import math

import pytest

from tests.support import assert_matches_sql, collect_sorted_rows, run_sql
from tillhouse.registry import all_queries, expected_sql
from tillhouse.star.schema import FACTS

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]

# Queries that must return a row for empty input, or that have multiple steps that must each handle it.
EMPTY_SOURCE_QUERIES = [
    "dim_date",
    "dim_lookup_keys",
    "reporting_layer_refresh",
    "kpi_measure_cube",
    "repeat_purchase_rate",
    "slicer_drill_across",
    "date_role_drilldown",
    "overview_kpis",
    "overview_category_table",
    "customer_page_kpis",
    "customer_rfm_scores",
    "customer_identity_resolution",
    "frequent_product_bundles",
    "stock_cover",
    "fill_rate",
    "source_cleaning",
    "warehouse_validation",
    "product_dimension_upsert",
    "stream_order_review_match",
    "top_n_any_measure",
    "product_dimension_history",
]


@pytest.fixture(params=["small_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data, name):
    assert_matches_sql(QUERIES[name](spark, data), data, expected_sql(QUERIES[name]))


@pytest.mark.parametrize("name", EMPTY_SOURCE_QUERIES)
def test_query_on_empty_sources(spark, empty_data, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_data), empty_data, expected_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", FACTS)
def test_fact_has_expected_rows_and_sequential_keys_from_one(spark, data, name):
    fact_df = QUERIES[name](spark, data)
    key_col = FACTS[name].key
    assert_matches_sql(
        fact_df.drop(key_col), data, expected_sql(QUERIES[name], f"{name}_unnumbered")
    )
    surrogate_keys = [key for (key,) in collect_sorted_rows(fact_df, key_col)]
    assert surrogate_keys == list(range(1, len(surrogate_keys) + 1))


def test_approx_distinct_buyers_are_close_to_exact_counts(spark, data):
    query = QUERIES["approx_distinct_buyers"]
    exact = run_sql(data, expected_sql(query, "exact_distinct_buyers")).fetchall()
    estimated = {row[:3]: row[3:] for row in collect_sorted_rows(query(spark, data))}
    assert len(estimated) == len(exact)
    for *group_key, units, customers in exact:
        assert estimated[tuple(group_key)] == (
            units,
            pytest.approx(customers, rel=0.05, abs=2),
        )


def test_delivery_percentile_rank_error_is_within_half_a_percent(spark, data):
    query = QUERIES["approx_delivery_percentiles"]
    exact = run_sql(data, expected_sql(query, "sorted_delivery_hours")).fetchall()
    estimated = {row[:2]: row[2:] for row in collect_sorted_rows(query(spark, data))}
    assert len(estimated) == len(exact)
    for carrier, state, hours in exact:
        count, *quantiles = estimated[carrier, state]
        assert count == len(hours)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_bound = hours[max(math.floor((probability - 0.005) * count), 1) - 1]
            upper_bound = hours[
                min(math.ceil((probability + 0.005) * count) + 1, count) - 1
            ]
            assert lower_bound - 1e-6 <= value <= upper_bound + 1e-6


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
