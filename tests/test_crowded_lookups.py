"""Test that salting spreads a hot product key's join and aggregation across tasks without changing results."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, configured, create_df, collect_sorted_rows
from tests.test_scaling import generate_source_df, hot, get_partition_sizes
from tillhouse.measures import queries
from tillhouse.operators import lookups
from tillhouse.operators.grouping import sum_by
from tillhouse.registry import expected_sql
from tillhouse.sources.tables import Sources
from tillhouse.star import model

# Simulate a product table too large to broadcast, with skewed partitions too small for AQE to split.
NO_SKEW_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "product", [hot(3000, 1), f"nullif({hot(3000, 1)}, '0')"], ids=["known", "null"]
)
def test_hot_key_aggregation_is_spread_across_partitions(spark, monkeypatch, product):
    num_rows = 30_000
    tables = {
        "order_items": generate_source_df(
            spark, num_rows, "order_items", order_id="string(id)", product_id=product
        ),
        "shop_orders": generate_source_df(
            spark, num_rows, "shop_orders", order_id="string(id)"
        ),
        "product_master": generate_source_df(
            spark, 3000, "product_master", product_id="string(id)"
        ),
    }
    partition_sizes = []

    def spy_sum_by(rows, keys, amounts):
        partition_sizes.extend(get_partition_sizes(rows.select(*keys)))
        return sum_by(rows, keys, amounts)

    monkeypatch.setattr(lookups, "ROWS_PER_SHARE", 100)
    monkeypatch.setattr(model, "sum_by", spy_sum_by)
    with configured(spark, NO_SKEW_OPTIMIZATION_CONF):
        model.SourceStar(Sources(spark, tables=tables)).order_totals(
            ["launch_quarter"], ["profit"]
        )
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < num_rows / 15


@pytest.mark.parametrize("crowds", [{}, {None: 9}, {1: 9}, {1: 9, 2: 9, 3: 9, None: 9}])
def test_salted_join_matches_left_join_for_any_hot_keys(spark, monkeypatch, crowds):
    fact_df = create_df(
        spark,
        [(key, line) for key in (1, 2, 3, None) for line in range(9)],
        key="int",
        line="int",
    )
    lookup_df = create_df(
        spark,
        [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e")],
        key="int",
        name="string",
    )
    monkeypatch.setattr(lookups, "ROWS_PER_SHARE", 2)
    joined_df = lookups.salted_left_join(
        fact_df, lookup_df, "key", crowds, deal_by="line"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize(
    "query", [queries.date_role_measures, queries.kpi_measure_cube]
)
def test_measures_match_sql_when_every_repeated_product_is_a_hot_key(
    spark, odd_data, monkeypatch, query
):
    monkeypatch.setattr(lookups, "ROWS_PER_SHARE", 1)
    assert_matches_sql(query(spark, odd_data), odd_data, expected_sql(query))
