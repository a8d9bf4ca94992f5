"""Scalability tests for scan pruning, skew handling and avoiding Python UDFs."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import configured, collect_sorted_rows
from tillhouse.analytics.buyer_sketches import estimate_buyers, build_monthly_sketches
from tillhouse.dashboards.refresh import _widen_date_filter
from tillhouse.operators.joins import join_group_aggregates
from tillhouse.registry import all_queries
from tillhouse.settings import Period
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import facts
from tillhouse.star.dimensions import build_dimensions
from tillhouse.star.model import SourceStar, StoredStar, load_source_star
from tillhouse.star.schema import FACTS
from tillhouse.star.slicers import Slicers
from tillhouse.star.storage import write_table

QUERIES = all_queries()
NUM_LINES = 90_000

# Disable automatic broadcast joins and lower the AQE thresholds to simulate terabyte-scale inputs.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without the metadata truncation that `explain` applies."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        *Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    ]


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = get_partition_sizes(df)
    return max(sizes) / sum(sizes)


def generate_source_df(
    spark, num_rows: int, source_name: str, **column_exprs: str
) -> DataFrame:
    """Generate a source DataFrame from SQL expressions over the row number `id`; other columns are null."""
    expressions = (f"{sql} AS {column}" for column, sql in column_exprs.items())
    df = spark.range(num_rows, numPartitions=12).selectExpr(*expressions)
    return Sources(spark)[source_name].unionByName(df, allowMissingColumns=True)


def hot(num_keys: int, remainder: int) -> str:
    return (
        f"string(if(id % 3 = {remainder}, 0, pmod(hash(id, {remainder}), {num_keys})))"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return sources where one hot order, product and customer key each cover a third of the referencing rows."""
    tables = {
        "order_items": generate_source_df(
            spark,
            NUM_LINES,
            "order_items",
            order_id=hot(30_000, 0),
            order_item_id="int(id)",
            product_id=hot(3000, 1),
        ),
        "shop_orders": generate_source_df(
            spark,
            30_000,
            "shop_orders",
            order_id="string(id)",
            customer_id=hot(20_000, 2),
            order_purchase_timestamp="make_timestamp_ntz(2017, int(id % 2) + 1, 1, 0, 0, 0)",
        ),
        "product_master": generate_source_df(
            spark, 3000, "product_master", product_id="string(id)"
        ),
        "customer_profiles": generate_source_df(
            spark, 20_000, "customer_profiles", customer_id="string(id)"
        ),
    }
    return Sources(spark, tables=tables)


def test_sales_fact_uses_skew_joins_for_order_product_and_customer_keys(spark, skewed):
    dimensions = build_dimensions(skewed, FACTS["fact_sales"].dimensions)
    with configured(spark, LARGE_SCALE_CONF):
        sales_df = facts.sales(skewed, dimensions).select(
            "order_item_id", "product_sk", "customer_sk"
        )
        assert len(sales_df.collect()) == NUM_LINES
        skew_join_keys = set(
            re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(sales_df))
        )
        assert skew_join_keys >= {"order_id", "product_id", "customer_id"}
        assert max_partition_share(sales_df) < 0.1


def test_seller_lookup_skips_shuffle_when_sellers_are_empty(spark, skewed):
    dimensions = build_dimensions(skewed, FACTS["fact_sales"].dimensions)
    with configured(spark, LARGE_SCALE_CONF):
        items_df = facts.with_seller_keys(skewed["order_items"], skewed, dimensions)
        assert "hashpartitioning(seller_id" not in get_physical_plan(items_df)
        assert (
            collect_sorted_rows(items_df, "seller_sk", "geography_sk")
            == [(None, None)] * NUM_LINES
        )


def test_seller_lookup_uses_skew_join_when_only_geography_is_broadcast(spark, skewed):
    items_df = generate_source_df(
        spark,
        NUM_LINES,
        "order_items",
        order_id="string(id % 30000)",
        seller_id=hot(9000, 0),
    )
    sources = skewed.replacing(
        order_items=items_df,
        sellers=generate_source_df(
            spark, 9000, "sellers", seller_id="string(id)", seller_zip_code_prefix="'1'"
        ),
        geolocation=generate_source_df(
            spark, 3, "geolocation", geolocation_zip_code_prefix="string(id)"
        ),
    )
    dimensions = build_dimensions(sources, FACTS["fact_sales"].dimensions)
    with configured(
        spark, LARGE_SCALE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ):
        sales_df = facts.sales(sources, dimensions).select(
            "order_id", "seller_sk", "geography_sk"
        )
        assert len(sales_df.collect()) == NUM_LINES
        assert "seller_id" in re.findall(
            r"Join\(skew=true\) \[(\w+)#", get_physical_plan(sales_df)
        )

        sizes = get_partition_sizes(
            facts.with_seller_keys(
                items_df.select("order_id", "seller_id"), sources, dimensions
            )
        )
        assert sum(sizes) == NUM_LINES and max(sizes) <= 3 * median(sizes)


def test_page_date_filters_are_pushed_down_to_dashboard_extract_scan(spark, small_data):
    star = load_source_star(spark, small_data)
    page_slicers = [
        Slicers(Period(date(2026, 3, 1), date(2026, 3, 31))),
        Slicers(year=2026, month=2, city="Ash"),
    ]
    widened_slicers = [_widen_date_filter(star, slicers) for slicers in page_slicers]
    plan = get_physical_plan(
        star.rows_for_any("fact_sales", ["net_sales"], widened_slicers)
    )
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01T00:00)" in plan
    assert "LessThan(order_purchase_timestamp,2018-04-01T00:00)" in plan


def test_join_group_aggregates_splits_hot_key_across_partitions(spark, skewed):
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = join_group_aggregates(
            skewed["order_items"], ["product_id"], F.max("order_item_id").alias("last")
        )
        assert max_partition_share(joined_df) < 0.1


def test_buyer_estimates_are_accurate_and_ignore_duplicates_and_row_order(
    spark, skewed
):
    def collect_estimates(df: DataFrame) -> list[tuple]:
        sketches_df = build_monthly_sketches(
            SourceStar(skewed.replacing(order_items=df))
        )
        return collect_sorted_rows(
            estimate_buyers(sketches_df), "year", "month", "approx_customers"
        )

    items_df = skewed["order_items"]
    baseline = collect_estimates(items_df.coalesce(1))
    assert collect_estimates(items_df.union(items_df).repartition(5)) == baseline
    exact_count = (
        SourceStar(skewed).rows("fact_sales", ["customer_id"]).distinct().count()
    )
    assert baseline[0] == (None, None, pytest.approx(exact_count, rel=0.04))


@pytest.mark.parametrize(
    "name",
    [
        "executive_daily",
        "cohort_retention_triangle",
        "kpi_measure_cube",
        "revenue_period_to_date",
        "revenue_year_over_year",
        "overview_category_table",
        "sales_page_monthly_trend",
        "person_value_profile",
        "seller_scorecard",
        "stock_cover",
        "campaign_window_sales",
        "foreign_key_audit",
    ],
)
def test_reports_scan_order_items_once_with_only_equi_joins_and_no_python_udfs(
    spark, small_data, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert plan.count("order_items.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_single_batch_journal_is_read_without_join(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), {"id": "bigint"})
    journal.append(0, spark.range(3))
    assert "Join" not in get_physical_plan(journal.current(["id"]))


def test_source_star_prunes_columns_and_dimensions_and_pushes_down_filters(
    spark, small_data
):
    slicers = Slicers(Period.years(2025, 2025), city="Velmora")
    plan = get_physical_plan(
        load_source_star(spark, small_data).rows("fact_sales", ["net_sales"], slicers)
    )
    assert "product_master" not in plan
    assert "ReadSchema: struct<order_id:string,price:decimal(10,2)>" in plan
    assert "EqualTo(city,Velmora)" in plan
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01T00:00)" in plan


def test_period_filter_prunes_stored_fact_partitions(spark, small_data, tmp_path):
    payments_df = facts.build_fact(Sources(spark, small_data), "fact_payments")
    stored_df = write_table(
        Warehouse(spark, str(tmp_path)), "fact_payments", payments_df
    )
    star = StoredStar(spark, {"fact_payments": stored_df})
    plan = get_physical_plan(
        star.rows("fact_payments", ["payment_value"], Slicers(Period.years(2025, 2025)))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*date_year#\d+ >= 2025", plan)
    assert "GreaterThanOrEqual(date_sk,20250101)" in plan
