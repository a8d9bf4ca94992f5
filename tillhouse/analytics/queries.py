"""Analytics queries over a directory of Parquet sources.

Queries that persist a table write it to `output_dir`. If that is omitted, the table is kept only for
the lifetime of the application.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    backlog,
    buyer_sketches,
    customers,
    fulfilment,
    growth,
    inventory,
    marketing,
    payments,
    products,
)
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import load_source_star

SCORING_DATE = date(2027, 6, 30)


def customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first order in the reporting calendar, for the CRM."""
    return customers.get_first_orders(Sources(spark, data_dir))


def person_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each person's purchases, refunds, payments and reviews across their accounts."""
    return customers.compute_person_metrics(Sources(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score each account with purchases from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(load_source_star(spark, data_dir), as_of)


def customer_identity_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each account to a household and write the result to `customer_households`."""
    households_df = customers.resolve_households(Sources(spark, data_dir))
    return Warehouse(spark, output_dir).write("customer_households", households_df)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `buyer_sketches` and merge them to estimate distinct buyers by category and period."""
    sketches_df = buyer_sketches.build_monthly_sketches(
        load_source_star(spark, data_dir)
    )
    stored_df = Warehouse(spark, output_dir).write("buyer_sketches", sketches_df)
    return buyer_sketches.estimate_buyers(stored_df)


def product_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's exact median selling price and units sold, for the ERP."""
    return products.compute_median_prices(Sources(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(load_source_star(spark, data_dir))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four products that appear in at least five orders, for cross-selling."""
    return products.find_frequent_itemsets(Sources(spark, data_dir))


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's review count, mean score and share of low scores."""
    return products.summarize_reviews(load_source_star(spark, data_dir))


def return_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returned lines, refunds and days to return by category and reason."""
    return products.summarize_return_reasons(load_source_star(spark, data_dir))


def stock_ledger_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reconciled stock counts, valuations and reorder flags to `stock_extract`."""
    extract_df = inventory.reconcile_ledger(Sources(spark, data_dir))
    return Warehouse(spark, output_dir).write("stock_extract", extract_df)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover and stock-out rate by warehouse and snapshot."""
    return inventory.turnover(Sources(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover by product and snapshot, based on recent demand."""
    return inventory.days_of_cover(Sources(spark, data_dir))


def fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ordered units that could be filled from stock, by warehouse and month."""
    return inventory.compute_fill_rates(Sources(spark, data_dir))


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's total spend, click and conversion rates, return and acquisition cost."""
    return marketing.compute_campaign_kpis(Sources(spark, data_dir))


def marketing_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on spend and cost per acquisition by channel and campaign type, for budgeting."""
    return marketing.compute_channel_performance(Sources(spark, data_dir))


def customer_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly marketing spend per newly acquired account."""
    return marketing.acquisition_cost(Sources(spark, data_dir))


def campaign_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shop revenue during each campaign with the preceding period of equal length."""
    return marketing.compute_campaign_window_sales(Sources(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's revenue, returns, late deliveries and review score."""
    return fulfilment.seller_scorecard(Sources(spark, data_dir))


def delivery_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by carrier and delivery delay."""
    return fulfilment.compute_review_impact(Sources(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times by carrier and customer state, as means hide the tail."""
    return fulfilment.compute_delivery_percentiles(Sources(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments against its item prices and freight."""
    return payments.reconcile_payments(Sources(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of annual payment value."""
    return payments.compute_payment_method_mix(load_source_star(spark, data_dir))


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day counts and value of open, unshipped and overdue orders, by state."""
    return backlog.compute_daily_backlog(Sources(spark, data_dir))


def revenue_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's annual growth into volume, price, new and lost product effects."""
    return growth.compute_revenue_bridge(load_source_star(spark, data_dir))
