"""Product analytics: median prices, ABC classification, frequent itemsets, reviews and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import is_low_score, is_valid_score
from tillhouse.functions.money import null_to_zero, ratio
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.numbering import add_running_sums
from tillhouse.operators.quantiles import median_by
from tillhouse.reporting.summaries import product_sales
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.model import Star

FALLBACK_PRICE = 1000.0

# Cumulative revenue percentage thresholds for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_median_prices(
    sources: Sources, fallback: float = FALLBACK_PRICE
) -> DataFrame:
    """Return units sold and exact median price per product, using `fallback` if it has no prices."""
    lines_df = staging.lines(sources)
    units_sold_df = lines_df.groupBy("product_id").agg(
        F.sum("quantity").alias("sold_stock")
    )
    prices_df = lines_df.select("product_id", "unit_price").dropna()
    medians_df = median_by(
        prices_df.groupBy(*prices_df.columns).count(),
        ["product_id"],
        "unit_price",
        "median",
    )
    return (
        sources["product_master"]
        .join(units_sold_df, "product_id", "left")
        .join(medians_df, "product_id", "left")
        .select(
            "product_id",
            null_to_zero("sold_stock").alias("sold_stock"),
            F.coalesce("median", F.lit(fallback)).alias("median_price"),
            F.isnull("median").alias("is_fallback"),
        )
    )


def assign_abc_classes(star: Star) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above it."""
    revenue_df = product_sales(star).filter("total_revenue > 0")
    ranked_df = add_running_sums(
        revenue_df.selectExpr("product_id", "total_revenue", "1 AS products"),
        order_by=[F.desc("total_revenue"), "product_id"],
        amounts=["products", "total_revenue"],
    )
    cumulative_revenue = F.col("total_revenue_so_far")
    grand_total = F.col("total_revenue_overall")
    preceding_revenue = cumulative_revenue - F.col("total_revenue")
    abc_class = (
        F.when(preceding_revenue * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "total_revenue",
        F.col("products_so_far").alias("position"),
        ratio(cumulative_revenue, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_frequent_itemsets(
    sources: Sources, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Return product sets that appear in at least `min_baskets` orders, with their lift."""
    order_products_df = (
        sources["order_items"].select("order_id", "product_id").dropna().distinct()
    )
    basket_items_df = order_products_df.join(
        sources["shop_orders"], "order_id", "left_semi"
    )
    return frequent_itemsets(basket_items_df, min_baskets, max_size).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "basket_count",
        "lift",
    )


def summarize_reviews(star: Star) -> DataFrame:
    """Aggregate review metrics for each known product, excluding out-of-range scores."""
    score = F.col("review_score")
    review_stats_df = (
        star.rows("fact_reviews", ["product_sk", "review_score", "review_length"])
        .filter(is_valid_score(score))
        .groupBy("product_sk")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(F.col("review_length") > 0).alias("written_reviews"),
            F.avg(score).alias("avg_score"),
            F.avg(is_low_score(score).cast("int")).alias("low_score_share"),
        )
    )
    products_df = star.members("dim_product", ["product_id", "sku"])
    return products_df.join(review_stats_df, "product_sk").drop("product_sk")


def summarize_return_reasons(star: Star) -> DataFrame:
    """Aggregate returned lines, refunds and average days to return by category and reason."""
    returns_df = star.rows(
        "fact_returns", ["category", "reason", "refund_amount", "days_to_return"]
    )
    return returns_df.groupBy("category", "reason").agg(
        F.count("*").alias("returned_lines"),
        F.sum("refund_amount").alias("refund_amount"),
        F.avg("days_to_return").alias("avg_days_to_return"),
    )
