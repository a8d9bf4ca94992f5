"""Exact frequent itemset mining up to a maximum size, growing itemsets one item at a time.

Spark's FP-growth has no size limit, so five identical baskets of forty items would yield 2**40 itemsets.
This uses the same pattern-growth approach (Han, Pei and Yin, 2000), one size per pass. A basket is stored
as a frequent prefix and a tail of candidate extensions. Identical baskets are merged, and each pass
prunes infrequent extensions, so cost scales with the frequent itemsets rather than with all subsets.

Items are ordered by ascending support. Popular items come last, so they never prefix a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.numbering import add_surrogate_key
from tillhouse.workspace import materialize

LARGE_BASKET_ITEMS = 100

# Chunk size: the number of items from one long basket that a task expands into prefixes.
_RUN_ITEMS = 32


def frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    bulk_threshold: int = LARGE_BASKET_ITEMS,
) -> DataFrame:
    """Find the itemsets of 2 to `max_size` items that appear in at least `min_baskets` baskets.

    `basket_items` has two non-null columns, basket and item. The result has the sorted `items`, their
    `basket_count` and their `lift`: that count divided by the count expected under independence.

    Bulk baskets, with more than `bulk_threshold` items, are the most expensive to expand. Their support
    is instead counted by intersecting per-item lists of basket IDs. They are expanded only to generate
    candidates found in no other basket, so they keep just the items in at least `min_baskets` of them.
    """
    basket_items = materialize(basket_items.toDF("basket", "item").distinct())
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    bulk = materialize(
        basket_sizes.filter(F.col("count") > bulk_threshold).selectExpr(
            "basket", "basket AS bulk"
        )
    )
    basket_items = basket_items.join(bulk, "basket", "left")

    bulk_basket_ids = F.collect_list("bulk").alias("in_bulk")
    item_support = basket_items.groupBy("item").agg(
        F.count("*").alias("support"), bulk_basket_ids
    )
    items = add_surrogate_key(
        item_support.filter(F.col("support") >= min_baskets),
        "code",
        ["support", "item"],
    )
    is_regular_basket = F.isnull("bulk")
    empty_prefix = F.array().cast("array<bigint>")
    branches = (
        basket_items.join(
            items.select("item", "code", F.size("in_bulk").alias("bulk_baskets")),
            "item",
        )
        .filter(is_regular_basket | (F.col("bulk_baskets") >= min_baskets))
        .groupBy("basket", is_regular_basket.cast("int").alias("baskets"))
        .agg(F.sort_array(F.collect_list("code")).alias("tail"))
        .select(empty_prefix.alias("prefix"), "tail", "baskets")
    )

    itemsets = [items.withColumn("prefix", empty_prefix)]
    for size in range(2, max_size + 1):
        branches = _expand_branches(
            _prune_branches(branches, itemsets[-1]) if size > 2 else branches
        )
        itemsets.append(
            materialize(
                _find_frequent_extensions(branches, itemsets[-1], items, min_baskets)
            )
        )
    return _decode_itemsets(
        union_by_name(itemsets[1:]), items.drop("in_bulk"), basket_sizes.count()
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Merge identical branches, then move each item in turn from the tail to the prefix.

    The merge shuffle also distributes a long tail across tasks. Each task expands one chunk of items
    and receives only the tail from that chunk onward.
    """
    merged = (
        branches.filter(F.size("tail") > 1)
        .selectExpr("*", f"explode(sequence(1, size(tail) - 1, {_RUN_ITEMS})) AS start")
        .groupBy("prefix", F.expr("slice(tail, start, size(tail)) AS tail"))
        .agg(F.sum("baskets").alias("baskets"))
    )
    return (
        materialize(merged)
        .selectExpr(
            "*", f"explode(sequence(1, least({_RUN_ITEMS}, size(tail) - 1))) AS taken"
        )
        .selectExpr(
            "array_append(prefix, element_at(tail, taken)) AS prefix",
            "slice(tail, taken + 1, size(tail)) AS tail",
            "baskets",
        )
    )


def _find_frequent_extensions(
    branches: DataFrame, itemsets: DataFrame, items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the frequent one-item extensions of `itemsets`, with the bulk baskets that contain them."""
    is_in_bulk = F.size("in_bulk") > 0
    prefixes = itemsets.filter(is_in_bulk).selectExpr(
        "array_append(prefix, code) AS prefix", "in_bulk AS so_far"
    )
    bulk_basket_ids = F.coalesce(F.array_intersect("so_far", "in_bulk"), F.array())
    return (
        branches.select("prefix", F.explode("tail").alias("code"), "baskets")
        .groupBy("prefix", "code")
        .agg(F.sum("baskets").alias("baskets"))
        .join(prefixes, "prefix", "left")
        .join(items.filter(is_in_bulk).select("code", "in_bulk"), "code", "left")
        .withColumn("in_bulk", bulk_basket_ids)
        .selectExpr(
            "prefix", "code", "in_bulk", "baskets + size(in_bulk) AS basket_count"
        )
        .filter(F.col("basket_count") >= min_baskets)
    )


def _prune_branches(branches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Filter each tail to the items that form a frequent itemset with its prefix."""
    extensions = itemsets.groupBy("prefix").agg(F.collect_list("code").alias("viable"))
    extendable = null_safe_join(
        branches.filter("size(tail) > 1"),
        extensions.filter("size(viable) > 1"),
        ["prefix"],
    )
    return extendable.withColumn(
        "tail", F.sort_array(F.array_intersect("tail", "viable"))
    )


def _decode_itemsets(
    itemsets: DataFrame, items: DataFrame, num_baskets: int
) -> DataFrame:
    lift = (
        F.col("basket_count")
        * F.pow(F.lit(num_baskets), F.size("codes") - 1)
        / F.product("support")
    )
    return (
        itemsets.select(
            F.array_append("prefix", F.col("code")).alias("codes"), "basket_count"
        )
        .withColumn("code", F.explode("codes"))
        .join(items, "code")
        .groupBy("codes", "basket_count")
        .agg(F.sort_array(F.collect_list("item")).alias("items"), lift.alias("lift"))
        .select("items", "basket_count", "lift")
    )
