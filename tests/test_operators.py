"""Test the distributed operators against brute-force results on multi-partition input."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, configured, create_df, collect_sorted_rows
from tillhouse.columns import INT, LONG, TEXT
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import (
    filter_to_max,
    first_per_key,
    last_per_key,
    top_n_with_ties,
)
from tillhouse.operators.history import batch_date_filter, filter_new_rows
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import join_group_aggregates
from tillhouse.operators.numbering import (
    number_rows,
    add_running_sums,
    add_surrogate_key,
)
from tillhouse.operators.profile import null_profile, value_profile
from tillhouse.operators.quantiles import median_by, with_quantile_scores
from tillhouse.operators.upsert import Upsert


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def test_row_numbers_are_contiguous_across_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id BETWEEN 25 AND 44 OR id > 92")
    numbered_rows = collect_sorted_rows(number_rows(df, "n", start=11))
    assert [row_number for _, row_number in numbered_rows] == list(range(11, 38))


@pytest.mark.parametrize("partitions", [1, 13])
def test_surrogate_keys_follow_code_point_order_regardless_of_partitioning(
    spark, chance, partitions
):
    ids = [f"AD{i:07}" for i in range(300)] + [
        "",
        " a",
        "B",
        "a",
        "é",
        "～",
        "\U0001f3e0",
    ]
    chance.shuffle(ids)
    df = create_df(spark, [(value,) for value in ids], id=TEXT).repartition(partitions)
    expected = [(value, rank) for rank, value in enumerate(sorted(ids), start=1)]
    assert collect_sorted_rows(add_surrogate_key(df, "sk", ["id"])) == expected


def test_running_sums_accumulate_when_group_spans_partitions(spark, chance):
    groups = ["hot"] * 6 + [None] * 3 + list("abcdefgh")
    rows = [
        (chance.choice(groups), step, chance.randrange(-5, 50)) for step in range(600)
    ]
    group_totals, running_sums = Counter(), []
    for group, _, amount in rows:
        group_totals[group] += amount
        running_sums.append(group_totals[group])
    expected = [
        (*row, running_sum, group_totals[row[0]])
        for row, running_sum in zip(rows, running_sums, strict=True)
    ]
    df = create_df(spark, rows, group=TEXT, step=INT, amount=INT)
    assert_same_rows(
        add_running_sums(df, ["step"], ["amount"], ["group"]).collect(), expected
    )


def test_medians_are_exact_for_odd_even_and_skewed_groups(spark, chance):
    groups = {
        f"g{size}": [chance.randrange(-20, 400) for _ in range(size)]
        for size in (1, 2, 3, 8, 500)
    }
    groups["ties"] = [4, 4, 4, 9, 9, 9]
    df = create_df(
        spark,
        [(g, value) for g, values in groups.items() for value in values],
        g=TEXT,
        v=INT,
    )
    medians_df = median_by(df.groupBy("g", "v").count(), ["g"], "v", "median")
    assert dict(medians_df.collect()) == {
        g: statistics.median(values) for g, values in groups.items()
    }


@pytest.mark.parametrize("count", [1, 4, 103])
def test_quantile_scores_count_strictly_lower_rows(spark, chance, count):
    values = [chance.choice([0, 0, chance.randrange(60)]) for _ in range(count)]
    df = create_df(spark, [(value,) for value in values], v=INT)
    expected = [
        (
            v,
            1 + 5 * sum(w < v for w in values) // count,
            1 + 5 * sum(w > v for w in values) // count,
        )
        for v in values
    ]
    scored_df = with_quantile_scores(df, {"up": F.col("v"), "down": -F.col("v")}, 5)
    assert_same_rows(scored_df.collect(), expected)


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_df(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y")],
        key=TEXT,
        seq=INT,
        value=TEXT,
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["seq"])) == [
        (None, 5, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["seq"])) == [
        (None, 5, "y"),
        ("a", 2, "x"),
    ]
    assert collect_sorted_rows(filter_to_max(df, "seq")) == [(None, 5, "y")]


def test_top_n_keeps_ties_and_null_keys(spark):
    df = create_df(
        spark,
        [(None, 9), ("a", 5), ("b", 5), ("c", 4), ("d", None)],
        name=TEXT,
        sold=INT,
    )
    assert collect_sorted_rows(top_n_with_ties(df, "sold", 2)) == [
        (None, 9, 1),
        ("a", 5, 2),
        ("b", 5, 2),
    ]


def test_join_group_aggregates_is_null_safe(spark):
    df = create_df(spark, [(None, 1), (None, 2), ("a", 4)], key=TEXT, value=INT)
    totals_df = join_group_aggregates(df, ["key"], F.sum("value").alias("total"))
    assert collect_sorted_rows(totals_df) == [(None, 1, 3), (None, 2, 3), ("a", 4, 4)]


def test_connected_components_of_long_path_star_and_cycle_graphs(spark, chance):
    nodes = chance.sample(range(10_000), 905)
    path = nodes[:400]
    star = nodes[400:900]
    cycle = nodes[900:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        (-1, -1),
    ]
    components = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, edges, a=INT, b=INT)
    ).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (path, star, cycle))
    )


@pytest.mark.parametrize("bulk_items", [100, 10, 6, 2])
def test_itemsets_match_brute_force_with_and_without_bulk_baskets(
    spark, chance, bulk_items
):
    sizes = [chance.randrange(1, 6) for _ in range(60)] + [14, 13, 12, 11, 10, 9]
    baskets = [{0, *chance.sample(range(16), size)} for size in sizes] + [
        {20, 21, 22, 23, 24}
    ] * 4
    counts = Counter(
        s
        for basket in baskets
        for n in range(1, 5)
        for s in combinations(sorted(basket), n)
    )
    num_baskets = len(baskets)
    expected = [
        (
            list(items),
            count,
            count
            / num_baskets
            / math.prod(counts[(item,)] / num_baskets for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 4
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_itemsets(
        create_df(spark, basket_items * 2, basket=INT, item=INT), 4, 4, bulk_items
    )
    assert_same_rows(itemsets_df.collect(), expected)


def test_identical_large_baskets_yield_all_subsets_up_to_max_size(spark):
    basket_items_df = spark.range(5 * 66).selectExpr(
        "id div 66 AS basket", "id % 66 AS item"
    )
    itemsets_df = frequent_itemsets(basket_items_df, min_baskets=5, max_size=3)
    size_counts_df = itemsets_df.groupBy(F.size("items"), "basket_count").count()
    assert collect_sorted_rows(size_counts_df) == [
        (2, 5, math.comb(66, 2)),
        (3, 5, math.comb(66, 3)),
    ]


def test_full_catalog_basket_is_counted_without_enumerating_subsets(spark):
    pairs_df = spark.range(80_000).selectExpr(
        "id div 2 AS basket", "id % 20000 AS item"
    )
    full_catalog_df = spark.range(20_000).selectExpr("-1L AS basket", "id AS item")
    itemsets_df = frequent_itemsets(
        pairs_df.union(full_catalog_df), min_baskets=5, max_size=4
    )
    assert collect_sorted_rows(
        itemsets_df.groupBy(F.size("items"), "basket_count").count()
    ) == [(2, 5, 10_000)]


def test_many_large_baskets_are_counted_without_enumerating_subsets(spark):
    # 75,000 rare items appear in four large baskets each; two common items appear in all 100.
    rare_items_df = spark.range(300_000).selectExpr(
        "id div 3000 AS basket", "id % 75000 AS item"
    )
    common_items_df = spark.range(200).selectExpr(
        "id div 2 AS basket", "-1 - id % 2 AS item"
    )
    small_basket_df = create_df(spark, [(100, 7), (100, 8)], basket=LONG, item=LONG)
    itemsets_df = frequent_itemsets(
        rare_items_df.union(common_items_df).union(small_basket_df),
        min_baskets=5,
        max_size=3,
    )
    assert collect_sorted_rows(itemsets_df, "items", "basket_count") == [
        ([-2, -1], 100),
        ([7, 8], 5),
    ]


def test_upsert_updates_inserts_and_is_idempotent(spark):
    upsert = Upsert(
        key="id",
        surrogate="sk",
        attributes=("name",),
        sequence="seq",
        version="version",
    )
    existing_rows = [
        ("a", 1, "old", "red"),
        ("b", 7, "old", "blue"),
        ("c", 3, "old", "green"),
    ]
    dimension_df = create_df(
        spark, existing_rows, id=TEXT, sk=LONG, name=TEXT, color=TEXT
    )
    change_rows = [
        (9, "a", "last"),
        (1, "a", "first"),
        (2, "b", None),
        (3, "z", "z1"),
        (4, "y", "y1"),
    ]
    changes_df = create_df(
        spark,
        [*change_rows, (8, "z", "z2"), (5, None, "lost")],
        seq=LONG,
        id=TEXT,
        name=TEXT,
    )

    merged_df = upsert.apply(dimension_df, changes_df)
    assert collect_sorted_rows(merged_df) == [
        ("a", 1, "last", "red", 9),
        ("b", 7, None, "blue", 2),
        ("c", 3, "old", "green", None),
        ("y", 9, "y1", None, 4),
        ("z", 8, "z2", None, 8),
    ]
    assert collect_sorted_rows(
        upsert.apply(merged_df, changes_df)
    ) == collect_sorted_rows(merged_df)


def test_batch_is_compared_only_with_history_for_its_dates(spark):
    batch_df = create_df(
        spark, [(20240301, "a"), (20240305, None), (-1, "c")], date_sk=INT, key=TEXT
    )
    history_rows = [
        (20240229, "x"),
        (20240303, None),
        (20240306, "y"),
        (20240305, "z"),
        (-1, "c"),
    ]
    history_df = create_df(spark, history_rows, date_sk=INT, key=TEXT)
    assert collect_sorted_rows(
        history_df.filter(batch_date_filter(batch_df)), "date_sk"
    ) == [(-1,), (20240305,)]
    assert (
        history_df.filter(
            batch_date_filter(batch_df, days_before=1, days_after=1)
        ).count()
        == 4
    )
    assert collect_sorted_rows(filter_new_rows(batch_df, history_df, ["key"])) == [
        (20240301, "a")
    ]


def test_profiles_include_empty_tables(spark):
    df = create_df(
        spark,
        [("\U0001f3e0", 0.0), ("ab", -0.0), ("ab", None), (None, None)],
        s=TEXT,
        n="double",
    )
    tables = {"filled": df, "empty": df.select("s").limit(0)}
    assert collect_sorted_rows(null_profile(tables)) == [
        ("empty", "s", 0, 0, 0, 0.0),
        ("filled", "n", 1, 4, 2, 50.0),
        ("filled", "s", 0, 4, 1, 25.0),
    ]
    assert collect_sorted_rows(value_profile(tables)) == [
        ("empty", "s", 0, 0, 0, 0),
        ("filled", "n", 4, 2, 1, None),
        ("filled", "s", 4, 1, 2, 5),
    ]
