"""Tests that a full star schema build shares lookups across facts and matches standalone fact builds."""

from __future__ import annotations

from tests.support import rows_to_dicts, collect_sorted_rows, create_sources
from tillhouse import workspace
from tillhouse.plans.queries import warehouse_rebuild_kept_keys
from tillhouse.star.facts import build_fact, build_star
from tillhouse.star.schema import DIMENSIONS, FACTS


def test_load_and_rebuild_materialize_order_lookup_once(
    spark, odd_data, tmp_path, monkeypatch
):
    original_stored_in = workspace._stored_in
    input_files = []

    def spy_stored_in(folder, df, *options):
        input_files.append(" ".join(df.inputFiles()))
        return original_stored_in(folder, df, *options)

    monkeypatch.setattr(workspace, "_stored_in", spy_stored_in)
    warehouse_rebuild_kept_keys(spark, odd_data, str(tmp_path), "rebuilt")
    assert sum("shop_orders.parquet" in files for files in input_files) == 1


def test_reviews_use_first_product_even_with_duplicate_order_item_ids(spark):
    order_ids = (
        "plain",
        "copied",
        "tied",
        "tied_known",
        "tied_unknown",
        "unnumbered",
        "no_lines",
    )
    sources = create_sources(
        spark,
        shop_orders=[{"order_id": order_id} for order_id in order_ids],
        order_reviews=[
            {"order_id": order_id, "review_id": "r"}
            for order_id in (*order_ids, "plain", "no_order")
        ],
        product_master=[{"product_id": "b"}, {"product_id": "c"}],
        order_items=rows_to_dicts(
            "order_id order_item_id product_id",
            *[("plain", 2, "b"), ("plain", 1, "c")],
            *[("copied", 1, "c"), ("copied", 1, "c")],
            *[("tied", 1, "c"), ("tied", 1, "b")],
            *[("tied_known", 1, "c"), ("tied_known", 1, "z")],
            *[("tied_unknown", 1, "c"), ("tied_unknown", 1, "a")],
            *[("unnumbered", None, "c"), ("unnumbered", 1, "b")],
        ),
    )
    star = build_star(sources)
    assert collect_sorted_rows(star["fact_reviews"], "order_id", "product_sk") == [
        ("copied", 2),
        ("no_lines", None),
        ("plain", 2),
        ("plain", 2),
        ("tied", 1),
        ("tied_known", 2),
        ("tied_unknown", None),
        ("unnumbered", 2),
    ]
    standalone_df = build_fact(
        sources, "fact_reviews", {name: star[name] for name in DIMENSIONS}
    )
    _, *columns = FACTS["fact_reviews"].columns
    assert collect_sorted_rows(star["fact_reviews"], *columns) == collect_sorted_rows(
        standalone_df, *columns
    )
