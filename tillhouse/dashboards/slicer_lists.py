"""Slicer options built from dimension values, including values with no sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_in_period
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.numbering import add_running_sums
from tillhouse.star.model import Star
from tillhouse.star.slicers import Slicers

# Source dimension for each slicer.
SLICER_DIMENSIONS = {
    "year": "dim_date",
    "full_date": "dim_date",
    "city": "dim_customer",
    "customer_segment": "dim_customer",
    "supplier": "dim_product",
    "category": "dim_category",
}

TEXT_SLICERS = ("city", "customer_segment", "supplier", "category")

# Target slicer -> (source slicer that filters it, dimension containing both). Category filters
# suppliers through products, but filters do not propagate back from product to category.
CROSS_FILTERS = {
    "customer_segment": ("city", "dim_customer"),
    "city": ("customer_segment", "dim_customer"),
    "supplier": ("category", "dim_product"),
}


def get_slicer_options(star: Star, attribute: str, slicers: Slicers) -> DataFrame:
    """Return a slicer's values after cross-filtering, each with a `selected` flag."""
    dimension = SLICER_DIMENSIONS[attribute]
    is_selected = slicers.on([attribute]).condition()
    if dimension == "dim_date" and slicers.period is not None:
        is_selected &= date_key_in_period(F.col("date_sk"), slicers.period)
    members_df = star.members(dimension, [attribute])
    if (
        attribute in CROSS_FILTERS
        and (source_slicer := CROSS_FILTERS[attribute][0]) in slicers.choices
    ):
        members_df = slicers.on([source_slicer]).select(
            star.members(dimension, [attribute, source_slicer])
        )
    return members_df.groupBy(attribute).agg(
        (F.count_if(is_selected) > 0).alias("selected")
    )


def rank_slicer_values(
    star: Star, attributes: Sequence[str] = TEXT_SLICERS
) -> DataFrame:
    """Return each text slicer's distinct values with their sort `position` (ascending, nulls first)."""
    values_df = union_by_name(
        star.members(SLICER_DIMENSIONS[name], [name]).selectExpr(
            f"'{name}' AS slicer", f"{name} AS value"
        )
        for name in attributes
    )
    return _with_position(values_df, ["slicer"])


def get_cross_filtered_values(star: Star) -> DataFrame:
    """Return the target slicer's options and their sort positions for each source slicer value."""
    pairs_df = union_by_name(
        star.members(dimension, [source_slicer, target_slicer]).selectExpr(
            f"'{source_slicer}' AS chosen_slicer",
            f"{source_slicer} AS chosen_value",
            f"'{target_slicer}' AS slicer",
            f"{target_slicer} AS value",
        )
        for target_slicer, (source_slicer, dimension) in CROSS_FILTERS.items()
    )
    return _with_position(pairs_df, ["chosen_slicer", "chosen_value"])


def _with_position(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    ranked_df = add_running_sums(
        df.distinct().withColumn("entries", F.lit(1)),
        ["value"],
        ["entries"],
        partition_by,
    )
    return ranked_df.selectExpr(*df.columns, "entries_so_far AS position")
