"""Evaluate measures grouped by attributes and filtered by slicers.

Fact tables are never joined to each other. Each is read once with the slicers that apply to it,
and the results are combined on their group keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import BOOLEAN, TEXT
from tillhouse.functions.dates import CALENDAR_ATTRIBUTES
from tillhouse.functions.money import null_to_zero
from tillhouse.measures.catalog import MEASURES, DerivedMeasure, Measure
from tillhouse.measures.fact_cells import aggregate_fact
from tillhouse.measures.subtotals import LEVEL, Grouping, Totals
from tillhouse.measures.time_intelligence import visible_days
from tillhouse.operators.grouping import union_by_name, sum_by
from tillhouse.operators.joins import null_safe_join
from tillhouse.star.model import ATTRIBUTES, Star
from tillhouse.star.schema import FACTS
from tillhouse.star.slicers import NO_SLICERS, Slicers

# Foreign keys that do not propagate filters: product attributes filter and group only sales.
INACTIVE_RELATIONSHIPS = {
    ("fact_inventory", "dim_product"),
    ("fact_returns", "dim_product"),
    ("fact_reviews", "dim_product"),
}


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
    totals: Totals = Totals.NONE,
    every_period: bool = False,
    catalog: Mapping[str, Measure] = MEASURES,
) -> DataFrame:
    """Return one row per group that has fact rows, with the `by` attributes and then the measures.

    Rows with an unknown dimension member form the null group. An attribute neither filters nor
    groups an unrelated fact table, whose measures repeat across that attribute's values.

    Args:
        totals: The total rows to add. They are computed from the facts, not from the other rows,
            and are identified by a leading `level` column; see `Grouping`. The `Totals.GRAND` row,
            like the single row for an empty `by`, is returned even if there are no fact rows.
        every_period: When grouping by calendar attributes only, keep periods without fact rows.
        catalog: Measure definitions by name.
    """
    known = set().union(*map(reach, FACTS))
    if unknown := {*by, *slicers.choices} - known:
        raise ValueError(f"unknown attributes: {', '.join(sorted(unknown))}")

    grouping = Grouping.of(by, totals)
    by_fact = _aggregates_by_fact(measures, catalog)

    def compute_partial(fact: str) -> DataFrame:
        attributes = reach(fact)
        return aggregate_fact(
            star, fact, by_fact[fact], grouping.on(attributes), slicers.on(attributes)
        )

    groupable_facts = [fact for fact in by_fact if reach(fact).issuperset(by)]
    if not groupable_facts:
        raise ValueError(
            f"none of the measures can be grouped by all of {', '.join(by)}"
        )
    parts = list(map(compute_partial, groupable_facts))
    if totals is Totals.GRAND or not by:
        parts.append(
            star.spark.range(1, numPartitions=1).select(
                F.lit(grouping.grand_total).alias(LEVEL)
            )
        )
    if every_period:
        parts.append(_calendar_cells(star, grouping, slicers))
    cells = sum_by(
        union_by_name(parts),
        grouping.cell,
        [name for fact in groupable_facts for name in by_fact[fact]],
    )

    for fact in [fact for fact in by_fact if fact not in groupable_facts]:
        cells = _join_coarse_measures(
            cells, compute_partial(fact), grouping.on(reach(fact)), by_fact[fact]
        )

    keys = by if totals is Totals.NONE else grouping.cell
    return cells.select(
        *keys, *(_measure_column(name, catalog).alias(name) for name in measures)
    )


def reach(fact: str) -> set[str]:
    """Return the attributes that can filter or group a fact: its own and its active dimensions'."""
    table = FACTS[fact]
    active_dimensions = (
        name for name in table.dimensions if (fact, name) not in INACTIVE_RELATIONSHIPS
    )
    fact_attributes = {
        column for column, dtype in table.columns.items() if dtype in (TEXT, BOOLEAN)
    }
    return fact_attributes.union(*(ATTRIBUTES[name] for name in active_dimensions))


def _aggregates_by_fact(
    names: Iterable[str], catalog: Mapping[str, Measure]
) -> dict[str, dict[str, Measure]]:
    by_fact: dict[str, dict[str, Measure]] = {}
    pending = list(names)
    while pending:
        name = pending.pop(0)
        if name not in catalog:
            raise ValueError(f"unknown measure: {name}")
        measure = catalog[name]
        if isinstance(measure, DerivedMeasure):
            pending.extend(measure.inputs)
        else:
            by_fact.setdefault(measure.fact, {})[name] = measure
    return by_fact


def _join_coarse_measures(
    cells: DataFrame, parts: DataFrame, coarse: Grouping, names: Iterable[str]
) -> DataFrame:
    """Join each cell to the measures of its parent cell at the `coarse` grain."""
    if not coarse.attributes:
        grand_totals = sum_by(parts, [], names).select(F.struct("*")).scalar()
        return cells.withColumn("_overall", grand_totals).select(
            *cells.columns, "_overall.*"
        )
    totals = sum_by(parts, coarse.cell, names).withColumnRenamed(LEVEL, "_coarse")
    keyed_cells = cells.withColumn(
        "_coarse", F.col(LEVEL).bitwiseAND(coarse.grand_total)
    )
    return null_safe_join(keyed_cells, totals, ["_coarse", *coarse.attributes], "left")


def _calendar_cells(star: Star, grouping: Grouping, slicers: Slicers) -> DataFrame:
    if not CALENDAR_ATTRIBUTES.keys() >= set(grouping.attributes):
        raise ValueError("every_period needs a grouping by calendar attributes only")
    days = visible_days(star, slicers).dropna().withColumn(LEVEL, F.lit(0))
    return grouping.spread(days).select(*grouping.cell)


def _measure_column(name: str, catalog: Mapping[str, Measure]) -> Column:
    measure = catalog[name]
    if isinstance(measure, DerivedMeasure):
        return measure.compute(
            *(_measure_column(input_name, catalog) for input_name in measure.inputs)
        )
    return null_to_zero(name) if measure.is_count else F.col(name)
