"""Dataset specifications for charts, cards and tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.measures.catalog import MEASURES, SumMeasure
from tillhouse.measures.evaluate import evaluate
from tillhouse.measures.subtotals import LEVEL, Totals
from tillhouse.measures.top import TopN
from tillhouse.operators.grouping import share_of_total, sum_by, top_n_with_ties
from tillhouse.operators.joins import null_safe_join
from tillhouse.star.model import Star
from tillhouse.star.slicers import Slicers
from tillhouse.workspace import materialize


@dataclass(frozen=True)
class Visual:
    """A report visual, defined by its measures and grouping attributes.

    Attributes:
        total_row: Add a grand total row, flagged by a leading `is_total` column.
        top: Keep only the top N members. The ranking measure and attribute need not appear in
            the visual.
        shares: Maps each extra column to a measure, computed as a share of the displayed rows' total.
    """

    measures: tuple[str, ...]
    by: tuple[str, ...] = ()
    total_row: bool = False
    top: TopN | None = None
    shares: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.total_row and (self.top or self.shares):
            raise ValueError(
                "a total row cannot be combined with a top filter or shares"
            )

    def alongside(self, other: Visual) -> Visual:
        """Merge two visuals with the same grouping so that they share one fact table scan."""
        if (self.by, self.total_row, self.top) != (
            other.by,
            other.total_row,
            other.top,
        ):
            raise ValueError("the visuals do not show the same rows")
        measures = tuple(dict.fromkeys(self.measures + other.measures))
        return replace(self, measures=measures, shares={**self.shares, **other.shares})

    def dataset(self, star: Star, slicers: Slicers) -> DataFrame:
        """Build the visual's unsorted dataset. Charts drop rows where every measure is null."""
        keys: list[Column | str] = list(self.by)
        if self.top:
            df = self._top_rows(star, slicers)
        elif self.total_row:
            df = evaluate(star, self.measures, self.by, slicers, Totals.GRAND)
            keys.insert(0, (F.col(LEVEL) > 0).alias("is_total"))
        else:
            df = evaluate(star, self.measures, self.by, slicers)
            if self.by:
                df = df.dropna(how="all", subset=self.measures)
        value_columns = [name for name in df.columns if name not in (LEVEL, *self.by)]
        share_columns = (
            share_of_total(measure).alias(name) for name, measure in self.shares.items()
        )
        return df.select(*keys, *value_columns, *share_columns)

    def display_order(self) -> list[Column]:
        """Return sort keys: tables by label with the total last, charts by first measure descending."""
        primary_sort = F.asc("is_total") if self.total_row else F.desc(self.measures[0])
        return [primary_sort, *map(F.asc, self.by)]

    def _top_rows(self, star: Star, slicers: Slicers) -> DataFrame:
        top = self.top
        measures = list(dict.fromkeys([*self.measures, top.measure]))
        group_by = list(dict.fromkeys([*self.by, top.attribute]))
        agg_df = evaluate(star, measures, group_by, slicers)
        if self.by == (top.attribute,):
            return top_n_with_ties(agg_df, top.measure, top.count).select(
                *group_by, *self.measures, "rank"
            )

        if not all(isinstance(MEASURES[name], SumMeasure) for name in measures):
            # Non-additive measures (counts, ratios) cannot be rolled up, so rescan the fact table.
            return evaluate(
                star,
                self.measures,
                self.by,
                top.narrow(slicers, top.members(star, slicers)),
            )

        agg_df = materialize(agg_df)
        top_df = top_n_with_ties(
            sum_by(agg_df, [top.attribute], [top.measure]), top.measure, top.count
        )
        filtered_df = null_safe_join(
            agg_df, top_df.select(top.attribute), [top.attribute], "left_semi"
        )
        return sum_by(filtered_df, self.by, self.measures)
