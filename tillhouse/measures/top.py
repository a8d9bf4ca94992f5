"""Top-N ranking of an attribute's members by any measure, including distinct counts and ratios."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.measures.evaluate import evaluate
from tillhouse.operators.grouping import union_by_name, top_n_with_ties
from tillhouse.star.model import Star
from tillhouse.star.slicers import NO_SLICERS, Slicers
from tillhouse.workspace import materialize


@dataclass(frozen=True)
class TopN:
    """A filter for the top `count` values of `attribute` by `measure`, including ties."""

    count: int
    attribute: str
    measure: str

    def members(
        self, star: Star, slicers: Slicers, measures: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize and return the top members with their `rank` and the given measures."""
        cells = evaluate(
            star,
            list(dict.fromkeys([*measures, self.measure])),
            [self.attribute],
            slicers,
        )
        top_members = top_n_with_ties(cells, self.measure, self.count)
        return materialize(top_members.select(self.attribute, "rank", *measures))

    def narrow(self, slicers: Slicers, members: DataFrame) -> Slicers:
        """Return the slicers with the attribute filtered to `members`."""
        return Slicers(
            slicers.period,
            **{**slicers.choices, self.attribute: members.select(self.attribute)},
        )


def top_n_with_total(
    star: Star, top_n: TopN, measures: Sequence[str], slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the measures for each top member, plus a combined `is_total` row if there are any.

    The total is evaluated on the facts, so an order shared by several members is counted once.
    """
    members = top_n.members(star, slicers, measures)
    parts = [members.select(F.lit(False).alias("is_total"), "*")]
    if not members.isEmpty():
        total = evaluate(star, measures, slicers=top_n.narrow(slicers, members))
        parts.append(total.withColumn("is_total", F.lit(True)))
    return union_by_name(parts)
