"""Grouping sets for subtotals and grand totals.

Spark's `cube` replicates every input row once per level before aggregating. Here rows are expanded
one set of attributes at a time, so callers can pre-aggregate between expansions.
"""

from __future__ import annotations

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = "level"


class Totals(Enum):
    """Which total rows to add to the grouped result."""

    NONE = auto()
    GRAND = auto()
    ROLLUP = auto()
    CUBE = auto()


@dataclass(frozen=True)
class Grouping:
    """Attributes to group by and the levels to report.

    A level is a bitmask with one bit set per rolled-up attribute. The first attribute is the most
    significant bit, as in SQL's `grouping_id`.
    """

    bits: Mapping[str, int]
    levels: frozenset[int]

    @classmethod
    def of(cls, attributes: Sequence[str], totals: Totals = Totals.NONE) -> Grouping:
        """Create a grouping by `attributes` with the given totals."""
        count = len(attributes)
        levels = {
            Totals.NONE: [0],
            Totals.GRAND: [0, 2**count - 1],
            Totals.ROLLUP: [2**num_rolled_up - 1 for num_rolled_up in range(count + 1)],
            Totals.CUBE: range(2**count),
        }[totals]
        bits = {name: 2 ** (count - 1 - index) for index, name in enumerate(attributes)}
        return cls(bits, frozenset(levels))

    @property
    def attributes(self) -> list[str]:
        """The grouping attributes, in order."""
        return list(self.bits)

    @property
    def cell(self) -> list[str]:
        """The key columns that identify a result row."""
        return [LEVEL, *self.bits]

    @property
    def grand_total(self) -> int:
        """The level that rolls up every attribute."""
        return sum(self.bits.values())

    @property
    def has_totals(self) -> bool:
        """Whether any level rolls up an attribute."""
        return any(self.levels)

    def on(self, attributes: Container[str]) -> Grouping:
        """Project the grouping and its levels onto `attributes`, preserving bit positions."""
        bits = {name: bit for name, bit in self.bits.items() if name in attributes}
        return Grouping(
            bits, frozenset(level & sum(bits.values()) for level in self.levels)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row per level, adding the bitmask to `level` and nulling rolled-up attributes."""
        if not self.has_totals:
            return df
        level_mask = F.col("_omitted")
        masked_cols = {
            name: F.when(level_mask.bitwiseAND(bit) == 0, F.col(name))
            for name, bit in self.bits.items()
        }
        return (
            df.withColumn("_omitted", F.explode(F.lit(sorted(self.levels))))
            .withColumns({**masked_cols, LEVEL: F.col(LEVEL) + level_mask})
            .drop("_omitted")
        )
