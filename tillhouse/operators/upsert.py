"""SCD Type 1 upserts: the latest change overwrites the attributes, and surrogate keys stay stable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import with_defaults
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.numbering import add_surrogate_key
from tillhouse.workspace import materialize


@dataclass(frozen=True)
class Upsert:
    """Specification for upserting a change feed into a dimension.

    Attributes:
        key: The natural key shared by the feed and the dimension. Changes with a null key are ignored.
        surrogate: The dimension's surrogate key.
        attributes: The columns that a change overwrites, even with null.
        sequence: The change feed column that orders the changes.
        version: The dimension column that stores the last `sequence` applied, so that duplicate or
            stale changes are ignored.
    """

    key: str
    surrogate: str
    attributes: tuple[str, ...]
    sequence: str
    version: str

    def changed_rows(
        self, dimension_df: DataFrame, changes_df: DataFrame, max_key: int
    ) -> DataFrame:
        """Return only the updated and inserted dimension rows.

        `dimension_df` must contain at least the current rows for the keys in `changes_df`. New rows
        get surrogate keys after `max_key`, in the order of their first change.
        """
        preserved_cols = [
            name for name in dimension_df.columns if name not in self.attributes
        ]
        latest_df = (
            changes_df.filter(F.col(self.key).isNotNull())
            .groupBy(self.key)
            .agg(
                F.max(F.struct(self.sequence, *self.attributes)).alias("_latest"),
                F.min(self.sequence).alias("_first"),
            )
        )
        latest_sequence = F.col("_latest")[self.sequence]
        applied_sequence = F.col(self.version)
        upserts_df = materialize(
            latest_df.join(dimension_df.select(*preserved_cols), self.key, "left")
            .filter(applied_sequence.isNull() | (latest_sequence > applied_sequence))
            .withColumns({name: F.col("_latest")[name] for name in self.attributes})
            .withColumn(self.version, latest_sequence)
            .drop("_latest")
        )
        is_new = F.col(self.surrogate).isNull()
        inserts_df = add_surrogate_key(
            upserts_df.filter(is_new), self.surrogate, ["_first", self.key], max_key + 1
        )
        return union_by_name([upserts_df.filter(~is_new), inserts_df]).select(
            *dimension_df.columns
        )

    def apply(self, dimension_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the full dimension with the changes applied."""
        dimension_df = with_defaults(dimension_df, {self.version: None})
        upserts_df = self.changed_rows(
            dimension_df, changes_df, self.highest_key(dimension_df)
        )
        return upserts_df.unionByName(
            dimension_df.join(upserts_df, self.key, "left_anti")
        )

    def highest_key(self, dimension_df: DataFrame) -> int:
        """Return the maximum surrogate key, or 0 if the dimension is empty."""
        return dimension_df.agg(F.max(self.surrogate)).first()[0] or 0
