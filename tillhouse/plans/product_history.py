"""An SCD Type 2 product dimension: every version of each product with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import (
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    with_defaults,
)
from tillhouse.operators.history import filter_new_rows, filter_to_batch_keys
from tillhouse.operators.numbering import add_running_sums
from tillhouse.plans.product_dimension import PRODUCT_UPSERT, RejectedChanges
from tillhouse.sources.journal import BATCH_COLUMN, Journal, key_bucket
from tillhouse.sources.manifest import MANIFEST
from tillhouse.sources.tables import Sources
from tillhouse.workspace import materialize, scratch_scope

_STATE = MANIFEST["product_changes"].columns
_TRACKED_ATTRIBUTES = PRODUCT_UPSERT.attributes
_VALIDITY_COLUMNS = {
    "from_change_id": LONG,
    "to_change_id": LONG,
    "valid_from": TIMESTAMP,
    "valid_to": TIMESTAMP,
}
_VERSION_COLUMNS = {
    "product_id": TEXT,
    "version": LONG,
    **{name: _STATE[name] for name in _TRACKED_ATTRIBUTES},
    **_VALIDITY_COLUMNS,
    "is_current": BOOLEAN,
}


class ProductHistory:
    """The product history stored in `folder`, initialized from the product master if it does not exist.

    Every change is logged, even a no-op, because a late-arriving change can turn a no-op into a new
    version. A merge recomputes and writes only the products that have new changes.
    """

    def __init__(self, sources: Sources, folder: str) -> None:
        self._spark = spark = sources.spark
        self._states = Journal(
            spark, f"{folder}/states", _STATE, key_bucket("product_id")
        )
        self._versions = Journal(
            spark, f"{folder}/versions", _VERSION_COLUMNS, key_bucket("product_id")
        )
        self.rejected = RejectedChanges(spark, f"{folder}/quarantine")
        if not self._versions.has(0):
            master_df = self._states.append(
                0, with_defaults(sources["product_master"], dict.fromkeys(_STATE))
            )
            initial_values = {
                **dict.fromkeys(_VALIDITY_COLUMNS),
                "version": 1,
                "is_current": True,
            }
            self._versions.append(0, with_defaults(master_df, initial_values))

    def merge(self, changes_df: DataFrame) -> None:
        """Open a new version for each change to a tracked attribute, and close the previous version."""
        self.rejected.take_from(changes_df)
        valid_df = conform_to_schema(
            changes_df.dropna(subset="product_id"), _STATE
        ).distinct()
        with scratch_scope(self._spark):
            logged_df = self._states.rows(like=valid_df).drop(BATCH_COLUMN)
            new_df = materialize(filter_new_rows(valid_df, logged_df, ["change_id"]))
            history_df = filter_to_batch_keys(
                logged_df, new_df.select("product_id").distinct(), ["product_id"]
            )
            # Write the state log last, so a retry reprocesses the changes after a failure between the writes.
            self._versions.append(
                self._versions.next_batch(), _versions(history_df.unionByName(new_df))
            )
            self._states.append(self._states.next_batch(), new_df)

    def versions(self) -> DataFrame:
        """Return one row per product and version."""
        return self._versions.current(["product_id"]).drop(BATCH_COLUMN)


def _versions(states_df: DataFrame) -> DataFrame:
    """Build versions by self-joining on row number, as a window would skew on a frequently changed product."""

    def add_version(df: DataFrame) -> DataFrame:
        df = df.select(*_STATE, F.lit(1).alias("rows"))
        numbered_df = add_running_sums(
            df, ["change_id"], ["rows"], within=["product_id"]
        )
        return materialize(
            numbered_df.select(*_STATE, F.col("rows_so_far").alias("version"))
        )

    join_keys = ["product_id", "version"]
    version = F.col("version")
    attributes = F.struct(*_TRACKED_ATTRIBUTES)
    states_df = add_version(states_df)
    prev_df = states_df.select(
        "product_id", (version + 1).alias("version"), attributes.alias("before")
    )
    versions_df = add_version(
        states_df.join(prev_df, join_keys, "left").filter(
            ~attributes.eqNullSafe(F.col("before"))
        )
    )
    valid_to_df = versions_df.selectExpr(
        "product_id",
        "version - 1 AS version",
        "change_id AS to_change_id",
        "changed_at AS valid_to",
    )
    return (
        versions_df.withColumnsRenamed(
            {"change_id": "from_change_id", "changed_at": "valid_from"}
        )
        .join(valid_to_df, join_keys, "left")
        .withColumn("is_current", F.isnull("to_change_id"))
    )
