"""The persisted product dimension, updated incrementally from the ERP change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import LONG, conform_to_schema
from tillhouse.operators.numbering import add_surrogate_key
from tillhouse.operators.upsert import Upsert
from tillhouse.quality.constraints import ConstraintError
from tillhouse.sources.journal import BATCH_COLUMN, Journal, key_bucket
from tillhouse.sources.manifest import MANIFEST, SourceError
from tillhouse.sources.tables import Sources
from tillhouse.star import dimensions
from tillhouse.star.model import StoredStar
from tillhouse.star.schema import DIMENSIONS
from tillhouse.workspace import scratch_scope

PRODUCT_UPSERT = Upsert(
    key="product_id",
    surrogate="product_sk",
    attributes=("sku", "brand", "collection", "cost_price", "mrp", "product_status"),
    sequence="change_id",
    version="last_change_id",
)

_DIMENSION_COLUMNS = DIMENSIONS["dim_product"].columns

# The English category name is joined at read time, as it is an attribute of the category, not the product.
_STORED_COLUMNS = {
    name: dtype
    for name, dtype in _DIMENSION_COLUMNS.items()
    if name != "category_name_english"
}


class RejectedChanges:
    """A deduplicated quarantine for changes with a null `product_id`, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._journal = Journal(
            spark, folder, MANIFEST["product_changes"].columns, key_bucket("change_id")
        )

    def take_from(self, changes_df: DataFrame) -> None:
        """Append the changes with a null `product_id` that are not already quarantined."""
        invalid_df = changes_df.filter(F.isnull("product_id"))
        new_df = invalid_df.distinct().join(
            self._journal.rows(like=invalid_df), "change_id", "left_anti"
        )
        self._journal.append(self._journal.next_batch(), new_df)

    def rows(self) -> DataFrame:
        """Return all quarantined changes."""
        return self._journal.rows().drop(BATCH_COLUMN)


class ProductDimension:
    """The product dimension stored in `folder`, initialized from the product master if it does not exist.

    A merge writes only the changed products, as a single journal batch, so its changes become
    visible to readers atomically.
    """

    def __init__(self, sources: Sources, folder: str) -> None:
        self._spark = spark = sources.spark
        schema = {**_STORED_COLUMNS, PRODUCT_UPSERT.version: LONG}
        self._members = Journal(
            spark, f"{folder}/members", schema, key_bucket("product_id"), "product_sk"
        )
        self._rejected = RejectedChanges(spark, f"{folder}/quarantine")
        if not self._members.has(0):
            if not sources.provides("product_master"):
                raise SourceError(
                    f"{folder} holds no product dimension, and there is no master to start one"
                )
            with scratch_scope(spark):
                surrogate_key, *attributes = _STORED_COLUMNS
                master_df = dimensions.products(sources, translate=False).select(
                    *attributes
                )
                keyed_df = add_surrogate_key(master_df, surrogate_key, ["product_id"])
                self._members.append(
                    0, keyed_df.withColumn(PRODUCT_UPSERT.version, F.lit(None))
                )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert a batch of changes, ignoring any that are already applied or superseded."""
        batch = self._members.next_batch()
        self._rejected.take_from(changes_df)
        product_ids_df = changes_df.select("product_id").distinct()
        current_df = self._members.current(["product_id"], among=product_ids_df).drop(
            BATCH_COLUMN
        )
        max_key = self._members.highest()
        with scratch_scope(self._spark):
            self._members.append(
                batch, PRODUCT_UPSERT.changed_rows(current_df, changes_df, max_key)
            )

    def products(self) -> DataFrame:
        """Return the current row for each product, with the ID of the last change applied to it."""
        return self._members.current(["product_id"]).drop(BATCH_COLUMN)

    def applied_to(self, star: StoredStar) -> StoredStar:
        """Return `star` with this dimension as its `dim_product`, so that reports show the new attributes.

        Fact tables keep their original costs. The star schema and this dimension must derive from the
        same product master, or the facts' foreign keys would reference the wrong products.
        """
        products_df = self.products()
        if (
            star.tables["dim_product"]
            .join(products_df, ["product_sk", "product_id"], "left_anti")
            .count()
        ):
            raise ConstraintError(
                "the star's product keys are not those of this product dimension"
            )
        enriched_df = products_df.join(
            star.tables["dim_category"], "category_name", "left"
        )
        tables = {
            **star.tables,
            "dim_product": conform_to_schema(enriched_df, _DIMENSION_COLUMNS),
        }
        return StoredStar(star.spark, tables, star.calendar)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated changes that were rejected for a null `product_id`."""
        return self._rejected.rows()
