"""Read the shop's product catalog from the Windows-1252 CSV that legacy desktop tools export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import TEXT
from tillhouse.functions.text import latin1_to_cp1252, whole_number
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.manifest import CATALOG_NUMERIC_COLUMNS

CATALOG_TEXT_COLUMNS = ("product_id", "product_category_name")
CATALOG_SCHEMA = dict.fromkeys((*CATALOG_TEXT_COLUMNS, *CATALOG_NUMERIC_COLUMNS), TEXT)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog as one row per product. Non-integer values in numeric columns become null."""
    return read_csv(spark, path, CATALOG_SCHEMA, encoding="ISO-8859-1").select(
        *(latin1_to_cp1252(F.col(name)).alias(name) for name in CATALOG_TEXT_COLUMNS),
        *(whole_number(F.col(name)).alias(name) for name in CATALOG_NUMERIC_COLUMNS),
    )
