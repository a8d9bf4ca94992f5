"""Read and write star schema tables, using partitioning and sort order in place of indexes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import INT, conform_to_schema
from tillhouse.functions.dates import year_from_date_key
from tillhouse.parallel import run_parallel
from tillhouse.settings import Period
from tillhouse.sources.completion import replacing_tables, require_complete
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import YEAR_PARTITION, StoredStar
from tillhouse.star.schema import DIMENSIONS, FACTS, TABLES


def write_table(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Conform `rows` to the table's schema and overwrite the table.

    Fact tables are partitioned by year and sorted by date, so date filters can prune partitions and
    skip Parquet pages. Sorting within Spark partitions avoids shuffling the whole fact table.
    """
    rows = conform_to_schema(rows, TABLES[name].columns)
    if name in DIMENSIONS:
        return warehouse.write(name, rows)
    with_year_df = rows.withColumn(YEAR_PARTITION, year_from_date_key(F.col("date_sk")))
    sorted_df = with_year_df.sortWithinPartitions(YEAR_PARTITION, "date_sk")
    return warehouse.write(name, sorted_df, partition_by=[YEAR_PARTITION], compact=True)


def publish_star(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite all seventeen star schema tables, dimensions first."""
    with replacing_tables(warehouse.spark, warehouse.folder):
        for table_names in (DIMENSIONS, FACTS):
            run_parallel(
                warehouse.spark,
                table_names,
                lambda name: write_table(warehouse, name, tables[name]),
            )


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a star schema table, including the partition column for fact tables."""
    partition_schema = {YEAR_PARTITION: INT} if name in FACTS else {}
    return warehouse.read(name, {**TABLES[name].columns, **partition_schema})


def open_star(warehouse: Warehouse) -> StoredStar:
    """Load the star schema from a warehouse, deriving its calendar range from `dim_date`."""
    require_complete(warehouse.spark, warehouse.folder, TABLES)
    tables = run_parallel(
        warehouse.spark, TABLES, lambda name: read_table(warehouse, name)
    )
    start_date, end_date = (
        tables["dim_date"].agg(F.min("full_date"), F.max("full_date")).first()
    )
    return StoredStar(warehouse.spark, tables, Period(start_date, end_date))
