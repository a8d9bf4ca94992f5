"""Test that reports on a loaded warehouse minimize shuffle and storage of sales lines."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from tillhouse.columns import to_ddl
from tillhouse.dashboards.model_import import import_model
from tillhouse.reporting.views import product_performance
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import StoredStar, load_source_star
from tillhouse.star.schema import TABLES


def test_product_performance_aggregates_sales_before_join(spark):
    tables = {
        name: spark.createDataFrame([], to_ddl(table.columns))
        for name, table in TABLES.items()
    }
    plan = (
        product_performance(StoredStar(spark, tables))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert re.search(r"Join Inner.*Aggregate \[product_sk", plan, re.DOTALL)


def test_reporting_model_uses_zstd_compression(spark, odd_data, tmp_path):
    import_model(
        load_source_star(spark, odd_data), Warehouse(spark, str(tmp_path), "compacted")
    )
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
