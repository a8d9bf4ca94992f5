"""Load a CSV export of the star schema into typed warehouse tables, enforcing key constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import null_safe_join
from tillhouse.parallel import run_parallel
from tillhouse.plans.etl import read_export
from tillhouse.quality.constraints import (
    foreign_key_violations,
    key_violations,
    require_valid_keys,
)
from tillhouse.reporting.stored_views import publish_views
from tillhouse.sources.completion import replacing_tables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import Tables
from tillhouse.star.model import YEAR_PARTITION
from tillhouse.star.schema import DIMENSIONS, FACTS
from tillhouse.star.storage import read_table, write_table
from tillhouse.workspace import materialize, scratch_scope

QUARANTINE = "quarantine"

_BROKEN_RULES_COLUMN = "broken_rules"


def load_warehouse(export_dir: str, warehouse: Warehouse) -> None:
    """Run `load_tables` on a CSV export, materializing the fact tables so they are parsed only once."""
    spark = warehouse.spark
    exported_tables = read_export(spark, export_dir)
    with scratch_scope(spark):
        facts = run_parallel(
            spark, FACTS, lambda name: materialize(exported_tables[name], compact=True)
        )
        load_tables(exported_tables | facts, warehouse)


def load_tables(tables: Tables, warehouse: Warehouse) -> None:
    """Reset the warehouse, load all seventeen tables (dimensions first) and publish the views.

    An invalid dimension key aborts the load before anything is overwritten. Fact rows that violate a
    primary or foreign key constraint are routed to the `quarantine` table as JSON, with the violated
    rules. Null foreign keys are allowed. Summaries of the previous facts are unavailable until they
    are refreshed. Every table is fully overwritten, so the load is idempotent.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        require_valid_keys({name: tables[name] for name in DIMENSIONS})
    with scratch_scope(spark), replacing_tables(spark, warehouse.folder):
        warehouse.reset()
        dimensions = run_parallel(
            spark, DIMENSIONS, lambda name: write_table(warehouse, name, tables[name])
        )
        load_facts({name: tables[name] for name in FACTS}, dimensions, warehouse)
        publish_views(warehouse)


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Count each fact table's loaded rows (by year) and rejected rows."""
    loaded_dfs = (
        read_table(warehouse, name).selectExpr(
            f"'{name}' AS table_name",
            "'loaded' AS outcome",
            f"{YEAR_PARTITION} AS year",
        )
        for name in FACTS
    )
    rejected_df = warehouse.read(QUARANTINE).selectExpr(
        "table_name", "'rejected' AS outcome"
    )
    outcomes_df = union_by_name([*loaded_dfs, rejected_df])
    return outcomes_df.groupBy(*outcomes_df.columns).agg(
        F.count("*").alias("row_count")
    )


def load_facts(facts: Tables, dimensions: Tables, warehouse: Warehouse) -> None:
    """Write valid rows to the fact tables and invalid rows to the quarantine table.

    Invalid keys are computed first. The wide fact rows are then joined only to that small set, and
    only for rules that have violations, rather than to every dimension.
    """
    violation_dfs = [
        key_violations(facts),
        foreign_key_violations({**dimensions, **facts}),
    ]
    violations_df = materialize(union_by_name(violation_dfs))
    # Safe to collect: at most one row per schema constraint.
    violated_rules = sorted(
        violations_df.select("table_name", "column_name", "rule").distinct().collect()
    )
    flagged_facts = {
        name: _with_broken_rules(name, facts[name], violations_df, violated_rules)
        for name in FACTS
    }

    def write_output(name: str) -> DataFrame:
        if name == QUARANTINE:
            return warehouse.write(
                name, union_by_name(_rejected(*fact) for fact in flagged_facts.items())
            )
        return write_table(
            warehouse,
            name,
            flagged_facts[name].filter(F.col(_BROKEN_RULES_COLUMN) == ""),
        )

    run_parallel(warehouse.spark, [*FACTS, QUARANTINE], write_output)


def _with_broken_rules(
    name: str, rows: DataFrame, violations_df: DataFrame, violated_rules: Sequence[Row]
) -> DataFrame:
    label_cols = []
    for table, column, rule in violated_rules:
        if table != name:
            continue
        label_cols.append(f"_rule_{len(label_cols)}")
        invalid_keys_df = violations_df.filter(
            (F.col("table_name") == table)
            & (F.col("column_name") == column)
            & (F.col("rule") == rule)
        ).select(
            F.col("key_value").cast(FACTS[name].columns[column]).alias(column),
            F.lit(f"{rule} {column}").alias(label_cols[-1]),
        )
        rows = null_safe_join(rows, invalid_keys_df, [column], "left")
    return rows.withColumn(_BROKEN_RULES_COLUMN, F.concat_ws(", ", *label_cols))


def _rejected(name: str, rows: DataFrame) -> DataFrame:
    return rows.filter(F.col(_BROKEN_RULES_COLUMN) != "").select(
        F.lit(name).alias("table_name"),
        _BROKEN_RULES_COLUMN,
        F.to_json(F.struct(*FACTS[name].columns)).alias("row_json"),
    )
