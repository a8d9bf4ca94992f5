from __future__ import annotations

import os
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import configured, create_df, collect_sorted_rows
from tillhouse.columns import AMOUNT, DATE, DOUBLE, BOOLEAN, INT, LONG, TEXT, TIMESTAMP
from tillhouse.parallel import run_parallel
from tillhouse.sources.csv_files import extract_csv, read_csv, write_csv
from tillhouse.sources.journal import Journal, key_bucket
from tillhouse.sources.legacy_catalog import CATALOG_SCHEMA, read_catalog
from tillhouse.sources.manifest import MANIFEST, SourceError
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)

SELLERS_HEADER = ",".join(MANIFEST["sellers"].columns)


def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(spark, tmp_path):
    # Synthetic strings that cover CSV edge cases.
    texts = [
        "01001",
        " x ",
        "NA",
        "null",
        '"',
        'a""b',
        "\\",
        '\\"',
        ",",
        "#",
        "a\rb",
        "a\r\nb",
        "\n",
        "é",
    ]
    schema = {"first": TEXT, "number": INT, "last": TEXT}
    rows = [(text, index, text) for index, text in enumerate([*texts, "", None])]
    write_csv(create_df(spark, rows, **schema).coalesce(1), str(tmp_path / "t"))
    expected_df = create_df(
        spark,
        [(text or None, index, text or None) for text, index, _ in rows],
        **schema,
    )
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), schema)
    ) == collect_sorted_rows(expected_df)


def test_csv_round_trip_with_keep_empty_preserves_special_character_combinations(
    spark, tmp_path
):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('a", \\\r\n\0\t', repeat=length)
    ]
    schema = {"first": TEXT, "number": INT, "last": TEXT}
    df = create_df(
        spark,
        [(text, index, text) for index, text in enumerate([*texts, None])],
        **schema,
    )
    write_csv(df, str(tmp_path / "t"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), schema, keep_empty=True)
    ) == collect_sorted_rows(df)


def test_csv_round_trip_preserves_precision(spark, tmp_path):
    schema = {
        "at": TIMESTAMP,
        "day": DATE,
        "amount": AMOUNT,
        "real": DOUBLE,
        "flag": BOOLEAN,
    }
    rows = [
        (
            "2017-08-13T00:30:00.000001",
            "1582-10-10",
            "-9999999999999.99",
            0.1 + 0.2,
            True,
        ),
        ("1000-01-01T00:00", "9999-12-31", "0.00", 1e-300, None),
    ]
    df = create_df(spark, rows, **schema)
    write_csv(df, str(tmp_path / "t"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t"), schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("text", [' "a", b ', '"\n"', "a\rb", "\nid,text\n\n" * 300])
def test_single_csv_is_read_in_parallel_when_records_span_lines_and_splits(
    spark, tmp_path, text
):
    df = spark.range(300, numPartitions=1).withColumn(
        "text", F.when(F.col("id") % 150 == 9, text)
    )
    write_csv(df, str(tmp_path / "t"))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, small_split_conf):
        actual_df = read_csv(
            spark,
            str(tmp_path / "t"),
            {"id": LONG, "text": TEXT},
            position_column="place",
        )
        actual_rows = actual_df.withColumn("task", F.spark_partition_id()).collect()
    assert [
        row[:2] for row in sorted(actual_rows, key=lambda row: row.place)
    ] == collect_sorted_rows(df)
    assert len({row.task for row in actual_rows}) > 2


def test_read_csv_keeps_record_matching_header_and_rejects_unclosed_quote(
    spark, tmp_path
):
    schema = {"a": TEXT, "b": TEXT}
    (tmp_path / "twin.csv").write_text('"a","b"\n\na,b\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "twin.csv"), schema)) == [
        ("a", "b")
    ]
    (tmp_path / "open.csv").write_text('a,b\n1,"2\n')
    with pytest.raises(SourceError, match="ends inside a quoted field"):
        read_csv(spark, str(tmp_path / "open.csv"), schema)


def test_extract_csv_reads_single_file_with_bom_and_crlf(spark, tmp_path):
    header = ",".join(MANIFEST["shop_orders"].columns)
    line = 'o1,c1,"delivered",2017-10-02 10:56:33,,,,2017-10-18,,'
    (tmp_path / "shop_orders.csv").write_bytes(
        f"{header}\r\n{line}\r\n".encode("utf-8-sig")
    )
    (order,) = extract_csv(spark, str(tmp_path), ["shop_orders"])[
        "shop_orders"
    ].collect()
    assert order.order_purchase_timestamp == datetime(2017, 10, 2, 10, 56, 33)
    assert order.order_estimated_delivery_date == datetime(2017, 10, 18)
    assert (order.order_id, order.days_to_return) == ("o1", None)


def test_missing_shop_source_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(SourceError, match="source shop_orders is missing"):
        extract_csv(spark, str(tmp_path))
    with pytest.raises(SourceError, match="source sellers is missing"):
        Sources(spark, str(tmp_path))["sellers"]
    with pytest.raises(SourceError, match="there is no source folder"):
        Sources(spark, str(tmp_path / "mistyped"))["marketing_campaigns"]


@pytest.mark.parametrize(
    "content", ["id,zip,city,state\ns1,1,a,b\n", f"{SELLERS_HEADER}\ns1,1\n"]
)
def test_malformed_source_raises_descriptive_error(spark, tmp_path, content):
    (tmp_path / "sellers.csv").write_text(content)
    with pytest.raises(SourceError, match="source sellers could not be read"):
        extract_csv(spark, str(tmp_path), ["sellers"])


def test_missing_erp_source_is_empty_with_full_schema(spark, tmp_path):
    source_dir = str(tmp_path)
    for sources in (
        extract_csv(spark, source_dir, ["marketing_campaigns"]),
        Sources(spark, source_dir),
    ):
        campaigns_df = sources["marketing_campaigns"]
        assert campaigns_df.dtypes == list(
            MANIFEST["marketing_campaigns"].columns.items()
        )
        assert campaigns_df.isEmpty()


def test_manifest_lists_date_columns():
    assert MANIFEST["order_items"].date_columns == (
        "shipping_limit_date",
        "export_date",
    )


def test_legacy_catalog_decodes_cp1252_and_reads_invalid_numbers_as_null(
    spark, tmp_path
):
    lines = [
        ",".join(CATALOG_SCHEMA),
        "p1, cœur “déco” €, 7 ,007,-1,NA,12kg,1.5,",
        "p2,,,,,,,,5",
    ]
    (tmp_path / "products.csv").write_bytes("\n".join(lines).encode("cp1252"))
    assert collect_sorted_rows(read_catalog(spark, str(tmp_path / "products.csv"))) == [
        ("p1", " cœur “déco” €", 7, 7, -1, None, None, None, None),
        ("p2", None, None, None, None, None, None, None, 5),
    ]


def test_warehouse_tables_are_fully_overwritten_and_readable_by_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="shop")
    warehouse.write(
        "numbers", spark.range(4).withColumn("part", F.col("id") % 2), ["part"]
    )
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.write(
            "numbers", spark.range(1).withColumn("part", F.col("id")), ["part"]
        )
    assert collect_sorted_rows(spark.sql("SELECT * FROM shop.numbers")) == [(0, 0)]

    warehouse.unregister(["numbers"])
    assert not spark.catalog.tableExists("shop.numbers")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0, 0)]


def test_failed_write_leaves_previous_table_readable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="sturdy")
    warehouse.write("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        warehouse.write(
            "numbers", spark.sql("SELECT bigint(raise_error('stopped')) AS id")
        )
    assert (
        collect_sorted_rows(spark.table("sturdy.numbers"))
        == collect_sorted_rows(warehouse.read("numbers"))
        == [(0,), (1,)]
    )


def test_reset_drops_only_tables_written_by_warehouses(spark, tmp_path):
    previous_warehouse, warehouse = (
        Warehouse(spark, str(tmp_path / name), "renewed") for name in ("a", "b")
    )
    previous_warehouse.write("stale", spark.range(1))
    warehouse.write("own", spark.range(1))
    spark.range(1).write.saveAsTable("renewed.foreign_table")
    warehouse.reset()
    remaining_tables = [
        table.name for table in spark.catalog.listTables("renewed") if table.namespace
    ]
    assert remaining_tables == ["foreign_table"] and warehouse.table_names() == []


def test_concurrent_jobs_can_use_same_table_name(spark):
    results = run_parallel(
        spark,
        range(4),
        lambda size: Warehouse(spark).write("contested", spark.range(size)),
    )
    assert [df.count() for df in results.values()] == [0, 1, 2, 3]


def test_warehouse_refuses_to_overwrite_or_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("not_ours")
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.write("not_ours", spark.range(1))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.unregister(["not_ours"])
    assert spark.table("not_ours").count() == 3


def test_scratch_tables_are_not_registered_in_persistent_catalog(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.warehouse._catalog_lasts", lambda _: True)
    Warehouse(spark).write("fleeting", spark.range(2))
    assert spark.table("fleeting").count() == 2
    assert not spark.catalog.tableExists("default.fleeting")


class TestJournal:
    LAYOUT = {"key": TEXT, "value": INT}

    @pytest.fixture
    def journal(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path), self.LAYOUT)
        assert journal.current(["key"]).isEmpty()
        journal.append(
            0,
            create_df(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], **self.LAYOUT),
        )
        journal.append(1, create_df(spark, [("a", 5), (None, 6)], **self.LAYOUT))
        return journal

    def test_later_batch_supersedes_all_rows_with_matching_keys(self, journal):
        assert collect_sorted_rows(journal.current(["key"])) == [
            (None, 6, 1),
            ("a", 5, 1),
            ("b", 3, 0),
        ]
        assert journal.current(["key"], before=1).count() == 4
        assert journal.rows().count() == 6

    def test_committed_batch_is_not_rewritten_on_replay(self, spark, journal):
        replayed_df = journal.append(1, create_df(spark, [("z", 0)], **self.LAYOUT))
        assert collect_sorted_rows(replayed_df, "value") == [(5,), (6,)]

    def test_uncommitted_batch_is_invisible_and_overwritten_on_retry(
        self, spark, journal, tmp_path
    ):
        create_df(spark, [("b", -1)], **self.LAYOUT).write.parquet(
            str(tmp_path / "batch=2")
        )
        assert (journal.next_batch(), journal.rows().count()) == (2, 6)
        assert collect_sorted_rows(
            journal.append(2, create_df(spark, [("b", 7)], **self.LAYOUT))
        ) == [("b", 7, 2)]

    def test_long_history_is_compacted_and_empty_batches_write_no_data_files(
        self, spark, tmp_path
    ):
        journal = Journal(
            spark, str(tmp_path), self.LAYOUT, key_bucket("key"), counter="value"
        )
        for batch_id in range(50):
            journal.append(
                batch_id,
                create_df(spark, [(f"k{batch_id % 20}", batch_id)], **self.LAYOUT),
            )
        assert journal.append(50, create_df(spark, [], **self.LAYOUT)).isEmpty()
        assert journal.has(50) and not (tmp_path / "batch=50").exists()

        latest_df = journal.current(
            ["key"], among=create_df(spark, [("k3",)], key=TEXT)
        )
        assert (
            collect_sorted_rows(latest_df) == [("k3", 43, 43)]
            and len(latest_df.inputFiles()) <= 8
        )
        assert (
            journal.rows().count(),
            journal.rows(before=12).count(),
            journal.highest(),
        ) == (50, 12, 49)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark, "kept")
    entries_before = set(os.listdir(get_shared_folder(spark)))
    with scratch_scope(spark):
        assert run_parallel(
            spark, "ab", lambda _: materialize(spark.range(3)).count()
        ) == {"a": 3, "b": 3}
    assert set(os.listdir(get_shared_folder(spark))) == entries_before
    assert outer_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    ) and os.path.isdir(outer_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_run_parallel_propagates_error_and_identifies_failed_job(spark):
    with pytest.raises(ZeroDivisionError, match="while working on 0"):
        run_parallel(spark, [2, 0, 1], lambda x: 1 / x)
