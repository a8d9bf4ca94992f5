"""Test CSV-to-warehouse jobs, summaries and dashboards end to end, including failures and reruns."""

from __future__ import annotations

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import assert_same_rows, collect_sorted_rows, source, create_sources
from tillhouse.cli import main
from tillhouse.dashboards.model_import import import_model
from tillhouse.dashboards.pages import PAGES
from tillhouse.dashboards.refresh import refresh_dashboards
from tillhouse.plans import load
from tillhouse.plans.etl import read_export, run_etl
from tillhouse.plans.product_dimension import ProductDimension
from tillhouse.plans.warehouse_products import REJECTED_CHANGES, merge_products
from tillhouse.quality.cleaning import clean_sources
from tillhouse.quality.constraints import ConstraintError
from tillhouse.quality.validation import validate
from tillhouse.reporting import refresh, views
from tillhouse.reporting.stored_views import publish_views
from tillhouse.settings import Period
from tillhouse.sources.csv_files import export_csv, extract_csv
from tillhouse.sources.manifest import SHOP_SOURCES, SourceError
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import SourceStar
from tillhouse.star.schema import FACTS, TABLES
from tillhouse.star.slicers import Between, Slicers
from tillhouse.star.storage import open_star, publish_star


def write_sources(spark, data_dir: str, table_names, output_dir: Path) -> str:
    sources = Sources(spark, data_dir)
    export_csv(spark, {name: sources[name] for name in table_names}, str(output_dir))
    return str(output_dir)


def append_csv_rows(export: Path, table: str, *rows: dict) -> None:
    columns = TABLES[table].columns
    lines = [
        ",".join(columns),
        *(",".join(str(row.get(name, "")) for name in columns) for row in rows),
    ]
    (export / f"{table}.csv" / "added.csv").write_text("\n".join(lines))


def read_single_report(report_dir: Path) -> dict:
    (path,) = report_dir.glob("*.json")
    return json.loads(path.read_text())


@pytest.fixture(scope="module")
def delivery(spark, odd_data, tmp_path_factory):
    return write_sources(
        spark,
        odd_data,
        generate_edge_case_tables(),
        tmp_path_factory.mktemp("delivery"),
    )


@pytest.fixture(scope="module")
def export(spark, delivery, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    run_etl(spark, delivery, str(export_dir))
    return export_dir


@pytest.fixture(scope="module")
def warehouse(spark, export, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), "published")
    publish_star(warehouse, read_export(spark, str(export)))
    return warehouse


@pytest.fixture(scope="module")
def stored(warehouse):
    return open_star(warehouse)


@pytest.fixture(scope="module")
def direct(spark, delivery):
    return SourceStar(extract_csv(spark, delivery))


def test_quality_report_covers_all_tables(export, stored):
    table_stats = read_single_report(export / "reports")["star_schema_tables"]
    assert table_stats.keys() == TABLES.keys()
    sales = stored.tables["fact_sales"]
    sales_stats = table_stats["fact_sales"]
    null_count = sales.filter("product_sk IS NULL").count()
    assert (sales_stats["rows"], sales_stats["columns"]) == (sales.count(), 20)
    assert sales_stats["missing_values"]["product_sk"] == null_count > 0
    assert sales_stats["missing_percentage"]["product_sk"] == pytest.approx(
        100 * null_count / sales_stats["rows"]
    )


def test_rerun_without_erp_sources_overwrites_export_and_keeps_reports(
    spark, odd_data, export, stored, tmp_path
):
    rerun_dir = shutil.copytree(export, tmp_path / "out")
    append_csv_rows(rerun_dir, "fact_sales", {"sales_sk": 1})
    totals = run_etl(
        spark,
        write_sources(spark, odd_data, SHOP_SOURCES, tmp_path / "in"),
        str(rerun_dir),
    )
    by_table = {name: metrics for name, *metrics in totals.collect()}
    assert by_table["fact_sales"][0] == stored.tables["fact_sales"].count()
    assert (by_table["fact_inventory"], by_table["dim_campaign"]) == ([0, 0], [0, None])
    assert len(list((rerun_dir / "reports").glob("*.json"))) == 2


def test_interrupted_load_completes_on_rerun_and_quarantines_invalid_rows(
    spark, export, stored, tmp_path, monkeypatch
):
    invalid_export = shutil.copytree(export, tmp_path / "export")
    append_csv_rows(
        invalid_export,
        "fact_payments",
        {"order_id": "twin", "payment_sk": 9001, "date_sk": 20250101},
        {
            "order_id": "twin",
            "payment_sk": 9001,
            "date_sk": 20250101,
            "customer_sk": 777,
        },
        {"order_id": "keyless", "date_sk": 20250101},
        {"order_id": "fine", "payment_sk": 9002, "date_sk": 20250101},
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "loaded")
    warehouse.write("mv_sales_daily", spark.range(1))
    write_table = load.write_table

    def fail_on_reviews(target, name, df):
        if name == "fact_reviews":
            raise OSError("stopped")
        return write_table(target, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="fact_reviews"):
        patch.setattr(load, "write_table", fail_on_reviews)
        load.load_warehouse(str(invalid_export), warehouse)
    with pytest.raises(SourceError, match="has not finished"):
        open_star(warehouse)
    load.load_warehouse(str(invalid_export), warehouse)
    assert open_star(warehouse).calendar == Period.years(2022, 2030)
    assert "mv_sales_daily" not in warehouse.table_names()
    assert not spark.catalog.tableExists("loaded.mv_sales_daily")

    rejected = (
        spark.table("loaded.quarantine")
        .filter("broken_rules != 'foreign key date_sk'")
        .collect()
    )
    assert sorted(
        (json.loads(row.row_json)["order_id"], row.broken_rules) for row in rejected
    ) == [
        ("keyless", "primary key payment_sk"),
        ("twin", "foreign key customer_sk, primary key payment_sk"),
        ("twin", "primary key payment_sk"),
    ]
    assert spark.table("loaded.fact_payments").filter("order_id = 'fine'").count() == 1
    row_counts = dict(
        load.summarize_load(warehouse).groupBy("table_name").sum("row_count").collect()
    )
    assert row_counts == {
        name: stored.tables[name].count() + 4 * (name == "fact_payments")
        for name in FACTS
    }


def test_duplicate_dimension_key_fails_load_before_writing(spark, export, tmp_path):
    invalid_export = shutil.copytree(export, tmp_path / "export")
    append_csv_rows(invalid_export, "dim_seller", {"seller_sk": 99, "seller_id": "s1"})
    with pytest.raises(
        ConstraintError, match="dim_seller breaks the unique rule on seller_id"
    ):
        load.load_warehouse(
            str(invalid_export), Warehouse(spark, str(tmp_path / "warehouse"))
        )
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("fact", "columns"),
    [
        (
            "fact_sales",
            [
                "quarter",
                "payment_type",
                "origin_city",
                "seller_id",
                "category",
                "margin",
            ],
        ),
        ("fact_reviews", ["review_id", "sku", "age_group"]),
        ("fact_marketing", ["campaign_name", "year", "roas"]),
    ],
)
def test_stored_star_matches_source_star(stored, direct, fact, columns):
    assert collect_sorted_rows(stored.rows(fact, columns)) == collect_sorted_rows(
        direct.rows(fact, columns)
    )


def test_stored_star_views_are_queryable_with_sql(spark, stored, direct):
    views.register_views(stored)
    for name, view in views.VIEWS.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}").collect(), view(direct).collect()
        )


def test_published_views_return_same_rows_in_new_session(spark, warehouse, stored):
    publish_views(warehouse)
    new_session = spark.newSession()
    for name, view in views.VIEWS.items():
        published = new_session.table(f"published.{name}")
        expected = view(stored)
        assert published.dtypes == expected.dtypes
        assert_same_rows(published.collect(), expected.collect())


def test_merge_upserts_products_and_preserves_surrogate_keys(spark, stored, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "merged")
    keys = collect_sorted_rows(
        warehouse.write("dim_product", stored.tables["dim_product"]),
        "product_sk",
        "product_id",
    )
    changes = [
        {"change_id": 5, "product_id": "p0", "sku": "new"},
        {"change_id": 6, "product_id": "!"},
    ]
    for batch in (
        changes,
        [{"change_id": 1, "product_id": "p0", "sku": "late"}, changes[1]],
    ):
        merge_products(
            warehouse, source(spark, "product_changes", [*batch, {"change_id": 9}])
        )
    products = spark.table("merged.dim_product")
    assert collect_sorted_rows(products, "product_sk", "product_id") == [
        *keys,
        (len(keys) + 1, "!"),
    ]
    assert products.filter("product_id = 'p0'").first().sku == "new"
    assert collect_sorted_rows(warehouse.read(REJECTED_CHANGES), "change_id") == [(9,)]


def test_refresh_fails_on_summary_error_and_recovers_on_rerun(
    spark, warehouse, stored, direct, monkeypatch
):
    failing_query = spark.sql("SELECT int(raise_error('stopped')) AS total_orders")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="mv_region_sales"
    ):
        patch.setitem(refresh.SUMMARIES, "mv_region_sales", lambda _: failing_query)
        refresh.refresh_reporting_layer(stored, warehouse)

    assert len(refresh.refresh_reporting_layer(stored, warehouse)) == 13
    for name, summary in refresh.SUMMARIES.items():
        assert_same_rows(
            spark.table(f"published.{name}").collect(), summary(direct).collect()
        )
    totals = {
        spark.sql(
            f"SELECT sum(total_orders), sum(total_revenue) FROM published.mv_sales_{grain}"
        ).first()
        for grain in ("daily", "monthly", "yearly")
    }
    assert len(totals) == 1


def test_validation_reports_table_and_view_row_counts_sorted_by_name(stored, tmp_path):
    totals = validate(stored, str(tmp_path)).first()
    row_counts = read_single_report(tmp_path)["row_counts"]
    assert list(row_counts) == sorted([*TABLES, *views.VIEWS])
    assert (row_counts["dim_date"], row_counts["fact_sales"]) == (
        3287,
        totals.sales_rows,
    )


def test_dashboard_refresh_applies_selected_slicers(spark, stored, direct, tmp_path):
    page_slicers = {
        "overview": PAGES["overview"].saved,
        "sales": Slicers(
            Period(date(2025, 1, 1), date(2025, 6, 30)), supplier="Harnvale Works"
        ),
        "customers": Slicers(age=Between(18, 55), year=[2025, 2026]),
    }
    selections = {name: page_slicers[name] for name in ("sales", "customers")}
    tables = refresh_dashboards(
        stored, Warehouse(spark, str(tmp_path), "drawn"), selections
    )

    assert (len(tables), sum("_slicer_" in name for name in tables)) == (25, 7)
    for name, page in PAGES.items():
        for title, visual in page.visuals.items():
            expected = visual.dataset(direct, page_slicers[name]).collect()
            assert_same_rows(spark.table(f"drawn.{name}_{title}").collect(), expected)
    units = [row.units for row in tables["overview_top_categories_by_units"].collect()]
    assert units == sorted(units, reverse=True)
    assert collect_sorted_rows(tables["sales_slicer_supplier"].filter("selected")) == [
        ("Harnvale Works", True)
    ]
    assert tables["sales_slicer_full_date"].filter("selected").count() == 181
    assert collect_sorted_rows(tables["overview_slicer_year"]) == [
        (year, year <= 2025) for year in range(2022, 2031)
    ]


def test_stored_star_reflects_merged_product_changes(spark, stored, direct, tmp_path):
    dimension = ProductDimension(direct.sources, str(tmp_path / "same"))
    dimension.merge(
        source(
            spark,
            "product_changes",
            [{"change_id": 1, "product_id": "p0", "sku": "new"}],
        )
    )
    columns = ["product_id", "category", "sku"]
    original_rows = stored.rows("fact_sales", columns).collect()
    expected = [
        (key, category, "new" if key == "p0" else sku)
        for key, category, sku in original_rows
    ]
    assert_same_rows(
        dimension.applied_to(stored).rows("fact_sales", columns).collect(), expected
    )

    mismatched_sources = create_sources(spark, product_master=[{"product_id": "p7"}])
    with pytest.raises(ConstraintError, match="product keys"):
        ProductDimension(mismatched_sources, str(tmp_path / "other")).applied_to(stored)


def test_model_import_rejects_duplicate_keys(spark, tmp_path):
    star = SourceStar(
        create_sources(spark, customer_profiles=[{"customer_id": "c1"}] * 2)
    )
    with pytest.raises(
        ConstraintError, match="dim_customer holds the key 'c1' more than once"
    ):
        import_model(star, Warehouse(spark, str(tmp_path)))


def test_cleaning_already_cleaned_sources_removes_no_rows(spark, odd_data, tmp_path):
    clean_sources(
        Sources(spark, odd_data), str(tmp_path / "once"), str(tmp_path / "first")
    )
    clean_sources(
        Sources(spark, str(tmp_path / "once")),
        str(tmp_path / "twice"),
        str(tmp_path / "second"),
    )
    first, second = (
        read_single_report(tmp_path / name)["datasets"] for name in ("first", "second")
    )
    assert (
        first["order_items"]["rows_removed"] > 0
        and first["geolocation"]["rows_removed"] > 0
    )
    assert first["product_master"]["missing_values"]["product_category_name"] == 0
    assert {stats["rows_removed"] for stats in second.values()} == {0}


class TestCommandLine:
    def test_evaluates_measures_on_warehouse(self, spark, warehouse, direct, tmp_path):
        result_path = str(tmp_path / "result")
        options = [
            "--by",
            "year",
            "--where",
            "city=Velmora",
            "month=2",
            "from=2025-01-01",
            "--save",
            result_path,
        ]
        assert main(["measure", warehouse.folder, "units", *options]) == 0
        slicers = Slicers(Period(date(2025, 1, 1)), city="Velmora", month=2)
        lines = direct.rows("fact_sales", ["year"], slicers)
        assert (
            collect_sorted_rows(spark.read.parquet(result_path))
            == collect_sorted_rows(lines.groupBy("year").count())
            != []
        )

    def test_sql_reads_tables_and_views(self, spark, warehouse, direct, tmp_path):
        statement = (
            "SELECT full_date FROM vw_executive_daily JOIN Dim_Date USING (full_date)"
        )
        assert (
            main(
                ["sql", warehouse.folder, statement, "--save", str(tmp_path / "result")]
            )
            == 0
        )
        expected_dates = collect_sorted_rows(views.executive_daily(direct), "full_date")
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))
            == expected_dates
        )

    def test_lists_and_runs_queries(self, spark, odd_data, tmp_path, capsys):
        assert main(["list"]) == 0
        assert (
            main(["query", "marketing_roi", odd_data, "--output-dir", str(tmp_path)])
            == 0
        )
        stdout = capsys.readouterr().out
        assert "executive_daily" in stdout and "|campaign_id|" in stdout
        assert (tmp_path / "mv_marketing_roi").is_dir()

    def test_missing_source_prints_error_and_exits_nonzero(
        self, spark, tmp_path, capsys
    ):
        assert main(["etl", str(tmp_path), str(tmp_path / "export")]) == 1
        assert "source shop_orders is missing" in capsys.readouterr().err
        assert main(["refresh", str(tmp_path)]) == 1
        assert "lacks 17 of its tables" in capsys.readouterr().err
