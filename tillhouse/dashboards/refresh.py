"""Dashboard refresh job: write one table per visual and slicer for a front end to render."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dashboards.pages import PAGES
from tillhouse.dashboards.slicer_lists import get_slicer_options
from tillhouse.dashboards.visuals import Visual
from tillhouse.functions.dates import CALENDAR_ATTRIBUTES
from tillhouse.measures.time_intelligence import Span, scan_slicers, visible_days
from tillhouse.parallel import run_parallel
from tillhouse.settings import Period
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import ATTRIBUTES, Star
from tillhouse.star.slicers import Slicers
from tillhouse.workspace import scratch_scope

# Sales fact columns required by the visuals' measures.
_KEY_COLUMNS = ("order_id", "date_sk", "customer_id")
_AMOUNT_COLUMNS = ("quantity", "gross_sales", "net_sales", "profit")


def refresh_dashboards(
    star: Star, warehouse: Warehouse, selections: Mapping[str, Slicers] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the `<page>_<visual>` and `<page>_slicer_<attribute>` tables, sorted for display.

    `selections` overrides slicers by page name; other pages use their saved slicers. The required
    sales rows are joined to their dimensions and aggregated by order once, then reused by all visuals.
    """
    page_slicers = {name: page.saved for name, page in PAGES.items()}
    if unknown_pages := set(selections or ()) - set(page_slicers):
        raise ValueError(f"unknown pages: {', '.join(sorted(unknown_pages))}")
    page_slicers.update(selections or {})
    with scratch_scope(star.spark):
        builders = _get_dataset_builders(
            _materialize_shared_tables(star, page_slicers), page_slicers
        )
        return run_parallel(
            star.spark,
            builders,
            lambda table: warehouse.write(table, builders[table]()),
        )


def _materialize_shared_tables(star: Star, page_slicers: Mapping[str, Slicers]) -> Star:
    """Materialize the intermediate tables shared across visuals and return a star that uses them."""
    required_columns = {*_KEY_COLUMNS, *_AMOUNT_COLUMNS}
    for name, page in PAGES.items():
        required_columns.update(page_slicers[name].choices)
        for visual in page.visuals.values():
            required_columns.update(
                visual.by, [visual.top.attribute] if visual.top else []
            )
    columns = sorted(required_columns - CALENDAR_ATTRIBUTES.keys())
    customer_columns = [name for name in columns if name in ATTRIBUTES["dim_customer"]]
    selections = [
        _widen_date_filter(star, slicers) for slicers in page_slicers.values()
    ]
    return star.with_extract("fact_sales", columns, selections).with_order_totals(
        customer_columns, _AMOUNT_COLUMNS
    )


def _widen_date_filter(star: Star, slicers: Slicers) -> Slicers:
    """Widen a page's date filter to cover year-to-date and prior-year measures."""
    if slicers.on(CALENDAR_ATTRIBUTES).choices:
        day = F.col("full_date")
        days_df = visible_days(star, slicers)
        min_date, max_date, has_null_date = days_df.agg(
            F.min(day), F.max(day), F.bool_or(day.isNull())
        ).first()
        if min_date and not has_null_date:
            slicers = Slicers(Period(min_date, max_date), **slicers.choices)
    return scan_slicers(star, slicers, list(Span))


def _get_dataset_builders(
    star: Star, page_slicers: Mapping[str, Slicers]
) -> dict[str, Callable[[], DataFrame]]:
    builders = {}
    for name, page in PAGES.items():
        for visual_name, visual in page.visuals.items():
            builders[f"{name}_{visual_name}"] = partial(
                _build_visual_dataset, star, visual, page_slicers[name]
            )
        for attribute in page.slicers:
            builders[f"{name}_slicer_{attribute}"] = partial(
                _build_slicer_dataset, star, attribute, page_slicers[name]
            )
    return builders


def _build_visual_dataset(star: Star, visual: Visual, slicers: Slicers) -> DataFrame:
    df = visual.dataset(star, slicers)
    return df.orderBy(*visual.display_order()) if visual.by else df


def _build_slicer_dataset(star: Star, attribute: str, slicers: Slicers) -> DataFrame:
    return get_slicer_options(star, attribute, slicers).orderBy(attribute)
