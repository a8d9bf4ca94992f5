"""Definitions of the three report pages: eighteen visuals, seven slicers and saved selections.

`month` is the month number, so monthly charts aggregate across all selected years.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from tillhouse.dashboards.visuals import Visual
from tillhouse.measures.top import TopN
from tillhouse.settings import Period
from tillhouse.star.slicers import Slicers


@dataclass(frozen=True)
class Page:
    """A report page with its named visuals, slicer attributes and default slicer selection."""

    visuals: Mapping[str, Visual]
    slicers: tuple[str, ...]
    saved: Slicers


OVERVIEW = Page(
    slicers=("year", "city"),
    saved=Slicers(Period(last=date(2025, 12, 31))),
    visuals={
        "kpis": Visual(
            ("net_revenue", "total_orders", "gross_profit", "ytd_revenue", "units")
        ),
        "revenue_by_month": Visual(("gross_revenue", "revenue_yoy"), by=("month",)),
        "profit_by_month": Visual(("gross_profit", "customers"), by=("month",)),
        "top_categories_by_revenue": Visual(
            ("gross_revenue",),
            by=("category",),
            top=TopN(5, "category", "gross_revenue"),
            shares={"share": "gross_revenue"},
        ),
        "top_categories_by_units": Visual(
            ("units",), by=("category",), top=TopN(10, "category_name", "units")
        ),
        "revenue_by_city": Visual(("net_revenue",), by=("city",)),
        "category_table": Visual(
            ("net_revenue", "gross_profit", "total_orders", "units", "ytd_revenue"),
            by=("category",),
            total_row=True,
        ),
    },
)

SALES = Page(
    slicers=("full_date", "supplier", "category"),
    saved=Slicers(Period(date(2022, 12, 20), date(2027, 3, 6))),
    visuals={
        "kpis": Visual(("gross_revenue", "revenue_ly", "total_orders", "units")),
        "revenue_by_month": Visual(("net_revenue", "revenue_ly"), by=("month",)),
        "orders_by_month": Visual(("total_orders", "customers"), by=("month",)),
        "units_by_category_and_income": Visual(
            ("units",),
            by=("category", "income_segment"),
            top=TopN(10, "category", "gross_revenue"),
        ),
        "segment_loyalty_table": Visual(
            ("units", "total_orders", "net_revenue", "gross_profit"),
            by=("customer_segment", "loyalty_tier"),
            total_row=True,
        ),
    },
)

CUSTOMERS = Page(
    slicers=("city", "customer_segment"),
    saved=Slicers(city="Velmora"),
    visuals={
        "kpis": Visual(
            ("customers", "average_order_value", "gross_profit", "total_orders")
        ),
        "buyers_by_age_and_loyalty": Visual(
            ("customers",), by=("age_group", "loyalty_tier")
        ),
        "orders_by_channel_and_income": Visual(
            ("total_orders",), by=("preferred_channel", "income_segment")
        ),
        "revenue_by_segment": Visual(
            ("net_revenue",),
            by=("customer_segment",),
            shares={"revenue_share": "net_revenue"},
        ),
        "buyers_by_segment": Visual(
            ("customers",),
            by=("customer_segment",),
            shares={"customer_share": "customers"},
        ),
        "segment_gender_table": Visual(
            ("customers", "net_revenue", "gross_profit"),
            by=("customer_segment", "gender"),
            total_row=True,
        ),
    },
)

PAGES = {"overview": OVERVIEW, "sales": SALES, "customers": CUSTOMERS}
