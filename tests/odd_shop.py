"""A small synthetic shop dataset with the edge cases that the source systems allow in every column.

The only guarantees are that master table IDs are non-null and unique, and that order items, reviews,
product changes, routings and campaigns with the same key are exact duplicates. All text values,
including the malformed ones, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import append_source_file
from tillhouse.sources.manifest import CATALOG_NUMERIC_COLUMNS

_LABELS = [
    "Oak",
    "oak",
    " Oak",
    "Côte",
    "Côte",
    "～",
    "\U0001f3e0",
    "NA",
    'a "b", c\\',
    "x" * 120,
    "",
]
_MESSAGES = [
    "",
    " ",
    "NA",
    "null",
    "so lovely!",
    "broke\r\nat once",
    '"',
    "\U0001f44d",
    "fine\n" * 900,
]
_NUMBERS = [
    "7",
    " 7 ",
    "007",
    "-1",
    "+3",
    "",
    "NA",
    "12kg",
    "1.5",
    "7\n",
    "٧",
    "9" * 19,
    str(2**63 - 1),
]
_PRICES = [
    "0.00",
    "-5.00",
    "0.01",
    "1.60",
    "10.00",
    "10.00",
    "12.35",
    "80.00",
    "4999999.99",
    "-99999999.99",
]
_COUNTS = [0, 0, 1, 3, 9, 10, 49, 50, 200, -4, 2**31 - 1]
_STATUSES = ["delivered"] * 4 + ["canceled"] * 2 + ["CANCELED", " delivered", "packing"]
_CAMPAIGN_DURATION_DAYS = [-3, 0, 1, 80, 900]
_ZIPS = ["01001", "1001", "20000", " 20000", "30000", "", "99999"]

# Leap days, calendar and saved slicer boundaries, and a time in the DST gap of some time zones.
_EDGE_TIMES = [
    "1970-01-01T00:00",
    "2013-12-31T23:59:59.999999",
    "2014-01-01T00:00",
    "2014-12-19T23:59:59",
    "2014-12-20T00:00",
    "2016-02-29T23:00",
    "2017-02-28T10:00",
    "2017-08-13T00:30",
    "2017-12-31T23:59:59",
    "2018-03-06T12:00",
    "2018-03-07T00:00",
    "2019-03-06T23:59:59",
    "2019-03-07T00:00",
    "2022-12-31T23:59:59.999999",
    "2023-01-01T00:00",
    "2092-02-29T08:00",
]
_DURATIONS = [
    timedelta(hours=hours) for hours in (-30, -4, 0, 24, 49, 100, 240, 400, 720, 721)
] + [
    timedelta(microseconds=-1),
    timedelta(days=1, microseconds=-1),
    timedelta(days=30, microseconds=1),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table. Each foreign key is skewed, with about a third of rows on one ID."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def random_foreign_key(prefix: str, parent_count: int, nullable: bool = True):
        index = 0 if rng.random() < 0.33 else rng.randrange(parent_count + 3)
        return None if nullable and rng.random() < 0.05 else f"{prefix}{index}"

    def random_date(first_year: int, num_years: int):
        return choice_or_null(
            [date(first_year, 1, 1) + timedelta(rng.randrange(365 * num_years))]
        )

    def add_random_offset(timestamp):
        return choice_or_null(
            [(timestamp or datetime(2018, 1, 1)) + offset for offset in _DURATIONS]
        )

    def random_labels(*columns: str) -> dict:
        return {column: choice_or_null(_LABELS) for column in columns}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
        rng.shuffle(rows)
        return rows

    timestamps = [datetime.fromisoformat(text) for text in _EDGE_TIMES]
    timestamps += [
        datetime(2015, 6, 1) + timedelta(hours=rng.randrange(36_000))
        for _ in range(130)
    ]
    rng.shuffle(timestamps)
    purchase_times = {
        f"o{i}": timestamp for i, timestamp in enumerate([*timestamps, None, None])
    }
    item_keys = {
        (random_foreign_key("o", len(purchase_times), False), rng.randrange(1, 300))
        for _ in range(700)
    }
    review_keys = {
        (f"r{rng.randrange(900)}", random_foreign_key("o", len(purchase_times), False))
        for _ in range(150)
    }
    snapshot_dates = [
        "2026-07-31",
        "2026-08-31",
        "2026-09-15",
        "2026-09-30",
        "2027-02-28",
        "2021-12-31",
    ]
    snapshot_dates += ["0001-01-01", "9999-12-31"]

    return {
        "shop_orders": [
            {
                "order_id": order_id,
                "customer_id": random_foreign_key("c", 40),
                "order_status": choice_or_null(_STATUSES),
                "order_purchase_timestamp": purchase_time,
                "order_delivered_customer_date": add_random_offset(purchase_time),
                "order_estimated_delivery_date": add_random_offset(purchase_time),
                "days_to_return": choice_or_null(_COUNTS),
                **random_labels("return_reason"),
            }
            for order_id, purchase_time in purchase_times.items()
        ],
        "order_items": add_duplicates(
            [
                {
                    "order_id": order_id,
                    "order_item_id": item_id,
                    "product_id": random_foreign_key("p", 20),
                    "seller_id": random_foreign_key("s", 8),
                    "price": choice_or_null(_PRICES),
                    "freight_value": choice_or_null([*_PRICES, "5000000.00"]),
                    "export_date": choice_or_null(
                        ["2018-12-31", "2019-01-01", "2019-03-31", "2019-04-01"]
                    ),
                    **random_labels("carrier", "shipping_method"),
                }
                for order_id, item_id in sorted(item_keys)
            ]
        ),
        "order_payments": add_duplicates(
            [
                {
                    "order_id": random_foreign_key("o", len(purchase_times), False),
                    "payment_sequential": choice_or_null([1, 1, 2, -1]),
                    "payment_installments": choice_or_null(_COUNTS),
                    "payment_value": choice_or_null([*_PRICES, "9999999999999.99"]),
                    **random_labels("payment_type"),
                }
                for _ in range(250)
            ]
        ),
        "order_reviews": add_duplicates(
            [
                {
                    "review_id": review_id,
                    "order_id": order_id,
                    "review_score": choice_or_null(
                        [1, 2, 3, 4, 5, 5, 0, -3, 2**31 - 1]
                    ),
                    "review_comment_message": choice_or_null(_MESSAGES),
                    "review_creation_date": add_random_offset(
                        purchase_times.get(order_id)
                    ),
                    "review_answer_timestamp": add_random_offset(
                        purchase_times.get(order_id)
                    ),
                }
                for review_id, order_id in sorted(review_keys)
            ]
        ),
        "customer_profiles": [
            {
                "customer_id": f"c{i}",
                "customer_unique_id": random_foreign_key("c", 60),
                "customer_zip_code_prefix": choice_or_null(_ZIPS),
                "city": choice_or_null(["Velmora"] * 8 + ["velmora", *_LABELS]),
                "age": choice_or_null(
                    [-1, 17, 18, 25, 26, 35, 36, 45, 46, 55, 56, 100, 101]
                ),
                "signup_date": random_date(2021, 3),
                "estimated_clv": choice_or_null(_PRICES),
                **random_labels("state", "gender", "income_segment", "loyalty_tier"),
                **random_labels("preferred_channel", "customer_segment"),
            }
            for i in range(40)
        ],
        "product_master": [
            {
                "product_id": f"p{i}",
                "product_category_name": choice_or_null(
                    [f"kind œ{i % 15}"] * 2 + _LABELS[4:7]
                ),
                "supplier": choice_or_null(
                    ["Harnvale Works", "Harnvale Works", "harnvale works"]
                ),
                "cost_price": choice_or_null([*_PRICES, "31.99"]),
                "mrp": choice_or_null(_PRICES),
                "launch_date": random_date(2019, 2),
                **{
                    column: choice_or_null(_NUMBERS)
                    for column in CATALOG_NUMERIC_COLUMNS
                },
                **{
                    column: choice_or_null(_LABELS[:2])
                    for column in ("sku", "brand", "collection")
                },
                **random_labels("material", "product_status"),
            }
            for i in range(20)
        ],
        "product_changes": add_duplicates(
            [
                {
                    "change_id": 3 * i,
                    "product_id": random_foreign_key("p", 24),
                    "cost_price": choice_or_null(_PRICES),
                    **random_labels("sku", "brand", "collection", "product_status"),
                }
                for i in range(60)
            ]
        ),
        "sellers": [
            {
                "seller_id": f"s{i}",
                "seller_zip_code_prefix": choice_or_null(_ZIPS),
                **random_labels("seller_state"),
            }
            for i in range(8)
        ],
        "geolocation": [
            {
                "geo_seq": geo_seq,
                "geolocation_zip_code_prefix": choice_or_null(_ZIPS[:-1]),
                "geolocation_lat": choice_or_null([18.25, -18.25]),
                "geolocation_lng": -50.125,
                "geolocation_city": choice_or_null(_LABELS[3:7]),
                "geolocation_state": choice_or_null(_LABELS[:2]),
            }
            for geo_seq in rng.sample(range(1000), 80)
        ],
        "category_translation": [
            {
                "product_category_name": f"kind œ{i}",
                "product_category_name_english": choice_or_null([f"english {i % 13}"]),
            }
            for i in range(1, 18)
        ],
        "inventory_snapshots": [
            {
                "inventory_id": f"i{i}",
                "product_id": random_foreign_key("p", 20),
                "warehouse_id": choice_or_null(["w1", "w2", "W1"]),
                "snapshot_date": choice_or_null(snapshot_dates),
                **{
                    f"{kind}_stock": choice_or_null(_COUNTS)
                    for kind in ("opening", "received", "sold", "damaged")
                },
                "closing_stock": choice_or_null(_COUNTS),
                "reorder_level": choice_or_null(_COUNTS),
                **random_labels("warehouse_name"),
            }
            for i in range(300)
        ],
        "marketing_campaigns": add_duplicates(
            [
                {
                    "campaign_id": f"m{i}",
                    "campaign_name": choice_or_null([*_LABELS, "n" * 255, "n" * 256]),
                    "start_date": (start := random_date(2020, 12)),
                    "end_date": choice_or_null(
                        [
                            (start or date(2025, 1, 1)) + timedelta(n)
                            for n in _CAMPAIGN_DURATION_DAYS
                        ]
                    ),
                    "daily_spend": choice_or_null([*_PRICES, "9999999999999.99"]),
                    "revenue_generated": choice_or_null([*_PRICES, "9999999999999.99"]),
                    **{
                        column: choice_or_null(_COUNTS)
                        for column in ("impressions", "clicks", "conversions")
                    },
                }
                for i in range(60)
            ]
        ),
        "line_routings": add_duplicates(
            [
                {
                    "routing_id": i,
                    "order_id": random_foreign_key("o", 300),
                    "order_item_id": choice_or_null(range(5)),
                    "warehouse_id": choice_or_null(["w1", "w2", "w9"]),
                }
                for i in range(2000)
            ]
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 2) -> str:
    """Write each table as `files` Parquet files under `data_dir` and return that directory's path."""
    for table_name, rows in tables.items():
        for file_index in range(files):
            append_source_file(data_dir, table_name, rows[file_index::files])
    return str(data_dir)
