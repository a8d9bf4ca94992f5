from __future__ import annotations

import pytest

from tests.support import create_df, collect_sorted_rows
from tillhouse.quality.constraints import (
    ConstraintError,
    key_violations,
    require_valid_keys,
)
from tillhouse.star.schema import DIMENSIONS


def test_reports_duplicate_and_null_dimension_keys(spark):
    primary_key = DIMENSIONS["dim_seller"].key
    rows = [(1, "a"), (1, "b"), (2, "b"), (3, "b"), (None, "c"), (4, None), (5, "d")]
    star = {
        "dim_seller": create_df(
            spark, rows, **{primary_key: "bigint", "seller_id": "string"}
        )
    }
    assert collect_sorted_rows(
        key_violations(star), "rule", "column_name", "key_value", "row_count"
    ) == [
        ("primary key", primary_key, None, 1),
        ("primary key", primary_key, "1", 2),
        ("unique", "seller_id", None, 1),
        ("unique", "seller_id", "b", 3),
    ]
    with pytest.raises(ConstraintError, match="dim_seller breaks"):
        require_valid_keys(star)
