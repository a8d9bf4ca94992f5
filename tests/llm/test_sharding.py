from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.best_fit import BestFitBins
from tillhouse.llm.sharding import balance_shards, pack_shards, write_shards


def make_sharding_inputs(spark, sizes):
    rows = [(i, f"group {i}", size) for i, size in enumerate(sizes)]
    df = with_conflicting_columns(
        create_df(spark, rows, number="int", name="string", bytes="bigint")
    )
    return df, F.col("bytes"), F.col("name"), F.col("number")


def get_shard_sizes(rows, size_fn):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += size_fn(row)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=60),
    st.lists(st.integers(0, 25), max_size=80),
)
def test_tree_selects_best_fit_bin_and_stays_balanced(capacities, sizes):
    def get_height(node):
        child_heights = (
            [get_height(child) for child in (node.left, node.right)]
            if node
            else [-1, -1]
        )
        assert max(child_heights) - min(child_heights) <= 1
        return 1 + max(child_heights)

    bins = BestFitBins(enumerate(capacities))
    for size in sizes:
        _, expected_bin = min(
            ((free, i) for i, free in enumerate(capacities) if free >= size),
            default=(0, None),
        )
        assert (
            bins.put_in_tightest(size) == expected_bin
            and get_height(bins.root) == bins.root.height
        )
        if expected_bin is not None:
            capacities[expected_bin] -= size


def test_balanced_shards_balances_bytes_and_colocates_duplicate_texts(
    spark, medium_data
):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text")
    }
    rows = queries.balanced_shards(spark, medium_data).collect()
    actual = [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert sorted(actual) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(rows, lambda row: row.size)
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_parallel_packing_matches_sequential_best_fit_shard_count(spark):
    rng = random.Random(0)
    sizes = [25_000, *map(rng.randrange, [9000] * 25 + [300] * 1500)]
    capacities = []
    for size in sorted(sizes, reverse=True):
        capacities.sort()
        best_fit_index = next(
            (i for i, free in enumerate(capacities) if free >= size), None
        )
        capacities.append(
            (10_000 if best_fit_index is None else capacities.pop(best_fit_index))
            - size
        )

    rows = pack_shards(
        *make_sharding_inputs(spark, sizes), capacity=10_000, lane_groups=100
    ).collect()
    shard_sizes = get_shard_sizes(rows, lambda row: row.bytes)
    assert len(rows) == len(sizes) and sorted(shard_sizes) == list(
        range(len(capacities))
    )
    assert [
        shard_size for shard_size in shard_sizes.values() if shard_size > 10_000
    ] == [25_000]


def test_oversized_group_does_not_skew_other_shards(spark):
    inputs = make_sharding_inputs(spark, [50_000, None, -3, *range(200)])
    rows = balance_shards(*inputs, shards=5, lane_groups=30).collect()
    *others, largest = sorted(
        get_shard_sizes(rows, lambda row: max(row.bytes or 0, 0)).values()
    )
    assert (
        len(rows) == 203
        and largest == 50_000
        and len(others) == 4
        and others[-1] - others[0] < 100
    )


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    sharding_cols = F.octet_length("text"), F.col("text"), F.col("doc_id")
    docs_df = documents(spark, make_edge_case_texts())
    sharded_df = balance_shards(docs_df, *sharding_cols, shards=3)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    write_shards(sharded_df, f"{tmp_path}/out")
    shard_slots = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert sum(map(len, shard_slots)) == len(make_edge_case_texts())
    assert all(slots == list(range(len(slots))) for slots in shard_slots)
    assert (
        balance_shards(documents(spark, []), *sharding_cols, shards=3).collect() == []
    )
