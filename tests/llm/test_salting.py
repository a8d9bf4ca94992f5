from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import configured, create_df, collect_sorted_rows
from tillhouse.llm import decontamination, near_duplicates, salting
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.repeated_passages import remove_repeats
from tillhouse.llm.salting import join_salted
from tillhouse.llm.warc import resolve_revisits

NUM_ROWS = 60_000
HOT_TEXT = prose(1, 30)

# Disable automatic broadcast joins and AQE so that Spark does not mitigate skew itself.
NO_SKEW_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def collect_with_partition_ids(df):
    return df.withColumn("task", F.spark_partition_id()).collect()


def max_partition_share(rows):
    return max(Counter(row.task for row in rows).values()) / len(rows)


@pytest.fixture
def shares(monkeypatch):
    """Record the fraction of each salted join's rows in its largest partition, by join key."""
    max_share_by_key = {}

    def join_salted_spy(rows, table, key, counts, deal_by):
        joined = join_salted(rows, table, key, counts, deal_by)
        if joined_rows := collect_with_partition_ids(joined.select(key)):
            max_share_by_key[key] = max_partition_share(joined_rows)
        return joined

    for module in (salting, near_duplicates, decontamination):
        monkeypatch.setattr(module, "join_salted", join_salted_spy)
    return max_share_by_key


@pytest.fixture
def copies(spark):
    """Create skewed documents where even ids share the same text and odd ids have null text."""
    text = F.when(F.col("id") % 2 == 0, F.lit(HOT_TEXT))
    return spark.range(NUM_ROWS).select(F.col("id").alias("doc_id"), text.alias("text"))


def test_salted_join_distributes_matched_and_unmatched_hot_keys(spark):
    skewed_df = with_conflicting_columns(
        spark.range(NUM_ROWS).selectExpr("id AS n", "if(id % 3 < 2, id % 3, id) AS k")
    )
    lookup_df = spark.range(1, 100).selectExpr("id AS k", "-id AS partner")
    with configured(spark, NO_SKEW_OPTIMIZATION_CONF):
        joined = join_salted(
            skewed_df, lookup_df, "k", skewed_df.groupBy("k").count(), F.col("n")
        )
        result = collect_with_partition_ids(joined.select("n", "k", "partner"))
    assert set(joined.columns) == {*skewed_df.columns, "partner"}
    assert sorted(row.n for row in result) == list(range(NUM_ROWS))
    assert all(row.partner == (-row.k if 0 < row.k < 100 else None) for row in result)
    assert max_partition_share(result) < 0.2


def test_html_extraction_avoids_skew_from_hot_host_and_null_urls(spark):
    pages = spark.range(NUM_ROWS).selectExpr(
        "id",
        "elt(int(id % 3) + 1, 'http://big.example/' || id, 'http://' || id || '.example', NULL) AS url",
        "'<div>Since 1900</div><p>Story ' || id || '</p>' AS html",
    )
    with configured(spark, NO_SKEW_OPTIMIZATION_CONF):
        result = collect_with_partition_ids(
            extract_main_text(pages).select("id", "text")
        )
    assert len(result) == NUM_ROWS
    assert all(
        row.text == "Since 1900 " * (row.id % 3 > 0) + f"Story {row.id}"
        for row in result
    )
    assert max_partition_share(result) < 0.2


def test_component_assignment_avoids_skew_from_duplicates(spark, copies, shares):
    with configured(spark, NO_SKEW_OPTIMIZATION_CONF):
        result = near_duplicates.find_near_duplicates(copies)
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (n, n * (n % 2)) for n in range(NUM_ROWS)
    ]
    assert shares["set_digest"] < 0.3


def test_passage_deduplication_avoids_skew_from_duplicates(spark, copies, shares):
    with configured(spark, NO_SKEW_OPTIMIZATION_CONF):
        retained = collect_sorted_rows(
            remove_repeats(copies).filter("length(kept) > 0"), "doc_id", "kept"
        )
    assert retained == [(0, HOT_TEXT.encode())]
    assert shares["digest"] < 0.3


def test_contamination_check_avoids_skew_from_hot_shingle(spark, copies, shares):
    benchmark = create_df(
        spark, [(7, " ".join(HOT_TEXT.split()[:10]))], item_id="bigint", text="string"
    )
    with configured(spark, NO_SKEW_OPTIMIZATION_CONF):
        result = decontamination.find_contamination(copies, benchmark)
    assert collect_sorted_rows(result, "doc_id", "item_ids") == [
        (n, [] if n % 2 else [7]) for n in range(NUM_ROWS)
    ]
    assert shares["shingle"] < 0.3


def test_revisit_resolution_avoids_skew_from_hot_and_missing_references(spark):
    records = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "string(id) AS record_id",
        "if(id = 0, 'response', 'revisit') AS record_type",
        "elt(int(id % 3) + 1, '0', 'lost', NULL) AS refers_to",
        "if(id = 0, 'body', NULL) AS payload",
    )
    with configured(spark, NO_SKEW_OPTIMIZATION_CONF):
        result = collect_with_partition_ids(resolve_revisits(records, ["payload"]))
    assert len(result) == NUM_ROWS
    assert all(
        row.payload == ("body" if row.refers_to == "0" else None) for row in result
    )
    assert max_partition_share(result) < 0.2
