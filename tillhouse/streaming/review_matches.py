"""Stream-stream join of reviews to orders within a time window, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import INT, TEXT, TIMESTAMP
from tillhouse.functions.dates import date_key, elapsed_hours
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.history import filter_new_rows
from tillhouse.parallel import run_parallel
from tillhouse.sources.journal import BATCH_COLUMN, Journal

MATCH_WINDOW_DAYS = 30

_ORDERS, _REVIEWS = "orders", "reviews"
_KEYS = {_ORDERS: ["order_id"], _REVIEWS: ["review_id", "order_id"]}
_SCHEMAS = {
    _ORDERS: {
        "order_id": TEXT,
        "customer_id": TEXT,
        "purchased_at": TIMESTAMP,
        "date_sk": INT,
    },
    _REVIEWS: {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "answered_at": TIMESTAMP,
        "date_sk": INT,
    },
}
_MATCH_SCHEMA = {
    "review_id": TEXT,
    "order_id": TEXT,
    "customer_id": TEXT,
    "review_score": INT,
    "hours_to_answer": INT,
}


def union_streams(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Union both streams so they share micro-batches. Drop rows with no event time, which cannot match."""

    def prepare_side(
        side: str, df: DataFrame, source_time_col: str, event_time_col: str
    ) -> DataFrame:
        valid_df = df.dropna(subset=source_time_col).withColumnRenamed(
            source_time_col, event_time_col
        )
        with_date_key_df = valid_df.withColumn(
            "date_sk", date_key(F.col(event_time_col))
        )
        return with_date_key_df.select(F.lit(side).alias("side"), *_SCHEMAS[side])

    return union_by_name(
        [
            prepare_side(
                _ORDERS, orders_df, "order_purchase_timestamp", "purchased_at"
            ),
            prepare_side(
                _REVIEWS, reviews_df, "review_answer_timestamp", "answered_at"
            ),
        ]
    )


class ReviewMatches:
    """Join state for orders and reviews, and the resulting matches, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        date_sk = F.col("date_sk")
        self._seen = {
            side: Journal(spark, f"{folder}/{side}", _SCHEMAS[side], date_sk)
            for side in _SCHEMAS
        }
        self._matches = Journal(spark, f"{folder}/matches", _MATCH_SCHEMA)

    def merge(self, events_df: DataFrame, batch: int) -> None:
        """Process a micro-batch from `union_streams` and append any new matches.

        Each order-review pair is emitted once, in the batch where its second record arrives. The
        lookup on the other side of the join is limited to dates within the match window.
        """
        new_dfs = run_parallel(
            self._spark, _SCHEMAS, lambda side: self._record(side, events_df, batch)
        )
        orders_df = self._seen[_ORDERS].rows_dated_like(
            new_dfs[_REVIEWS], batch + 1, days_before=MATCH_WINDOW_DAYS
        )
        prior_reviews_df = self._seen[_REVIEWS].rows_dated_like(
            new_dfs[_ORDERS], batch, days_after=MATCH_WINDOW_DAYS
        )
        matches = [
            _match_within_window(new_dfs[_REVIEWS], orders_df),
            _match_within_window(prior_reviews_df, new_dfs[_ORDERS]),
        ]
        self._matches.append(batch, union_by_name(matches))

    def rows(self) -> DataFrame:
        """Return all matches found so far."""
        return self._matches.rows().drop(BATCH_COLUMN)

    def _record(self, side: str, events_df: DataFrame, batch: int) -> DataFrame:
        """Deduplicate one side of the join against stored state, then append and return the new rows."""
        incoming_df = events_df.filter(F.col("side") == side).select(*_SCHEMAS[side])
        existing_df = self._seen[side].rows_dated_like(incoming_df, before=batch)
        new_df = filter_new_rows(incoming_df.distinct(), existing_df, _KEYS[side])
        return self._seen[side].append(batch, new_df)


def _match_within_window(reviews_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    hours_to_answer = elapsed_hours(F.col("purchased_at"), F.col("answered_at"))
    matched_df = reviews_df.join(orders_df, "order_id").filter(
        hours_to_answer.between(0, MATCH_WINDOW_DAYS * 24)
    )
    return matched_df.withColumn("hours_to_answer", F.floor(hours_to_answer)).select(
        *_MATCH_SCHEMA
    )
