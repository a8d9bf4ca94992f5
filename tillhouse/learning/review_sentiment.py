"""Review sentiment classification using logistic regression on unigrams and bigrams."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import is_low_score, is_valid_score
from tillhouse.workspace import materialize

HASH_BUCKETS = 2**16
MAX_ITERATIONS = 20

# L2 regularization strength as an equivalent number of reviews, so it weakens with more training data.
PRIOR_REVIEWS = 0.5

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def predict_sentiment(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on reviews created before `cutoff` and predict the probability that each later one is positive."""
    valid_reviews = materialize(
        reviews.filter(is_valid_score(F.col("review_score")))
        .select(
            "review_id",
            "order_id",
            F.col("review_comment_message").alias("message"),
            (~is_low_score(F.col("review_score"))).alias("is_positive"),
            (F.col("review_creation_date").cast("date") < cutoff).alias("is_training"),
        )
        .dropna()
        .distinct()
    )
    train_df = valid_reviews.filter("is_training").withColumn(
        "label", F.col("is_positive").cast("double")
    )
    test_df = valid_reviews.filter("NOT is_training")

    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("is_positive")
    ).first()
    if 0 < positive_count < train_count:
        classifier = LogisticRegression(
            regParam=PRIOR_REVIEWS / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        scored_df = classifier.fit(_with_features(train_df)).transform(
            _with_features(test_df)
        )
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        scored_df = test_df
        probability = F.lit((positive_count + 1) / (train_count + 2))
    return scored_df.select(
        "review_id", "order_id", "is_positive", probability.alias("sentiment_score")
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add hashed term frequencies for the full message.

    Bigrams distinguish "not sturdy" from "sturdy", and L2 normalization corrects for message length.
    """
    tokenized_df = reviews.withColumn(
        "words", F.regexp_extract_all(F.lower("message"), F.lit(_WORD_PATTERN), 0)
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        numFeatures=HASH_BUCKETS, inputCol="terms", outputCol="counts"
    )
    hashed_df = hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed_df)
