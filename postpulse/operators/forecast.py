"""Forecasting how popular new posts become from older posts.

Post ids grow with creation time, so the newest posts are those with the
greatest ids.  Gradient-boosted trees learn ln(1 + popularity) from older
posts.  Their inputs are known when a post appears: its text length, hashtags,
follower count and how its author's other training posts fared.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators import extract as X

INPUTS = ("text_length", "num_hashtags", "log_followers", "author_posts", "author_level")
AUTHOR_PRIOR = 3.0  # posts of average popularity that every author starts with


def latest_post_features(lines: DataFrame) -> DataFrame:
    """Per current post: popularity and what is known of it when it appears."""
    names = ("user_id", "retweet_count", "favorite_count", "num_hashtags", "followers", "full_text")
    posts = X.latest_posts(lines, *names).withColumn("text_length", F.length("full_text"))
    return posts.select(
        "tweet_id",
        "user_id",
        "num_hashtags",
        "text_length",
        F.log1p(F.greatest(F.coalesce("followers", F.lit(0)), F.lit(0))).alias("log_followers"),
        (F.col("retweet_count") + F.col("favorite_count")).alias("popularity_score"),
    )


def id_at_rank(rows: DataFrame, key: str, rank: int) -> int:
    """The ``rank``-th greatest of the distinct integers in ``key``, found 16 bits at a time."""
    known = None
    for shift in (48, 32, 16, 0):
        inside = rows if known is None else rows.where(F.shiftright(key, shift + 16) == known)
        for group in inside.groupBy(F.shiftright(key, shift).alias("p")).count().orderBy(F.desc("p")).collect():
            known = group["p"]
            if rank <= group["count"]:
                break
            rank -= group["count"]
    return known


def _log_popularity(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def _with_author(rows: DataFrame, train: DataFrame, mean: float, in_train: bool) -> DataFrame:
    """Add how the author's training posts fared, leaving out the row's own post."""
    authors = train.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("_n"), F.sum("label").alias("_sum"))
    known = F.col("_n").isNotNull()
    own = F.when(known, F.lit(1 if in_train else 0)).otherwise(0)
    n = F.coalesce("_n", F.lit(0)) - own
    total = F.coalesce("_sum", F.lit(0.0)) - own * F.col("label")
    return rows.join(authors, "user_id", "left").select(
        *rows.columns,
        F.log1p(n).alias("author_posts"),
        ((total + mean * AUTHOR_PRIOR) / (n + AUTHOR_PRIOR)).alias("author_level"),
    )


def forecast_popularity(posts: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, float]:
    """Predict the newest posts' popularity from the older ones; also return the training median.

    ``posts`` comes from :func:`latest_post_features` and is read several
    times, so store it first.  Without older posts every prediction is 0.
    """
    n = posts.count()
    rows = posts.withColumn("label", _log_popularity(F.col("popularity_score")))
    n_test = math.ceil(test_fraction * n)
    if n_test == n:
        return rows.select("tweet_id", "popularity_score", F.lit(0.0).alias("prediction")), 0.0
    first = id_at_rank(posts, "tweet_id", n_test)
    train, test = rows.where(F.col("tweet_id") < first), rows.where(F.col("tweet_id") >= first)
    sums = train.agg(F.avg("label").alias("mean"), F.percentile_approx("popularity_score", 0.5, 100000).alias("median")).first()
    assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="features")
    trees = GBTRegressor(lossType="absolute", maxIter=20, maxDepth=4, seed=seed)
    model = trees.fit(assembler.transform(_with_author(train, train, sums["mean"], in_train=True)))
    predicted = model.transform(assembler.transform(_with_author(test, train, sums["mean"], in_train=False)))
    prediction = F.expm1(F.greatest(F.col("prediction"), F.lit(0.0)))
    return predicted.select("tweet_id", "popularity_score", prediction.alias("prediction")), float(sums["median"])


def forecast_errors(predicted: DataFrame, median: float) -> DataFrame:
    """Mean absolute error in ln(1 + popularity) of the model, and of the training median for every post."""
    actual = _log_popularity(F.col("popularity_score"))
    return predicted.agg(
        F.avg(F.abs(F.log1p("prediction") - actual)).alias("model_error"),
        F.avg(F.abs(_log_popularity(F.lit(median)) - actual)).alias("median_error"),
    )
