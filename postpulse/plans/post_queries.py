"""Queries over current posts, their authors and their stored scores, each taking (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import extract as X
from postpulse.operators import forecast, hashtags, posts, resampling, token_scores
from postpulse.operators.communities import communities, tag_links
from postpulse.operators.matching import ALIKE, hashtag_effect
from postpulse.session import new_output_dir, shared_dir
from postpulse.sources.tables import read_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def _merged(spark: SparkSession, base_dir: str) -> str:
    table_dir = new_output_dir(spark, "posts")
    posts.merge_posts(spark, table_dir, read_table(spark, base_dir, "tweet_lines"))
    return table_dir


def latest_tweet_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed merged into a table of current posts, the latest fetch winning."""
    names = ("tweet_id", "user_id", "retweet_count", "favorite_count", "fetched_at", "line_id", "n_lines")
    return posts.current_posts(spark, _merged(spark, base_dir)).select(*names)


def daily_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed merged into a table of posts by creation day, and the engagement of each day."""
    return posts.daily_engagement(posts.merged_posts(spark, _merged(spark, base_dir)))


def author_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement per author, so that large accounts can be told from popular posts."""
    return posts.author_engagement(read_table(spark, base_dir, "tweet_lines"))


def popularity_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity that each post gained between one fetch and the next."""
    return posts.popularity_growth(read_table(spark, base_dir, "tweet_lines"))


def growth_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity of every post at each whole hour of its age, so that posts fetched at different times compare."""
    return posts.growth_curves(read_table(spark, base_dir, "tweet_lines"))


def score_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label only current posts without a complete stored scoring, so that none is scored twice."""
    tables = [read_table(spark, base_dir, name) for name in ("tweet_lines", "model_scores", "text_model")]
    return token_scores.backfill_scores(spark, *tables, new_output_dir(spark, "added-scores"), "first")


def popularity_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the newest posts' popularity from older ones; the errors are stored beside the predictions."""
    out = new_output_dir(spark, "forecast")
    forecast.latest_post_features(read_table(spark, base_dir, "tweet_lines")).write.parquet(f"{out}/posts")
    predicted, median = forecast.forecast_popularity(spark.read.parquet(f"{out}/posts"))
    predicted.write.parquet(f"{out}/predictions")
    predicted = spark.read.parquet(f"{out}/predictions")
    errors = forecast.forecast_errors(predicted, median)
    errors.write.parquet(f"{out}/errors")
    spark.read.parquet(f"{out}/errors").show()
    return predicted


def top_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.top_classes(_scores(spark, base_dir))


def model_scores_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.model_scores_check(_scores(spark, base_dir), read_table(spark, base_dir, "score_labels"))


def model_scores_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    current = X.latest_posts(read_table(spark, base_dir, "tweet_lines"))
    return posts.model_scores_attach(current, _scores(spark, base_dir))


def score_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of posts' winning classes from one scoring to the next, to judge a model upgrade."""
    return posts.score_version_changes(_scores(spark, base_dir))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once, so that several steps can read it without parsing the feed again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def score_at_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classes that were valid at each fetch of a post, so that past reports can be reproduced."""
    fetched = X.post_lines(read_table(spark, base_dir, "tweet_lines"), "line_id", "tweet_id", "fetched_at")
    return posts.score_at_fetch(_stored(fetched), _scores(spark, base_dir))


def popularity_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean popularity per stored class with a 95% interval, to tell real differences from chance."""
    attached = model_scores_attach(spark, base_dir)
    labels = [F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_label").alias("key")) for d in ("sentiment", "emotion")]
    rows = attached.select("popularity_score", F.inline(F.array(*labels))).where("key IS NOT NULL")
    found = resampling.mean_intervals(rows, ["dimension", "key"], "popularity_score")
    return found.withColumnsRenamed({"mean": "avg_popularity", "n": "n_posts"})


def hashtag_effect_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity with and without hashtags among posts of similar length and reach."""
    names = ("retweet_count", "favorite_count", "num_hashtags", *ALIKE)
    return hashtag_effect(X.latest_posts(read_table(spark, base_dir, "tweet_lines"), *names))


def hashtag_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When hashtags suddenly took off, compared with their usual share of posts."""
    return hashtags.hashtag_bursts(_stored(X.latest_posts(read_table(spark, base_dir, "tweet_lines"), "created_at", "tags")))


def hashtag_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of hashtags that are used together, to see the topics of the feed."""
    links = tag_links(X.latest_posts(read_table(spark, base_dir, "tweet_lines"), "tags"))
    return communities(links, new_output_dir(spark, "tag-groups"))


def author_reach_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors behind each hashtag over seven days, answered from summaries that are stored per tag and day."""
    current = X.latest_posts(read_table(spark, base_dir, "tweet_lines"), "user_id", "day", "tags")
    out = new_output_dir(spark, "tag-authors")
    hashtags.summarize_authors(current).write.parquet(out)
    return hashtags.author_reach(spark.read.parquet(out))


def engagement_report_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts.engagement_report_model_scores(model_scores_attach(spark, base_dir))


def hashtag_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and mean popularity per lower-cased hashtag over the current posts of the feed."""
    return posts.hashtag_popularity(read_table(spark, base_dir, "tweet_lines"))


# Equivalent SQL of ``top_class`` (DuckDB dialect) over ``model_scores``: the first element
# holding the array's highest score wins; a NULL or empty array gives NULL.
TOP_CLASS_SQL = """
WITH s AS (
    SELECT score_id, sentiment, emotion,
        list_max(list_transform(sentiment, lambda x: x.score)) AS s_max,
        list_max(list_transform(emotion, lambda x: x.score)) AS e_max
    FROM model_scores
), p AS (
    SELECT score_id, sentiment, emotion,
        CASE WHEN s_max IS NOT NULL THEN list_position(list_transform(sentiment, lambda x: x.score), s_max) END AS s_pos,
        CASE WHEN e_max IS NOT NULL THEN list_position(list_transform(emotion, lambda x: x.score), e_max) END AS e_pos
    FROM s
)
SELECT score_id,
    sentiment[s_pos].label AS sentiment_label, sentiment[s_pos].score AS sentiment_score,
    emotion[e_pos].label AS emotion_label, emotion[e_pos].score AS emotion_score
FROM p
"""


# Equivalent SQL of ``model_scores_check`` (DuckDB dialect): each scoring is checked once per
# model against that model's class labels in position order; the first failing reason wins.
MODEL_SCORES_CHECK_SQL = """
WITH expected AS (
    SELECT model, list(label ORDER BY position) AS labels
    FROM (SELECT DISTINCT model, position, label FROM score_labels)
    GROUP BY model
), checks AS (
    SELECT score_id, 'sentiment' AS model, sentiment AS scores FROM model_scores
    UNION ALL
    SELECT score_id, 'emotion' AS model, emotion AS scores FROM model_scores
), judged AS (
    SELECT c.score_id, c.model,
        CASE
            WHEN c.scores IS NULL THEN 'missing'
            WHEN e.labels IS NULL OR list_transform(c.scores, lambda x: x.label) IS DISTINCT FROM e.labels THEN 'labels'
            WHEN list_bool_or(list_transform(c.scores, lambda x: x.score IS NULL OR x.score < 0 OR x.score > 1))
                OR abs(list_sum(list_transform(c.scores, lambda x: coalesce(x.score, 0.0))) - 1.0) > 1e-5 THEN 'sum'
        END AS reason
    FROM checks AS c
    LEFT JOIN expected AS e ON c.model = e.model
)
SELECT score_id, model, reason FROM judged WHERE reason IS NOT NULL
"""
