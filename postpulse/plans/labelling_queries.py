"""Queries that label post texts and summarise the labelled rows, each taking (spark, base_dir).

Labelled rows are the features export's records (rebuilt from
``feature_csv_lines``) scored by the keyword stand-in scorers, or, in the
queries named ``model``, by the linear models in the table ``text_model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import inference as I
from postpulse.operators import stats
from postpulse.operators.token_scores import token_scorers
from postpulse.sources import export_records as R
from postpulse.sources.tables import read_table


def features_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.scan_features_csv(read_table(spark, base_dir, "feature_csv_lines"))


def score_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.score_batches(features_records(spark, base_dir))


def classify_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.classify_sentiment(features_records(spark, base_dir))


def emotion_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.emotion_distribution(features_records(spark, base_dir))


def classify_emotion(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.classify_emotion(features_records(spark, base_dir))


def augment(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.augment(features_records(spark, base_dir))


def _with_popularity(rows: DataFrame) -> DataFrame:
    return rows.withColumn("popularity_score", I.popularity(F.col("retweet_count"), F.col("favorite_count")))


def avg_popularity_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = I.classify_sentiment(features_records(spark, base_dir), keys=("retweet_count", "favorite_count"))
    return stats.avg_popularity_by_sentiment(_with_popularity(labelled))


def avg_popularity_by_emotion(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = I.classify_emotion(features_records(spark, base_dir), keys=("retweet_count", "favorite_count"))
    return stats.avg_popularity_by_emotion(_with_popularity(labelled))


def avg_popularity_by_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.avg_popularity_by_hashtag(_with_popularity(features_records(spark, base_dir)))


def corr_length_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.corr_length_popularity(_with_popularity(features_records(spark, base_dir)))


def engagement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.engagement_report(augment(spark, base_dir))


def _supplied(spark: SparkSession, base_dir: str) -> dict:
    return token_scorers(read_table(spark, base_dir, "text_model"))


def classify_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winning sentiment class of each features row and its probability, from the supplied token weights."""
    return I.classify_sentiment(features_records(spark, base_dir), _supplied(spark, base_dir)["sentiment"])


def classify_emotion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top emotion of each features row and its probability, from the supplied token weights."""
    return I.classify_emotion(features_records(spark, base_dir), _supplied(spark, base_dir)["emotion"])


def augment_with_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every features row with popularity and the classes of the supplied models, scored in batches of 256 texts."""
    scorers = _supplied(spark, base_dir)
    return I.augment(features_records(spark, base_dir), scorers["sentiment"], scorers["emotion"])
