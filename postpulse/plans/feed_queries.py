"""Queries over the raw post feed (``tweet_lines``), each taking (spark, base_dir).

``base_dir`` holds one Parquet dataset per table.  The readers select only
the columns they need, so the Parquet scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import extract as X
from postpulse.sources import feed
from postpulse.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweet_lines")


def scan_json_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.scan_json_strict(_lines(spark, base_dir))


def scan_json_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.scan_json_lenient(_lines(spark, base_dir))


def strict_line_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.strict_line_violations(_lines(spark, base_dir))


def extract_features_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_features_strict(_lines(spark, base_dir))


def extract_features_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_features_lenient(_lines(spark, base_dir))


def field_or_default(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.field_or_default(_lines(spark, base_dir))


def nested_field_or_default(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.nested_field_or_default(_lines(spark, base_dir))


def hashtag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.hashtag_count(_lines(spark, base_dir))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.clean_text(_lines(spark, base_dir))


def text_length_codepoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.text_length_codepoints(_lines(spark, base_dir))


def text_length_utf16(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.text_length_utf16(_lines(spark, base_dir))


def narrow_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.narrow_counts(_lines(spark, base_dir))


def popularity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.popularity_score(X.extract_features_lenient(_lines(spark, base_dir)))


def has_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.has_hashtag(X.extract_features_lenient(_lines(spark, base_dir)))


def lenient_malformed_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.lenient_malformed_flag(_lines(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.preview_rows(_lines(spark, base_dir))
