"""Scoring posts with token weights, and forecasting the popularity of new posts (all rows made up)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import forecast, token_scores

WEIGHTS = [
    ("sentiment", "POSITIVE", "", 0.5),
    ("sentiment", "POSITIVE", "good", 1.0),
    ("sentiment", "NEGATIVE", "bad", 2.0),
    ("emotion", "joy", "good", 1.0),
    ("emotion", "fear", "bad", 1.0),
    ("emotion", "fear", "bad", 1.0),  # a repeated row counts once
    ("emotion", "anger", "a b", 3.0),
]


def _weights(spark):
    return spark.createDataFrame(WEIGHTS, "model string, label string, token string, weight double")


def _share(winner, *others):
    return pytest.approx(math.exp(winner) / sum(math.exp(v) for v in (winner, *others)))


def test_classes_from_token_weights(spark):
    texts = [(1, "GOOD\tgood  goods"), (2, "bad"), (3, ""), (4, None), (5, "a b")]
    data = spark.createDataFrame(texts, "id bigint, full_text string")
    found = {r.id: tuple(r)[1:] for r in token_scores.classify_by_tokens(data, "id", _weights(spark)).collect()}
    no_tokens = ("anger", _share(0, 0, 0), "POSITIVE", _share(0.5, 0))
    assert found == {
        1: ("joy", _share(2, 0, 0), "POSITIVE", _share(2.5, 0)),
        2: ("fear", _share(1, 0, 0), "NEGATIVE", _share(2, 0.5)),
        3: no_tokens,
        4: no_tokens,
        5: ("anger", _share(3, 0, 0), "POSITIVE", _share(0.5, 0)),
    }


def _lines(spark, posts):
    rows = [(i, dt.datetime(2026, 3, 2, 1 + i % 20), json.dumps(p)) for i, p in enumerate(posts)]
    return spark.createDataFrame(rows, "line_id bigint, fetched_at timestamp, line string")


def test_backfill_scores_only_open_posts_once(spark, scratch):
    posts = [{"id": i, "full_text": "bad"} for i in (1, 2, 3, 3)] + [{"id": 2, "full_text": "good"}]
    one = [("x", 1.0)]
    classes = "array<struct<label: string, score: double>>"
    stored = [(1, one, one), (2, one, None), (3, one, []), (9, one, one)]
    scores = spark.createDataFrame(stored, f"tweet_id bigint, sentiment {classes}, emotion {classes}")
    args = (spark, _lines(spark, posts), scores, _weights(spark), os.path.join(scratch, "added"))
    first = {r.tweet_id: r.sentiment_label for r in token_scores.backfill_scores(*args, "a").collect()}
    assert first == {2: "POSITIVE", 3: "NEGATIVE"}
    assert token_scores.backfill_scores(*args, "b").count() == 0


def test_id_at_rank(spark):
    ids = [2**62 + 5, 2**62 + 4, 2**40, 70000, 3, 0, -1, -(2**50)]
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    assert [forecast.id_at_rank(rows, "id", k + 1) for k in range(len(ids))] == ids


def test_forecast_learns_from_older_posts_only(spark, scratch):
    def posts(new_count):
        for i in range(300):  # authors 0 to 4, each ten times as popular as the one before
            count = new_count if new_count is not None and i >= 240 else 10 ** (i % 5)
            yield {"id": i, "retweet_count": count, "favorite_count": 0, "full_text": "x", "user": {"id": i % 5}}

    found = []
    for name, new_count in (("real", None), ("hidden", 77)):
        path = os.path.join(scratch, name)
        forecast.latest_post_features(_lines(spark, posts(new_count))).write.parquet(path)
        predicted, median = forecast.forecast_popularity(spark.read.parquet(path))
        found.append({r.tweet_id: r.prediction for r in predicted.collect()})
        if new_count is None:
            errors = forecast.forecast_errors(predicted, median).first()
            assert errors.model_error < errors.median_error / 2
    assert sorted(found[0]) == list(range(240, 300))
    assert found[0] == pytest.approx(found[1])


def test_forecast_without_older_posts(spark):
    one = forecast.latest_post_features(_lines(spark, [{"id": 1, "retweet_count": 2}]))
    assert [tuple(r) for r in forecast.forecast_popularity(one)[0].collect()] == [(1, 2, 0.0)]
    assert forecast.forecast_popularity(one.where(F.lit(False)))[0].count() == 0
