"""Results of small operators against rows worked out by hand; all input is made up."""

from __future__ import annotations

import json

import pytest

from postpulse.operators import inference as I
from postpulse.operators import regression as M
from postpulse.operators import stats, token_scores
from postpulse.plans import jobs

POPULARITY = "sentiment_label string, emotion_label string, popularity_score bigint"


def test_mean_popularity_per_label(spark):
    rows = [("POSITIVE", "joy", 10), ("POSITIVE", "fear", 5), ("negative", "joy", None), ("NEGATIVE", None, 3), (None, "joy", 2)]
    data = spark.createDataFrame(rows, POPULARITY)
    assert dict(map(tuple, stats.avg_popularity_by_sentiment(data).collect())) == {"POSITIVE": 7.5, "negative": None, "NEGATIVE": 3.0}
    assert dict(map(tuple, stats.avg_popularity_by_emotion(data).collect())) == {"joy": 6.0, "fear": 5.0}


def test_stand_in_labels(spark):
    texts = [" good good bad", "", None, " happy", " happy wow", "good"]
    data = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, full_text string")
    sentiment = {r.line_no: (r.sentiment_label, round(r.sentiment_score, 12)) for r in I.classify_sentiment(data).collect()}
    tie = ("NEGATIVE", 0.5)  # the first class wins; a cue needs a space before it
    assert sentiment == {0: ("POSITIVE", 0.6), 1: tie, 2: tie, 3: tie, 4: tie, 5: tie}
    emotion = {r.line_no: (r.emotion_label, r.emotion_score) for r in I.classify_emotion(data).collect()}
    plain = ("neutral", 0.25)
    assert emotion == {0: plain, 1: plain, 2: plain, 3: ("joy", 0.3), 4: ("joy", 0.25), 5: plain}
    scores = {r.line_no: {s.label: s.score for s in r.scores} for r in I.emotion_distribution(data).collect()}
    assert scores[3] == {"anger": 0.1, "disgust": 0.1, "fear": 0.1, "joy": 0.3, "neutral": 0.2, "sadness": 0.1, "surprise": 0.1}


AUGMENTED = (
    "file string, line_no bigint, retweet_count bigint, favorite_count bigint, num_hashtags bigint, text_length bigint, user_followers bigint, "
    "user_friends bigint, sentiment_label string, sentiment_score double, emotion_score double, popularity_score bigint, num_media bigint"
)
RECORDS = [
    ("f", 1, 2, 3, 4, 50, 6, 7, "negative", 0.75, 0.5, 5, 2),
    ("f", 2, 2, 3, 0, 50, 6, 7, "POSITIVE", 0.25, 0.5, 5, 0),
    ("f", 3, None, 1, None, 9, None, 7, None, 0.25, None, None, None),
]


def test_model_inputs_and_media(spark):
    data = spark.createDataFrame(RECORDS, AUGMENTED)
    assert sorted(map(tuple, M.regression_features(data).collect())) == [
        ("f", 1, 0.25, 0.5, 50, 1, 6, 7, 5),
        ("f", 2, 0.25, 0.5, 50, 0, 6, 7, 5),
        ("f", 3, 0.25, None, 9, 0, None, 7, None),
    ]
    assert {r.line_no: r.has_media for r in M.has_media(data).collect()} == {1: 1, 2: 0, 3: 0}
    assert {r.has_media for r in M.has_media(data.drop("num_media")).collect()} == {0}


def test_scatter_points(spark):
    found = {tuple(r) for r in stats.scatter_points(M.rescaled(spark.createDataFrame(RECORDS, AUGMENTED))).collect()}
    expected = set()
    for x_name, values in {"sentiment_score": (0.25, 0.25), "num_hashtags": (4.0, 0.0), "text_length": (50.0, 50.0), "user_followers": (6.0, 6.0)}.items():
        for y_name, y in (("popularity_score", 5.0), ("favorite_count", 3.0), ("retweet_count", 2.0)):
            expected |= {(x_name, y_name, x, y, 2 if values[0] == values[1] else 1) for x in values}
    # the third record has only a favorite count, and neither hashtags nor followers
    expected |= {("sentiment_score", "favorite_count", 0.25, 1.0, 1), ("text_length", "favorite_count", 9.0, 1.0, 1)}
    assert found == expected


def test_coefficients_in_input_order(spark):
    model = {"intercept": 9.0, "coefficients": [1.5, -2.0, 0.0, 4.0, 5.0, 6.0]}
    assert [tuple(r) for r in M.regression_coefficients(spark, model).orderBy("position").collect()] == [
        (1, "sentiment_score", 1.5), (2, "emotion_score", -2.0), (3, "text_length", 0.0),
        (4, "has_hashtag", 4.0), (5, "user_followers", 5.0), (6, "user_friends", 6.0),
    ]


def test_labelled_export_with_media(spark, scratch):
    posts = [{"full_text": "Good, day", "retweet_count": 2, "extended_entities": {"media": [1, 2]}}, {"extended_entities": {"media": 5}}]
    lines = spark.createDataFrame([(json.dumps(p),) for p in posts] + [("broken",)], "line string")
    lines.write.parquet(f"{scratch}/tweet_lines.parquet")
    weights = [("sentiment", "POSITIVE", "good,", 1.0), ("sentiment", "NEGATIVE", "day", 0.5), ("sentiment", "POSITIVE", "good", 2.0), ("emotion", "joy", "", 1.0), ("emotion", "fear", "", 1.0)]
    table = spark.createDataFrame(weights, "model string, label string, token string, weight double")
    table.write.parquet(f"{scratch}/text_model.parquet")
    found = sorted((r.full_text, r.sentiment_label, r.emotion_label, r.emotion_score, r.popularity_score, r.num_media) for r in jobs.media_label_export_job(spark, scratch).collect())
    assert found == [("", "NEGATIVE", "fear", 0.5, 0, 0)] * 2 + [("Good  day", "POSITIVE", "fear", 0.5, 2, 2)]
    texts = ["Good  day", "", "good GOOD, x"]
    data = spark.createDataFrame(list(enumerate(texts)), "id bigint, full_text string")
    joined = {r.id: r.sentiment_score for r in token_scores.classify_by_tokens(data, "id", table).collect()}
    assert token_scores.token_scorers(table)["sentiment"](texts).max(axis=1).tolist() == pytest.approx([joined[i] for i in range(3)])
    with pytest.raises(ValueError, match="more than 2"):
        token_scores.token_scorers(table, 2)
