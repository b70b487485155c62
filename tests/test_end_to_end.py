"""The whole chain on the smallest feed, against a brute-force NumPy recomputation."""

from __future__ import annotations

import numpy as np
import pytest

from postpulse.functions import scorers as S
from postpulse.operators import extract as X
from postpulse.plans import jobs
from postpulse.sources.tables import read_table
from sql_check import data_dir


def _winner(probabilities, labels):
    best = int(np.argmax(probabilities))
    return labels[best], float(probabilities[best])


def test_end_to_end_report_brute_force(spark):
    base = data_dir("sf0.001")
    features = X.extract_features_lenient(read_table(spark, base, "tweet_lines"), keep=()).toPandas()
    texts = features["full_text"].tolist()
    sentiment = [_winner(p, S.SENTIMENT_LABELS)[0] for p in S.stand_in_sentiment()(texts)]
    emotion = [_winner(p, S.EMOTION_LABELS)[0] for p in S.stand_in_emotion()(texts)]
    popularity = (features["retweet_count"] + features["favorite_count"]).to_numpy(dtype=float)
    hashtag = np.where(features["num_hashtags"].to_numpy() > 0, "true", "false")

    expected = {}
    for dimension, keys in (("sentiment", sentiment), ("emotion", emotion), ("has_hashtag", hashtag)):
        for key in sorted(set(keys)):
            mask = np.array([k == key for k in keys])
            expected[(dimension, key)] = popularity[mask].mean()
    order = {"sentiment": 0, "emotion": 1, "has_hashtag": 2}
    positions = {k: i + 1 for i, k in enumerate(sorted(expected, key=lambda k: (order[k[0]], k[1])))}
    corr = np.corrcoef(features["text_length"].to_numpy(dtype=float), popularity)[0, 1]

    rows = jobs.end_to_end_engagement_job(spark, base).collect()
    got = {(r.dimension, r.key): (r.position, r.value) for r in rows}
    assert len(rows) == len(expected) + 1
    for key, value in expected.items():
        assert got[key][0] == positions[key]
        assert got[key][1] == pytest.approx(value)
    assert got[("corr_text_length", None)][1] == pytest.approx(corr)
