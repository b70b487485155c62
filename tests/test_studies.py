"""Studies of what makes posts popular, each against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from postpulse.operators import extract as X
from postpulse.operators import hashtags, posts
from postpulse.operators.asof import attach_valid
from postpulse.operators.matching import hashtag_effect
from postpulse.operators.median_regression import median_fit
from postpulse.operators.regression import INPUTS, TARGET
from postpulse.operators.resampling import mean_intervals

START = dt.datetime(2026, 3, 1)


def _feed(spark, rows):
    """Feed lines from (hour of the fetch, post)."""
    lines = [(i, START + dt.timedelta(hours=h), json.dumps(post)) for i, (h, post) in enumerate(rows)]
    return spark.createDataFrame(lines, "line_id bigint, fetched_at timestamp, line string")


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**9])
def test_valid_states_equal_brute_force(spark, slice_seconds):
    chance = random.Random(slice_seconds)
    times = [START + dt.timedelta(minutes=10 * i) for i in range(30)]  # many rows and states share a time
    states = [(chance.choice([1, 2, None]), chance.choice([*times, None]), i, f"v{i}") for i in range(60)]
    rows = [(i, chance.choice([1, 2, 3, None]), chance.choice([*times, None])) for i in range(120)]
    found = attach_valid(
        spark.createDataFrame(rows, "row_id bigint, post bigint, at timestamp"),
        spark.createDataFrame(states, "post bigint, since timestamp, state_id bigint, version string"),
        "post", "at", "since", "state_id", slice_seconds,
    )
    expected = {}
    for i, post, at in rows:
        valid = [s for s in states if post and at and s[0] == post and s[1] and s[1] <= at]
        expected[i] = max(valid, key=lambda s: (s[1], s[2]), default=None)
    assert {r.row_id: r.valid and tuple(r.valid) for r in found.collect()} == expected


def test_scores_valid_at_a_fetch(spark):
    one = [("joy", 0.9), ("fear", 0.1)]
    scores = [(7, 1, "v1", START, one, None), (8, 1, "v2", START + dt.timedelta(hours=5), None, one)]
    classes = "array<struct<label: string, score: double>>"
    table = spark.createDataFrame(scores, f"score_id bigint, tweet_id bigint, model_version string, scored_at timestamp, sentiment {classes}, emotion {classes}")
    fetched = X.post_lines(_feed(spark, [(4, {"id": 1}), (5, {"id": 1}), (5, {"id": 2})]), "line_id", "tweet_id", "fetched_at")
    found = {r.line_id: (r.score_id, r.model_version, r.sentiment_label, r.emotion_label) for r in posts.score_at_fetch(fetched, table).collect()}
    assert found == {0: (7, "v1", "joy", None), 1: (8, "v2", None, "joy"), 2: (None, None, None, None)}


def least_absolute_loss(x, y):
    """The least loss of any fit; the best one passes through as many points as it has numbers."""
    design = np.c_[np.ones(len(y)), x]
    used = design[:, design.std(axis=0) + (design.mean(axis=0) == 1) > 0]
    best = np.inf
    for rows in itertools.combinations(range(len(y)), used.shape[1]):
        rows = list(rows)
        if abs(np.linalg.det(used[rows])) > 1e-9:
            best = min(best, np.abs(y - used @ np.linalg.solve(used[rows], y[rows])).mean())
    return best


def _training_rows(spark, x, y):
    rows = [(*map(float, a), int(b), "f", i) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in INPUTS) + f", {TARGET} bigint, file string, line_no bigint")


def test_median_fit_is_nearly_the_best(spark):
    chance = np.random.default_rng(3)
    x = np.zeros((40, 6))
    x[:, :2] = chance.normal(size=(40, 2)) * [1, 1000]  # the other inputs are constant
    y = np.round(50 + 9 * x[:, 0] + chance.standard_cauchy(40) * 5)
    model = median_fit(_training_rows(spark, x, y))
    least = least_absolute_loss(x, y)
    assert model["loss"] == pytest.approx(np.abs(y - model["intercept"] - x @ model["coefficients"]).mean())
    assert model["constant_loss"] == pytest.approx(np.abs(y - np.median(y)).mean())
    assert least - 1e-9 <= model["loss"] <= least + 0.02 * (model["constant_loss"] - least)


def test_viral_posts_do_not_move_the_median_fit(spark):
    x = np.random.default_rng(4).integers(0, 100, size=(60, 6))
    y = 3 + x @ [1, 2, 3, 4, 5, 6]
    y[::4] += 10**9
    model = median_fit(_training_rows(spark, x, y))
    assert model["intercept"] == pytest.approx(3, abs=30) and model["coefficients"] == pytest.approx([1, 2, 3, 4, 5, 6], abs=0.2)


def test_median_fit_of_equal_and_missing_values(spark):
    assert median_fit(_training_rows(spark, np.ones((5, 6)), [4] * 5))["loss"] == 0
    with pytest.raises(ValueError, match="NULL"):
        median_fit(_training_rows(spark, np.ones((5, 6)), [4] * 5).selectExpr("*").replace(4, None, TARGET))


def test_intervals_of_means(spark):
    chance = np.random.default_rng(1)
    groups = {"even": chance.integers(0, 1000, 400), "skewed": (chance.pareto(1.2, 300) * 50).astype(int), "close": 100_000 + chance.integers(0, 300, 200), "one": np.array([7])}
    rows = [(name, int(v)) for name, values in groups.items() for v in values] + [("even", None)]
    table = spark.createDataFrame(rows, "label string, v bigint")
    found = {r.label: r for r in mean_intervals(table, ["label"], "v").collect()}
    for name, values in groups.items():
        r = found[name]
        assert (r.n, r.mean) == (len(values), pytest.approx(values.mean()))
        means = np.array([chance.choice(values, len(values)).mean() for _ in range(20_000)])
        lo1, lo5, hi95, hi99 = np.quantile(means, [0.01, 0.05, 0.95, 0.99])
        assert lo1 <= r.lo <= lo5 and hi95 <= r.hi <= hi99
    again = {r.label: r for r in mean_intervals(table.repartition(7), ["label"], "v").collect()}
    assert all(again[g].lo == pytest.approx(found[g].lo) and again[g].hi == pytest.approx(found[g].hi) for g in groups)


def test_hashtag_effect_that_plain_means_miss(spark):
    # posts with hashtags come from small accounts; among alike posts a hashtag adds 10
    rows = [(followers + (10 if tagged else 0), 0, int(tagged), 50, followers, 5) for followers, tagged, n in [(100, True, 90), (100, False, 10), (5000, True, 10), (5000, False, 90)] for _ in range(n)]
    rows += [(1, 0, None, 50, 0, 5), (0, 7, 1, 50, -1, 5), (10**6, 0, 1, 50, 10**6, 5)]
    names = "retweet_count bigint, favorite_count bigint, num_hashtags bigint, text_length bigint, user_followers bigint, user_friends bigint"
    found = {r.measure: r for r in hashtag_effect(spark.createDataFrame(rows, names)).collect()}
    r = found["popularity_score"]
    assert (r.n_matched, r.matched_tagged, r.matched_untagged) == (101, pytest.approx((90 * 110 + 10 * 5010 + 7) / 101), pytest.approx((90 * 100 + 10 * 5000 + 1) / 101))
    assert r.all_untagged > 4000 and found["text_length"].all_tagged == 50
    empty = hashtag_effect(spark.createDataFrame([], names)).collect()
    assert len(empty) == 4 and {tuple(r)[1:] for r in empty} == {(None, None, None, None, 0)}


def cheapest_states(tagged, posts, share):
    """Burst hours of the cheapest sequence of states, the fewest among equals, by trying all sequences."""
    up = 2 * share / (1 + share)

    def cost(states):
        total = sum(math.log(len(posts)) for i, s in enumerate(states) if s and not (i and states[i - 1]))
        for s, r, d in zip(states, tagged, posts):
            p = up if s else share
            total -= (r * math.log(p) if r else 0) + ((d - r) * math.log(1 - p) if d > r else 0)
        return round(total, 9), sum(states)

    return min(itertools.product([0, 1], repeat=len(posts)), key=cost)


def test_burst_runs_equal_brute_force():
    chance = random.Random(2)
    for _ in range(60):
        n = chance.randint(1, 9)
        all_posts = [chance.choice([0, 5, 30]) for _ in range(n)]
        tagged = [min(d, chance.choice([0, 0, 1, 4, 20])) for d in all_posts]
        if not sum(tagged):
            continue
        share = sum(tagged) / sum(all_posts)
        hours = [(i, tagged[i], all_posts[i], sum(all_posts[:i])) for i in range(n) if tagged[i]]
        states = [0] * n
        for first, last, count in hashtags.burst_runs(hours, share, n):
            states[first : last + 1] = [1] * (last - first + 1)
            assert count == sum(tagged[first : last + 1])
        assert tuple(states) == cheapest_states(tagged, all_posts, share)


def test_planted_burst(spark):
    rows = [(START + dt.timedelta(minutes=30 * i), ["steady"] if i % 4 == 0 else []) for i in range(400)]
    rows += [(START + dt.timedelta(hours=h, minutes=m), ["new"]) for h in (50, 51, 53) for m in range(30)]
    rows += [(START + dt.timedelta(hours=90), ["new"]), (None, ["new"])]
    found = hashtags.hashtag_bursts(spark.createDataFrame(rows, "created_at timestamp, tags array<string>")).collect()
    hour = lambda h: START + dt.timedelta(hours=h)
    assert sorted(map(tuple, found)) == [("new", hour(50), hour(51), 60), ("new", hour(53), hour(53), 30)] or sorted(map(tuple, found)) == [("new", hour(50), hour(53), 90)]


def test_author_reach(spark):
    chance = random.Random(8)
    day = lambda d: dt.date(2026, 3, 1) + dt.timedelta(days=d)
    rows = [(chance.choice([*range(3000), None]), day(chance.choice([0, 1, 2, 5, 9])), chance.choice([["a"], ["a", "b"], []])) for _ in range(6000)]
    summaries = hashtags.summarize_authors(spark.createDataFrame(rows, "user_id bigint, day date, tags array<string>"))
    for n_days in (1, 4):
        found = {(r.tag, r.last_day): r for r in hashtags.author_reach(summaries, n_days).collect()}
        assert len(found) == 10
        for (tag, last), r in found.items():
            inside = [u for u, d, tags in rows if u is not None and tag in tags and 0 <= (last - d).days < n_days]
            assert r.n_posts == len(inside) and r.n_authors == pytest.approx(len(set(inside)), rel=0.05)


def test_growth_curves(spark):
    created = {"created_at": "Sun Mar 01 00:30:00 +0000 2026"}
    fetched = [(1.5, 10), (3, 16), (4.5, 0), (4.75, None), (6, 9)]
    lines = _feed(spark, [(h, {"id": 1, "retweet_count": n, "favorite_count": 0, **created}) for h, n in fetched]
                  + [(2.5, {"id": 2, "retweet_count": 3, "favorite_count": 1, **created}), (2.6, {"id": 3, "retweet_count": 3, "favorite_count": 1, **created})]
                  + [(2, {"id": 4, "retweet_count": 3, "favorite_count": 1})])
    found = {(r.tweet_id, r.age_hours): r.popularity for r in posts.growth_curves(lines).collect()}
    assert found == {(1, 1): 10, (1, 2): 14, (1, 3): pytest.approx(16 - 16 / 3), (1, 4): 0, (1, 5): 6, (2, 2): 4}


def test_tags_of_a_post(spark):
    entries = [{"text": "Été"}, {"text": "ÉTÉ"}, {"text": ""}, {"text": None}, {"text": 5}, {"indices": [1]}, "x", {"text": "b"}]
    lines = _feed(spark, [(0, {"id": 1, "entities": {"hashtags": entries}}), (0, {"id": 2}), (0, {"id": 3, "entities": {"hashtags": "b"}})])
    assert {r.tweet_id: r.tags for r in X.post_lines(lines, "tweet_id", "tags").collect()} == {1: ["été", "b"], 2: [], 3: []}
