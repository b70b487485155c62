"""Grouped statistics and the linear model, checked against brute-force NumPy on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators import regression as M
from postpulse.operators import stats
from postpulse.plans import jobs

EMOTIONS = ("anger", "joy", "neutral", "fear")


def _augmented_rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        emotion = rng.choice(EMOTIONS) if i % 37 else None
        pop = rng.choice([0, 0, 1, 2, 3, 5, 8, 13, 500, 2000]) + rng.randint(0, 3)
        rows.append(
            (
                f"f{i % 3}.csv",
                i,
                rng.randint(0, 50),
                rng.randint(0, 50),
                rng.randint(0, 3),
                rng.randint(1, 280),
                rng.randint(0, 10000),
                rng.randint(0, 500),
                rng.choice(["NEGATIVE", "POSITIVE", "negative", None]),
                rng.random(),
                emotion,
                rng.random(),
                None if i % 53 == 0 else pop,
            )
        )
    # a label whose values are all equal and one with a single row
    rows += [("g.csv", 10000 + j, 1, 1, 0, 5, 1, 1, "POSITIVE", 0.9, "surprise", 0.5, 4) for j in range(3)]
    rows += [("g.csv", 20000, 1, 1, 0, 5, 1, 1, "POSITIVE", 0.9, "disgust", 0.5, 9)]
    return rows


SCHEMA = (
    "file string, line_no bigint, retweet_count bigint, favorite_count bigint, num_hashtags bigint, "
    "text_length bigint, user_followers bigint, user_friends bigint, sentiment_label string, "
    "sentiment_score double, emotion_label string, emotion_score double, popularity_score bigint"
)


@pytest.fixture(scope="module")
def augmented(spark):
    return spark.createDataFrame(_augmented_rows(), SCHEMA).repartition(3)


def _groups():
    groups = {}
    for r in _augmented_rows():
        if r[10] is not None and r[12] is not None:
            groups.setdefault(r[10], []).append(r[12])
    return groups


def test_quartiles_match_linear_interpolation(augmented):
    got = {r.emotion_label: r for r in stats.emotion_quartiles(augmented).collect()}
    groups = _groups()
    assert set(got) == set(groups)
    for label, values in groups.items():
        q = np.percentile(values, [25, 50, 75])
        r = got[label]
        assert (r.q1, r.median, r.q3) == pytest.approx(tuple(q))
        assert r.n == len(values) and r.max_value == max(values)


def test_approximate_quartiles_are_values_of_the_right_rank(augmented):
    got = {r.emotion_label: r for r in stats.emotion_quartiles_approx(augmented).collect()}
    groups = _groups()
    assert set(got) == set(groups)
    for label, values in groups.items():
        r, n = got[label], len(values)
        assert (r.n, r.max_value) == (n, max(values))
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            assert value in values and below <= share * n + 1 and up_to >= share * n - 1


def test_whiskers_and_outliers_brute_force(augmented):
    whiskers = {r.emotion_label: r for r in stats.emotion_box_whiskers(augmented).collect()}
    outliers = {(r.emotion_label, r.popularity_score): r.n for r in stats.emotion_box_outliers(augmented).collect()}
    expected_out = {}
    for label, values in _groups().items():
        q1, q3 = np.percentile(values, [25, 75])
        iqr = q3 - q1
        inside = [v for v in values if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
        lo, hi = min(min(inside), q1), max(max(inside), q3)
        assert (whiskers[label].whisker_lo, whiskers[label].whisker_hi) == pytest.approx((lo, hi))
        for v in values:
            if v < lo or v > hi:
                expected_out[(label, v)] = expected_out.get((label, v), 0) + 1
    assert outliers == expected_out


def test_grouped_means_and_correlation(augmented):
    rows = [r for r in _augmented_rows()]
    by_hashtag = {r.has_hashtag: r.avg_popularity for r in stats.avg_popularity_by_hashtag(augmented).collect()}
    for flag in (False, True):
        vals = [r[12] for r in rows if (r[4] > 0) == flag and r[12] is not None]
        assert by_hashtag[flag] == pytest.approx(sum(vals) / len(vals))
    pairs = np.array([(r[5], r[12]) for r in rows if r[12] is not None], dtype=float)
    corr = stats.corr_length_popularity(augmented).first()[0]
    assert corr == pytest.approx(np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1])


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(5, 1), (5, 2), (5, 3)], "text_length bigint, popularity_score bigint")
    assert stats.corr_length_popularity(df).first()[0] is None


def test_scatter_points_count_every_record(augmented):
    points = stats.scatter_points(M.rescaled(augmented))
    totals = {(r.x_name, r.y_name): r.n for r in points.groupBy("x_name", "y_name").sum("n")
              .withColumnRenamed("sum(n)", "n").collect()}
    assert len(totals) == 12
    n_pop = sum(1 for r in _augmented_rows() if r[12] is not None)
    assert totals[("text_length", "popularity_score")] == n_pop
    assert totals[("text_length", "favorite_count")] == len(_augmented_rows())


def test_rescale_sentiment(spark):
    df = spark.createDataFrame(
        [("NEGATIVE", 0.9), ("negative", 0.75), ("POSITIVE", 0.6), (None, 0.7)], "sentiment_label string, sentiment_score double"
    )
    got = [r[0] for r in df.select(M.rescale_sentiment(df.sentiment_label, df.sentiment_score)).collect()]
    assert got == pytest.approx([0.1, 0.25, 0.6, 0.7])


def _regression_rows(augmented):
    return M.regression_features(augmented.where("popularity_score IS NOT NULL")).cache()


def test_split_is_disjoint_complete_and_a_fifth(augmented):
    features = _regression_rows(augmented)
    split = M.train_test_split(features)
    n = features.count()
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["test"] == math.ceil(0.2 * n) and counts["test"] + counts["train"] == n
    assert split.select("file", "line_no").distinct().count() == n
    again = {(r.file, r.line_no, r.split) for r in M.train_test_split(features.repartition(7)).collect()}
    assert again == {(r.file, r.line_no, r.split) for r in split.collect()}


def test_split_takes_the_smallest_digests(spark):
    keys = [(f"f{i % 7}.csv", i) for i in range(101)]
    digest = {k: hashlib.md5(f"42:{k[0]}:{k[1]}".encode()).hexdigest() for k in keys}
    want = set(sorted(keys, key=digest.get)[:21])
    split = M.train_test_split(spark.createDataFrame(keys, "file string, line_no bigint")).collect()
    assert {(r.file, r.line_no) for r in split if r.split == "test"} == want and len(split) == 101
    assert M.train_test_split(spark.createDataFrame([], "file string, line_no bigint")).count() == 0


def _model_rows(spark, rows):
    names = ", ".join(f"{c} double" for c in (*M.INPUTS, M.TARGET))
    return spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], f"file string, line_no bigint, {names}")


def test_collinear_inputs_get_the_shortest_coefficients(spark):
    # followers are ten times the friends; the other inputs never change
    rows = [(0.5, 0.5, 9.0, 1.0, 10.0 * x, float(x), 3.0 * x + 2) for x in (1, 2, 5, 7)]
    model = M.ols_fit(_model_rows(spark, rows))
    want = np.linalg.lstsq(np.array([r[:6] for r in rows]) - np.mean([r[:6] for r in rows], axis=0), [r[6] - 13.25 for r in rows], rcond=None)[0]
    assert model["coefficients"] == pytest.approx(list(want), abs=1e-9)
    assert model["coefficients"][4:] == pytest.approx([30 / 101, 3 / 101])
    assert model["intercept"] == pytest.approx(2.0)


def test_only_training_rows_must_be_complete(spark):
    rows = _model_rows(spark, [(0.1, 0.2, 3.0, 1.0, 4.0, 5.0, float(i)) for i in range(9)] + [(None, 0.2, 3.0, 1.0, 4.0, 5.0, 1.0)])
    assert M.ols_fit(rows.where("line_no < 9"))["n_train"] == 9
    with pytest.raises(ValueError, match="f:9"):
        M.ols_fit(rows)


def test_chart_tables_are_written(spark, augmented, scratch):
    complete = augmented.dropna()
    jobs.chart_regression(spark, complete, f"{scratch}/charts")
    read = lambda name: spark.read.parquet(f"{scratch}/charts/{name}")
    assert read("evaluation").first().n_train == complete.count() - math.ceil(0.2 * complete.count())
    assert [r.feature for r in read("coefficients").orderBy("position").collect()] == list(M.INPUTS)
    for name in ("scatter_points", "emotion_quartiles", "emotion_box_whiskers", "emotion_box_outliers"):
        table = getattr(stats, name)(M.rescaled(complete))
        assert read(name).exceptAll(table).count() == 0 and table.exceptAll(read(name)).count() == 0
    with pytest.raises(ValueError, match="NULL model input"):
        jobs.chart_regression(spark, complete.withColumn("user_friends", F.expr("nullif(user_friends, user_friends)")), f"{scratch}/none")


def test_ols_matches_least_squares(augmented):
    features = _regression_rows(augmented)
    model = M.ols_fit(features)
    data = np.array([[r[c] for c in (*M.INPUTS, M.TARGET)] for r in features.collect()], dtype=float)
    design = np.column_stack([np.ones(len(data)), data[:, :-1]])
    solution, *_ = np.linalg.lstsq(design, data[:, -1], rcond=None)
    assert model["intercept"] == pytest.approx(solution[0], rel=1e-6, abs=1e-6)
    assert model["coefficients"] == pytest.approx(list(solution[1:]), rel=1e-6, abs=1e-9)
    metrics = M.regression_metrics(M.ols_predict(features, model)).first()
    resid = data[:, -1] - design @ solution
    assert metrics.rmse == pytest.approx(math.sqrt(np.mean(resid**2)))
    assert metrics.mae == pytest.approx(np.mean(np.abs(resid)))
    assert metrics.r2 == pytest.approx(1 - np.sum(resid**2) / np.sum((data[:, -1] - data[:, -1].mean()) ** 2))


def test_r2_of_constant_target(spark):
    df = spark.createDataFrame([("a", 1, 3, 3.0), ("a", 2, 3, 3.0)], "file string, line_no bigint, popularity_score bigint, prediction double")
    assert M.regression_metrics(df).first().r2 == 1.0
    df = spark.createDataFrame([("a", 1, 3, 2.0), ("a", 2, 3, 3.0)], "file string, line_no bigint, popularity_score bigint, prediction double")
    assert M.regression_metrics(df).first().r2 == 0.0


def test_rank_correlations(spark):
    import pandas as pd

    rng = np.random.default_rng(5)
    n = 400
    y = rng.integers(-3, 40, n) ** 3
    table = pd.DataFrame({"a": y + rng.normal(0, 9000, n), "b": rng.integers(0, 2, n), "c": 1, "popularity_score": y})
    table["a"] = table["a"].where(rng.random(n) < 0.9)
    table["d"] = None
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in table.astype(object).itertuples(index=False)]
    data = spark.createDataFrame(rows, "a double, b bigint, c bigint, popularity_score bigint, d double")
    found = {r.feature: (r.n, r.rho) for r in stats.rank_correlations(data, ("a", "b", "c", "d")).collect()}
    for c in ("a", "b"):
        both = table[[c, "popularity_score"]].dropna().astype(float).rank()
        assert found[c] == (len(both), pytest.approx(both.corr().iloc[0, 1], abs=1e-12))
    assert (found["c"], found["d"]) == ((n, None), (0, None))


def test_rank_correlations_compute_their_input_once(spark):
    rows = [(1.0, 5, 10), (2.0, None, 20), (2.0, 7, 20), (4.0, 7, None), (None, 9, 30), (3.0, 1, 40)] * 2
    found = stats.rank_correlations(spark.createDataFrame(rows, "a double, b bigint, popularity_score bigint"), ("a", "b"))
    assert {r.feature: (r.n, r.rho) for r in found.collect()} == {"a": (8, pytest.approx(1.0)), "b": (8, pytest.approx(-0.2))}
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Generate inline") == 1


def test_value_ranges_keep_the_order(spark):
    values = sorted({s * m * 2.0**e for s in (-1, 1) for m in (1, 1 - 2**-53, 1.5, 1 + 2**-52) for e in range(-60, 64, 3)} | {0.0})
    ranges = spark.createDataFrame([(v,) for v in values], "v double").select("v", stats.value_range(F.col("v")).alias("r"))
    found = [r.r for r in ranges.orderBy("v").collect()]
    assert found == sorted(found)
