"""Linear model of popularity: inputs, a deterministic split, an OLS fit and its evaluation.

The fit is one distributed aggregate: means and the population covariances
of the six inputs and the target (28 sums, combined map-side), after which
the 6 x 6 normal equations are solved on the driver.  When inputs are
collinear, the solution of least norm is taken.  Prediction and the error
metrics are narrow projections and one aggregate.

The split hashes each record's key, so it does not depend on partitioning.
The last test row is found by counting digests per hexadecimal prefix (at
most 65,536 groups a round) and narrowing the prefix to one digest.  Test
and train rows are then plain filters, with no sort and no join.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUTS = ("sentiment_score", "emotion_score", "text_length", "has_hashtag", "user_followers", "user_friends")
TARGET = "popularity_score"
KEYS = ("file", "line_no")
TEST_FRACTION = 0.2
SEED = 42


def rescale_sentiment(label: Column, score: Column) -> Column:
    """P(positive) from the winning class's confidence: flip when the label is negative."""
    return F.when(F.lower(label) == "negative", F.lit(1.0) - score).otherwise(score)


def rescaled(augmented: DataFrame) -> DataFrame:
    """The augmented rows with ``sentiment_score`` turned into P(positive), once."""
    return augmented.withColumn(
        "sentiment_score", rescale_sentiment(F.col("sentiment_label"), F.col("sentiment_score"))
    )


def has_media(records: DataFrame) -> DataFrame:
    """``has_media`` 1 when num_media > 0, else 0; records without the column get 0."""
    flag = (
        F.when(F.col("num_media") > 0, F.lit(1)).otherwise(F.lit(0))
        if "num_media" in records.columns
        else F.lit(0)
    )
    return records.select(*KEYS, flag.alias("has_media"))


def regression_features(augmented: DataFrame, rescale: bool = True) -> DataFrame:
    """The six inputs, unscaled, and the target; NULL inputs pass through.

    ``rescale`` False means ``sentiment_score`` already holds P(positive).
    """
    rows = rescaled(augmented) if rescale else augmented
    return rows.select(
        *KEYS,
        F.col("sentiment_score").cast("double").alias("sentiment_score"),
        F.col("emotion_score").cast("double").alias("emotion_score"),
        F.col("text_length").cast("bigint").alias("text_length"),
        F.when(F.col("num_hashtags") > 0, F.lit(1)).otherwise(F.lit(0)).alias("has_hashtag"),
        F.col("user_followers").cast("bigint").alias("user_followers"),
        F.col("user_friends").cast("bigint").alias("user_friends"),
        F.col(TARGET).cast("bigint").alias(TARGET),
    )


def split_digest(seed: int = SEED) -> Column:
    """md5 of ``'<seed>:<file>:<line_no>'`` as 32 lower-case hex digits."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("file"), F.col("line_no").cast("string")))


def last_test_row(features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> tuple | None:
    """(digest, file, line_no) of the last of the ceil(test_fraction n) test rows; None without rows.

    Rows are ordered by key digest, then by key.
    """
    digested = features.select(split_digest(seed).alias("digest"), *KEYS)
    known, place, inside = "", None, None
    while inside != 1 and len(known) < 32:
        rows = digested.where(F.col("digest").startswith(known)) if known else digested
        groups = rows.groupBy(F.substring("digest", 1, len(known) + 4).alias("p")).count().orderBy("p").collect()
        if place is None:
            place = math.ceil(test_fraction * sum(g["count"] for g in groups))
            if not place:
                return None
        for g in groups:
            known, inside = g["p"], g["count"]
            if place <= inside:
                break
            place -= inside
    # what is left is one row, or rows of different keys with the same digest
    return tuple(digested.where(F.col("digest").startswith(known)).orderBy("digest", *KEYS).take(place)[-1])


def is_test(last: tuple | None, seed: int = SEED) -> Column:
    """Whether a row belongs to the test set that ends with row ``last``."""
    if last is None:
        return F.lit(False)
    digest, file, line_no = last
    own = split_digest(seed)
    same_digest = (F.col("file") < file) | ((F.col("file") == file) & (F.col("line_no") <= line_no))
    return (own < digest) | ((own == digest) & same_digest)


def train_test_split(features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """``split`` 'test' for the ceil(test_fraction n) rows with the smallest key digest, else 'train'."""
    last = last_test_row(features, test_fraction, seed)
    return features.select(*KEYS, F.when(is_test(last, seed), "test").otherwise("train").alias("split"))


def train_shape(train: DataFrame) -> DataFrame:
    return train.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "n_rows", F.lit(len(INPUTS)).cast("int").alias("n_features")
    )


def first_incomplete_row() -> Column:
    """Aggregate: the key of the first row with a NULL input or target, if any."""
    any_null = F.lit(False)
    for c in (*INPUTS, TARGET):
        any_null = any_null | F.col(c).isNull()
    return F.min(F.when(any_null, F.struct(*KEYS)))


def fail_if_incomplete(row) -> None:
    if row is not None:
        raise ValueError(f"NULL model input in record {row['file']}:{row['line_no']}")


def least_norm_coefficients(sxx: np.ndarray, sxy: np.ndarray) -> np.ndarray:
    """The shortest b with ``sxx @ b = sxy``.

    Directions in which b is free are found on inputs scaled to unit
    variance, so that the cut-off is relative to each input.  The part of b
    along them is then removed in the inputs' own units.
    """
    scale = np.sqrt(np.diag(sxx))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(sxx / np.outer(scale, scale))
    fixed = values > 1e-12 * max(values.max(), 1e-300)
    used = vectors[:, fixed]
    b = used @ ((used.T @ (sxy / scale)) / values[fixed]) / scale
    free = vectors[:, ~fixed] / scale[:, None]
    free, _ = np.linalg.qr(free / np.maximum(np.linalg.norm(free, axis=0), 1e-300))
    return b - free @ (free.T @ b)


def ols_fit(train: DataFrame) -> dict:
    """Least-squares intercept and coefficients (least-norm when not unique).

    One aggregate over the training rows returns the means, the population
    covariance matrix and the first row with a NULL, which fails the fit.
    """
    names = (*INPUTS, TARGET)
    d = [F.col(c).cast("double") for c in names]
    aggs = [F.count(F.lit(1)).alias("n"), first_incomplete_row().alias("incomplete")]
    aggs += [F.avg(d[i]).alias(f"m{i}") for i in range(len(names))]
    aggs += [
        F.covar_pop(d[i], d[j]).alias(f"c{i}_{j}") for i in range(len(names)) for j in range(i, len(names))
    ]
    stats = train.agg(*aggs).first()
    fail_if_incomplete(stats["incomplete"])
    if not stats["n"]:
        raise ValueError("no training rows")
    p = len(INPUTS)
    cov = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            cov[i, j] = cov[j, i] = stats[f"c{i}_{j}"]
    means = np.array([stats[f"m{i}"] for i in range(p + 1)])
    coef = least_norm_coefficients(cov[:p, :p], cov[:p, p])
    intercept = means[p] - coef @ means[:p]
    return {"intercept": float(intercept), "coefficients": [float(c) for c in coef], "n_train": int(stats["n"])}


def model_row(spark, model: dict) -> DataFrame:
    values = [model["intercept"], *model["coefficients"]]
    names = ["intercept", *[f"coef_{c}" for c in INPUTS]]
    return spark.createDataFrame([tuple(values)], ", ".join(f"{n} double" for n in names))


def ols_predict(test: DataFrame, model: dict) -> DataFrame:
    prediction = F.lit(model["intercept"])
    for name, c in zip(INPUTS, model["coefficients"]):
        prediction = prediction + F.lit(c) * F.col(name).cast("double")
    return test.select(*KEYS, TARGET, prediction.alias("prediction"))


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """r2, rmse and mae over the test rows in one aggregate.

    r2 = 1 - SSE / SST; with SST = 0 it is 1 when SSE = 0, else 0.
    """
    y = F.col(TARGET).cast("double")
    err = y - F.col("prediction")
    stats = predictions.agg(
        F.sum(err * err).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    r2 = (
        F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst"))
    )
    return stats.select(r2.alias("r2"), F.sqrt("mse").alias("rmse"), "mae")


def regression_coefficients(spark, model: dict) -> DataFrame:
    rows = [(i + 1, name, c) for i, (name, c) in enumerate(zip(INPUTS, model["coefficients"]))]
    return spark.createDataFrame(rows, "position int, feature string, coef double")


def train_preview_rows(train: DataFrame, n: int = 5) -> DataFrame:
    return train.orderBy(*KEYS).limit(n).select(*KEYS, *INPUTS)
