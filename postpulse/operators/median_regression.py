"""Linear model of a typical post's popularity, by least absolute errors.

The absolute error |r| is smoothed to sqrt(r^2 + e^2) and minimised by Newton
steps, while e shrinks until it no longer matters.  Each step takes two
aggregates over the rows: one of 36 sums for the direction, one of the loss at
several step lengths.  Only these sums reach Spark's driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.forecast import id_at_rank
from postpulse.operators.regression import INPUTS, TARGET, fail_if_incomplete, first_incomplete_row

STEP_LENGTHS = [2.0**-k for k in range(12)]
# part of the gain over a constant, and of the loss, that the fit may miss
GAIN_PART, LOSS_PART = 0.01, 1e-9
MOST_STEPS = 200


def _residual(x: list[Column], b: np.ndarray) -> Column:
    fitted = reduce(lambda total, term: total + term, [F.lit(float(c)) * v for c, v in zip(b[1:], x)], F.lit(float(b[0])))
    return F.col(TARGET).cast("double") - fitted


def _sums(train: DataFrame, x: list[Column], b: np.ndarray, e: float) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Gradient and curvature of the smoothed loss, the loss itself, and what smoothing may hide of it."""
    rows = train.select(_residual(x, b).alias("r"), *[c.alias(f"x{i}") for i, c in enumerate(x, 1)])
    rows = rows.withColumn("s", F.sqrt(F.col("r") * F.col("r") + e * e))
    z = [F.lit(1.0), *[F.col(f"x{i}") for i in range(1, len(b))]]
    pull, bend = F.col("r") / F.col("s"), F.pow(F.lit(e) / F.col("s"), 2) / F.col("s")
    places = [(i, j) for i in range(len(b)) for j in range(i, len(b))]
    found = rows.agg(
        F.avg(F.abs("r")),
        F.avg(F.abs("r") - F.col("r") * pull),
        *[F.avg(-pull * c) for c in z],
        *[F.avg(bend * z[i] * z[j]) for i, j in places],
    ).first()
    curvature = np.zeros((len(b), len(b)))
    for (i, j), value in zip(places, found[2 + len(b) :]):
        curvature[i, j] = curvature[j, i] = value
    return np.array(found[2 : 2 + len(b)]), curvature, found[0], found[1]


def median_fit(train: DataFrame) -> dict:
    """Intercept and coefficients with the least mean absolute error, for unscaled inputs.

    Also returns ``loss``, that mean, and ``constant_loss``, the mean distance
    from the median.  The fit misses at most about 1% of what the inputs gain
    over the median, or a billionth of the loss.  A NULL input or target
    fails it.  ``train`` is read many times, so store it first.
    """
    columns = [F.col(c).cast("double") for c in INPUTS]
    stats = train.agg(
        F.count("*").alias("n"),
        first_incomplete_row().alias("incomplete"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.stddev_pop(c) for c in columns]).alias("spreads"),
    ).first()
    fail_if_incomplete(stats["incomplete"])
    if not stats["n"]:
        raise ValueError("no training rows")
    means, spreads = np.array(stats["means"]), np.array(stats["spreads"])
    spreads[spreads == 0] = 1.0
    x = [(c - float(m)) / float(s) for c, m, s in zip(columns, means, spreads)]

    b = np.zeros(len(INPUTS) + 1)
    b[0] = id_at_rank(train, TARGET, (stats["n"] + 1) // 2)
    distance = F.abs(_residual(x, b))
    constant_loss, typical = train.agg(F.avg(distance), F.percentile_approx(distance, 0.5)).first()
    e = typical or constant_loss / 4
    for _ in range(MOST_STEPS if constant_loss else 0):
        slope, curvature, loss, hidden = _sums(train, x, b, e)
        step = -np.linalg.lstsq(curvature, slope, rcond=1e-13)[0]
        ahead = -(slope @ step)
        if hidden + ahead <= max(GAIN_PART * (constant_loss - loss), LOSS_PART * loss):
            break
        if ahead <= 1e-3 * e:
            e /= 10
            continue
        smoothed = [F.avg(F.sqrt(F.pow(_residual(x, b + t * step), 2) + e * e)) for t in STEP_LENGTHS]
        b = b + STEP_LENGTHS[int(np.argmin(train.agg(*smoothed).first()))] * step

    coefficients = b[1:] / spreads
    intercept = b[0] - coefficients @ means
    loss = train.agg(F.avg(F.abs(_residual(columns, np.r_[intercept, coefficients])))).first()[0]
    return {
        "intercept": float(intercept),
        "coefficients": [float(c) for c in coefficients],
        "loss": loss,
        "constant_loss": constant_loss,
    }
