"""Bootstrap intervals of group means from small summaries.

Values are first counted in narrow ranges, about 0.4% wide, so a group of any
size is a few thousand ranges at most.  Drawing the group's rows with
replacement is drawing ranges by their counts, which one task does for each
group.  Ranges, counts and sums don't depend on the order of the rows, and
neither do the draws.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.stats import value_range

DRAWS, DRAWS_AT_ONCE = 8000, 250


def resampled_means(counts: np.ndarray, means: np.ndarray, variances: np.ndarray, seed: int, draws: int = DRAWS) -> np.ndarray:
    """Means of ``draws`` samples, each as large as the group and drawn from it with replacement.

    A range gives its mean; what its values differ from that is drawn as one normal deviation of the sample.
    """
    chance = np.random.default_rng(seed)
    n = int(counts.sum())
    found = []
    for at in range(0, draws, DRAWS_AT_ONCE):
        drawn = chance.multinomial(n, counts / n, min(DRAWS_AT_ONCE, draws - at))
        found.append((drawn @ means + np.sqrt(drawn @ variances) * chance.standard_normal(len(drawn))) / n)
    return np.concatenate(found)


def mean_intervals(rows: DataFrame, groups: list[str], value: str, coverage: float = 0.95) -> DataFrame:
    """Mean of ``value`` per group, the number of its rows, and a bootstrap interval of the mean from lo to hi.

    ``groups`` are string columns and ``value`` is an integer; rows without a
    value don't count.  The same rows give the same interval in any order.
    """
    edges = [(1 - coverage) / 2, (1 + coverage) / 2]

    def interval(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_range")
        counts, sums = part["n"].to_numpy(), part["total"].to_numpy(float)
        key = part[groups].iloc[0].tolist()
        means = resampled_means(counts, sums / counts, part["variance"].to_numpy(), zlib.crc32(repr(key).encode()))
        lo, hi = np.clip(np.quantile(means, edges), part["least"].min(), part["most"].max())
        row = [*key, sums.sum() / counts.sum(), int(counts.sum()), lo, hi]
        return pd.DataFrame([row], columns=[*groups, "mean", "n", "lo", "hi"])

    ranges = rows.where(F.col(value).isNotNull()).groupBy(*groups, value_range(F.col(value)).alias("_range")).agg(
        F.count("*").alias("n"), F.sum(value).alias("total"), F.var_pop(value).alias("variance"), F.min(value).alias("least"), F.max(value).alias("most")
    )
    names = "".join(f"`{g}` string, " for g in groups)
    return ranges.groupBy(*groups).applyInPandas(interval, f"{names}mean double, n bigint, lo double, hi double")
