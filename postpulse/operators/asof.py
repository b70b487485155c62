"""As-of joins: to each row, what was valid at its time.

A window finds the last state before each row.  It covers one time slice of a
key, so a key with very many rows is spread over tasks; what earlier slices
leave behind is carried over in a table of one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_valid(
    rows: DataFrame, states: DataFrame, key: str, time: str, valid_from: str, tie: str, slice_seconds: int = 3600
) -> DataFrame:
    """All columns of ``rows``, and ``valid``: the state of the same key that was valid at ``time``.

    The state, a struct of the columns of ``states``, is the one with the
    greatest ``valid_from`` not after ``time``; among equals, the greatest
    ``tie`` counts.  It is NULL where no state had begun, and where the key or
    the time is NULL.  ``rows`` is read twice, so store it first if it is
    costly to compute.
    """

    def keyed(df: DataFrame, at: str, rank: Column, name: str) -> DataFrame:
        return df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), rank.alias("_rank"), F.struct(*df.columns).alias(name))

    begun = keyed(states.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull()), valid_from, F.col(tie), "_state")
    asked = keyed(rows, time, F.lit(None), "_row")
    both = begun.unionByName(asked, allowMissingColumns=True)
    both = both.withColumn("_slice", F.floor(F.unix_seconds("_at") / slice_seconds))

    order = (F.col("_at"), F.col("_row").isNotNull(), F.col("_rank"))  # a state counts from its first moment on
    inside = Window.partitionBy("_key", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_valid", F.last("_state", ignorenulls=True).over(inside)).where("_row IS NOT NULL")

    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("_state", F.when(F.col("_state").isNotNull(), F.struct("_at", "_rank"))).alias("_last")
    slices = both.groupBy("_key", "_slice").agg(last)
    carried = slices.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    joined = found.join(carried.where("_carried IS NOT NULL"), ["_key", "_slice"], "left")
    return joined.select("_row.*", F.coalesce("_valid", "_carried").alias("valid"))
