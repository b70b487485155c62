"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and numbered.  A row's place, as a fraction of its
source's rows, then orders all rows together, so that every source is spread evenly over the whole order
and any stretch of it has the mixture of the table.  The order is cut into shards of equal length.

Numbers are running counts over about as many buckets as a bucket has rows.  No task therefore holds all
rows of a source, and what adds the buckets up grows with the square root of the table.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.frames import saved


def _unit(*columns: Column) -> Column:
    """An even spread of the columns' values over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _places(rows: DataFrame, group: str, by: str, n_buckets: int) -> DataFrame:
    """Add ``place``, a row's number from 0 in its group, and ``n``, the group's number of rows.

    ``by`` holds numbers in [0, 1) that order the rows; equal numbers are ordered by hash.
    """
    rows = rows.withColumn("bucket", F.floor(F.col(by) * n_buckets))
    counts = rows.groupBy(group, "bucket").agg(F.count("*").alias("held"))
    whole = Window.partitionBy(group)
    before = F.sum("held").over(whole.orderBy("bucket")) - F.col("held")
    counts = counts.select(group, "bucket", before.alias("before"), F.sum("held").over(whole).alias("n"))
    own = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(by, "hash")) - 1
    numbered = rows.withColumn("own", own).join(counts, [group, "bucket"])
    return numbered.withColumn("place", F.col("before") + F.col("own")).drop("bucket", "own", "before")


def interleave(docs: DataFrame, source: str = "source", n_shards: int = 16, seed: int = 0) -> DataFrame:
    """Deal all rows into ``n_shards`` shards whose numbers of rows differ by one at most.

    Returns ``row``, a struct of the input columns, ``shard`` (from 0) and ``slot``, the place in the
    shard, which runs from 0 without gaps.  Each shard gets its share of every source, up to one or two rows.
    Rows without a source are a source of their own.  The columns' values and ``seed`` decide the
    order, whatever the partitioning; rows equal in all columns are interchangeable.  Rows are moved three
    times, so pass ids and small columns, not texts.  An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = saved(docs.select(F.struct(*columns).alias("row"), name.alias("source"), F.xxhash64(F.lit(seed), *columns).alias("hash")))
    total = rows.count()
    n_buckets = isqrt(total) + 1
    shuffled = _places(rows.withColumn("shuffled", _unit("hash")), "source", "shuffled", n_buckets)
    # a shift of its own for each source keeps the single rows of many small sources apart
    share = (F.col("place") + _unit(F.lit(seed), F.col("source"))) / F.col("n")
    shares = saved(shuffled.select("row", "hash", F.lit(0).alias("all"), share.alias("share")))
    placed = _places(shares, "all", "share", n_buckets)
    shard = F.expr(f"place * {n_shards} div n")
    slot = F.expr(f"place - (shard * n + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("shard", shard).select("row", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
