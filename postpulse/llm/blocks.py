"""Comparison of all members of a bucket in blocks, so that no task grows with the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(buckets: DataFrame) -> DataFrame:
    """Deal each bucket's members into its blocks and list the block pairs each belongs to.

    ``buckets`` has ``id``, ``key`` and the bucket's number of ``blocks``.  Returns ``id``, ``key``, the member's
    own block, and the pair's blocks ``i`` and ``j``.
    """
    own = F.pmod(F.xxhash64("id", "key"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pairs = F.transform(others, lambda o: F.struct(F.least("own", o).alias("i"), F.greatest("own", o).alias("j")))
    dealt = buckets.withColumn("own", own)
    return dealt.select("id", "key", "own", F.explode(pairs).alias("pair")).select("id", "key", "own", "pair.*")
