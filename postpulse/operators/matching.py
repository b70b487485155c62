"""Comparison of posts with hashtags to similar posts without."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALIKE = ("text_length", "user_followers", "user_friends")


def binary_digits(value: Column) -> Column:
    """The number of binary digits of a positive number, 0 for others."""
    return F.when(value > 0, F.length(F.bin(value))).otherwise(0)


def hashtag_effect(posts: DataFrame) -> DataFrame:
    """Mean popularity with and without hashtags, over all posts and over posts that are alike.

    Posts are alike if ``text_length``, ``user_followers`` and ``user_friends``
    each have as many binary digits.  Only groups of such posts that hold both
    kinds count as matched; their untagged means are weighted by the group's
    tagged posts.  The rows for the three measures themselves show how well
    matching balances them.  Groups are few, whatever the number of posts.
    """
    measures = {"popularity_score": F.col("retweet_count") + F.col("favorite_count"), **{c: F.col(c) for c in ALIKE}}
    tagged = F.coalesce(F.col("num_hashtags") > 0, F.lit(False))

    def sums(own: Column, side: str) -> list[Column]:
        return [F.count_if(own).alias(f"{side}_n"), *[F.sum(F.when(own, v)).alias(f"{side}_{m}") for m, v in measures.items()]]

    groups = posts.groupBy(*[binary_digits(F.col(c)).alias(f"digits_{c}") for c in ALIKE]).agg(*sums(tagged, "t"), *sums(~tagged, "u"))
    both = (F.col("t_n") > 0) & (F.col("u_n") > 0)
    matched = F.sum(F.when(both, F.col("t_n")))
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.try_divide(F.sum(f"t_{m}"), F.sum("t_n")).alias("all_tagged"),
            F.try_divide(F.sum(f"u_{m}"), F.sum("u_n")).alias("all_untagged"),
            F.try_divide(F.sum(F.when(both, F.col(f"t_{m}"))), matched).alias("matched_tagged"),
            F.try_divide(F.sum(F.when(both, F.col("t_n") * F.col(f"u_{m}") / F.col("u_n"))), matched).alias("matched_untagged"),
            F.coalesce(matched, F.lit(0)).alias("n_matched"),
        )
        for m in measures
    ]
    return groups.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
