"""How hashtags spread: sudden bursts, and the number of authors behind a tag.

Posts come one row per post, with their ``tags``.  They are counted per tag and
hour or day first, so a tag on a large share of all posts is reduced before
it is shuffled.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^13 registers estimate a number of authors to about 1%
SKETCH_SIZE = 13


def _better(a: tuple, b: tuple) -> bool:
    """Whether ``a`` gains more than ``b``, or as much in fewer burst hours; sums may differ by rounding."""
    return a[0] > b[0] + 1e-9 or (a[0] > b[0] - 1e-9 and a[1] < b[1])


def burst_runs(hours: list[tuple[int, int, int, int]], share: float, n_hours: int) -> list[tuple[int, int, int]]:
    """Unbroken runs of burst hours of one tag: first hour, last hour and posts with the tag.

    ``hours`` lists the hours in which the tag was used: the hour's number, the
    posts with the tag, all posts, and all posts before this hour.  ``share`` is
    the tag's share of all posts.  Against a quiet hour, a burst hour gains ln 2
    for each post with the tag and loses ln(1 + ``share``) for each post.
    Starting a burst costs ln ``n_hours``.  The runs that gain most are returned.
    """
    gain, loss, start = math.log(2), math.log1p(share), math.log(n_hours)
    # what is gained, burst hours, and a linked list of runs; after a quiet hour, and after a burst hour
    quiet, burst, ended = (0.0, 0, None), None, 0
    for hour, tagged, posts, before in hours:
        through = None
        if burst:
            total, length, ((first, last, n), earlier) = burst
            through = (total - (before - ended) * loss, length + hour - last - 1, ((first, hour, n), earlier))
            quiet = burst if _better(burst, quiet) else quiet
        begun = (quiet[0] - start, quiet[1], ((hour, hour, 0), quiet[2]))
        total, length, ((first, _, n), earlier) = through if through and _better(through, begun) else begun
        burst = (total + tagged * gain - posts * loss, length + 1, ((first, hour, n + tagged), earlier))
        ended = before + posts
    runs, node = [], (burst if burst and _better(burst, quiet) else quiet)[2]
    while node:
        run, node = node
        runs.append(run)
    return runs[::-1]


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """When tags took off, compared with their usual share of posts: ``tag``, ``first_hour``, ``last_hour``, ``n_posts``.

    ``posts`` has ``created_at`` and ``tags``; posts without a time don't count.
    It is read three times, so store it first.  One task holds a tag's hours, at
    most one row for each hour of the whole span.
    """
    hour = F.floor(F.unix_seconds("created_at") / 3600).alias("hour")
    timed = posts.where(F.col("created_at").isNotNull())
    hours = timed.groupBy(hour).agg(F.count("*").alias("posts"))
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("posts").alias("posts")).first()
    n_hours = span["last"] - span["first"] + 1 if span["posts"] else 1
    before = F.sum("posts").over(Window.orderBy("hour")) - F.col("posts")
    tagged = timed.select(hour, F.explode("tags").alias("tag")).groupBy("tag", "hour").agg(F.count("*").alias("tagged"))

    def runs(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("hour")
        found = burst_runs(list(part[["hour", "tagged", "posts", "before"]].itertuples(index=False)), part["tagged"].sum() / span["posts"], n_hours)
        return pd.DataFrame([(part["tag"].iloc[0], *run) for run in found], columns=["tag", "first", "last", "n_posts"])

    found = tagged.join(hours.withColumn("before", before), "hour").groupBy("tag").applyInPandas(
        runs, "tag string, first bigint, last bigint, n_posts bigint"
    )
    times = [F.timestamp_seconds(F.col(c) * 3600).alias(f"{c}_hour") for c in ("first", "last")]
    return found.select("tag", *times, "n_posts")


def summarize_authors(posts: DataFrame) -> DataFrame:
    """A small summary per tag and day: ``tag``, ``day``, ``n_posts`` and ``authors``, a sketch of who posted.

    ``posts`` has ``user_id``, ``day`` and ``tags``; posts without an author or day don't count.
    """
    tagged = posts.where("user_id IS NOT NULL AND day IS NOT NULL").select("user_id", "day", F.explode("tags").alias("tag"))
    return tagged.groupBy("tag", "day").agg(
        F.count("*").alias("n_posts"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("authors")
    )


def author_reach(summaries: DataFrame, n_days: int = 7) -> DataFrame:
    """Posts and different authors of each tag in the ``n_days`` days that end with ``last_day``.

    Only the summaries of :func:`summarize_authors` are read.  There is a row
    for each day on which the tag was used.  ``n_posts`` is exact and
    ``n_authors`` an estimate, usually within 3%.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("ahead")
    days = summaries.select("tag", "day", "n_posts", "authors", ahead).withColumn("last_day", F.date_add("day", F.col("ahead")))
    reach = days.groupBy("tag", "last_day").agg(
        F.min("ahead").alias("nearest"),
        F.sum("n_posts").alias("n_posts"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors"),
    )
    return reach.where("nearest = 0").drop("nearest")
