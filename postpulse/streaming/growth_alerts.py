"""Alerts for posts whose popularity has at least doubled within a day, while the feed arrives.

State is kept per post in the query's checkpoint: the last fetch, and those
earlier ones within the window that may still be the lowest.  It is dropped
when a post hasn't been fetched for a whole window.  Lines of one fetch may
be split between micro-batches; a later line then replaces what was reported
for the fetch, so batch boundaries change nothing.

Most posts are fetched once or twice, and a call to Python for each of them
would take far longer than the work itself.  Posts are therefore dealt into
:data:`POST_GROUPS` groups by a hash of their id, with one call and one row of
state per group and micro-batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postpulse.operators import extract as X

FOUND = "tweet_id bigint, at bigint, line_id bigint, popularity bigint, base_popularity bigint"
POST_STATE = "tweet_id bigint, times array<bigint>, counts array<bigint>, last_time bigint, last_line bigint, last_count bigint, last_alerted boolean"
STATE = f"posts array<struct<{POST_STATE}>>"

# a checkpoint keeps its posts in these groups, so a new number needs a new checkpoint
POST_GROUPS = 1024

HOUR = 3_600_000_000  # microseconds
LATEST_HOURS = 1  # lines that are later than this are dropped

Fetch = tuple[int, int, int]  # time, line id, popularity


def follow_post(
    recent: list[tuple[int, int]], last: tuple | None, fetches: Iterable[Fetch], window: int
) -> tuple[list[tuple[int, int]], tuple | None, list[tuple]]:
    """Go on from a post's state through its next fetches, in order of time.

    ``recent`` holds (time, popularity) of earlier fetches, both rising; ``last``
    is the latest fetch and whether it gave an alert.  Returns the new state and
    what to report: fetches with the lowest popularity before them, which is
    None to withdraw an alert of the same fetch.
    """
    found = []
    for time, line, popularity in sorted(fetches):
        alerted = False
        if last and time == last[0]:
            if line < last[1]:
                continue
            alerted = last[3]
        elif last and last[2] > 0:
            # an earlier fetch that wasn't lower can't be the lowest any more
            recent = [r for r in recent if r[1] < last[2]] + [(last[0], last[2])]
        recent = [r for r in recent if r[0] >= time - window]
        alert = bool(recent) and popularity >= 2 * recent[0][1]
        if alert or alerted:
            found.append((time, line, popularity, recent[0][1] if alert else None))
        last = (time, line, popularity, alert)
    return recent, last, found


def start_alert_stream(lines: DataFrame, sink_dir: str, checkpoint_dir: str, window_hours: int = 24) -> StreamingQuery:
    """Append what :func:`read_alerts` needs to the Parquet folder ``sink_dir``, for all files that have arrived.

    ``lines`` is a stream of feed lines in the order of ``fetched_at``.
    """
    window = window_hours * HOUR

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        posts = {}
        if state.exists:
            posts = {post: (list(zip(times, counts)), tuple(last)) for post, times, counts, *last in state.get[0]}
        fetches = defaultdict(list)
        for frame in frames:
            for post, *fetch in zip(*(frame[c].tolist() for c in ("tweet_id", "at", "line_id", "popularity"))):
                fetches[post].append(tuple(fetch))
        alerts = []
        for post, new in fetches.items():
            *posts[post], found = follow_post(*posts.get(post, ([], None)), new, window)
            alerts += [(post, *row) for row in found]
        newest = max(last[0] for _, last in posts.values())
        # no line that still counts can come within a window of the posts left out here
        oldest = newest - LATEST_HOURS * HOUR - window
        kept = [(post, [t for t, _ in recent], [n for _, n in recent], *last) for post, (recent, last) in posts.items() if last[0] >= oldest]
        state.update((kept,))
        state.setTimeoutTimestamp(max((newest + window) // 1000, state.getCurrentWatermarkMs()) + 1)
        if alerts:
            yield pd.DataFrame(alerts, columns=["tweet_id", "at", "line_id", "popularity", "base_popularity"]).astype({"base_popularity": "Int64"})

    posts = X.post_lines(lines, "tweet_id", "fetched_at", "line_id", "retweet_count", "favorite_count", "has_counts").where("has_counts")
    fetched = posts.withWatermark("fetched_at", f"{LATEST_HOURS} hours").select(
        F.pmod(F.xxhash64("tweet_id"), F.lit(POST_GROUPS)).alias("post_group"),
        "tweet_id",
        "fetched_at",
        F.unix_micros("fetched_at").alias("at"),
        "line_id",
        (F.col("retweet_count") + F.col("favorite_count")).alias("popularity"),
    )
    found = fetched.groupBy("post_group").applyInPandasWithState(follow, FOUND, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start(sink_dir)


def read_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All alerts so far: ``tweet_id``, ``fetched_at``, ``popularity`` and ``base_popularity``, the lowest before."""
    latest = F.max_by(F.struct("popularity", "base_popularity"), "line_id").alias("a")
    rows = spark.read.schema(FOUND).parquet(sink_dir).groupBy("tweet_id", "at").agg(latest)
    return rows.where("a.base_popularity IS NOT NULL").select("tweet_id", F.timestamp_micros("at").alias("fetched_at"), "a.*")
