"""Growth alerts against brute force, on made-up fetches cut into batches in any place."""

from __future__ import annotations

import datetime as dt
import json
import random

from postpulse.streaming import growth_alerts
from postpulse.streaming.growth_alerts import follow_post, read_alerts, start_alert_stream
from postpulse.streaming.line_streams import FEED_LINE_SCHEMA, read_line_stream


def expected_alerts(fetches, window):
    popularity = {time: n for time, _, n in sorted(fetches)}  # the last line of a fetch counts
    found = {}
    for time, n in popularity.items():
        before = [p for t, p in popularity.items() if time - window <= t < time and p > 0]
        if before and n >= 2 * min(before):
            found[time] = (n, min(before))
    return found


def test_alerts_do_not_depend_on_batches():
    chance = random.Random(6)
    for _ in range(300):
        fetches = sorted((chance.randint(0, 40), i, chance.choice([0, 1, 2, 3, 5, 8, 20])) for i in range(chance.randint(1, 25)))
        recent, last, found, at = [], None, {}, 0
        while at < len(fetches):
            to = at + chance.randint(1, 5)
            recent, last, reported = follow_post(recent, last, fetches[at:to], 10)
            found |= {time: (n, base) for time, _, n, base in reported}
            at = to
        assert {time: f for time, f in found.items() if f[1] is not None} == expected_alerts(fetches, 10)


def test_alert_stream_resumes(spark, scratch):
    start = dt.datetime(2026, 3, 1)
    fetches = [(0, 1, 4), (0, 2, 3), (5, 1, 7), (5, 1, 8), (29, 1, 16), (29, 2, 6), (30, 1, 17), (60, 1, 99)]  # hour, post, popularity
    rows = [(i, "f", i, start + dt.timedelta(hours=h), json.dumps({"id": p, "retweet_count": n, "favorite_count": 0})) for i, (h, p, n) in enumerate(fetches)]
    for part in (rows[:3], rows[3:6], rows[6:]):  # the first cut splits a fetch
        spark.createDataFrame(part, FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        start_alert_stream(read_line_stream(spark, f"{scratch}/lines", FEED_LINE_SCHEMA), f"{scratch}/found", f"{scratch}/state").awaitTermination()
    found = {(r.tweet_id, (r.fetched_at - start) // dt.timedelta(hours=1)): (r.popularity, r.base_popularity) for r in read_alerts(spark, f"{scratch}/found").collect()}
    assert found == {(1, 5): (8, 4), (1, 29): (16, 8)}


def test_posts_share_calls_and_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(growth_alerts, "POST_GROUPS", 2)
    chance, start = random.Random(7), dt.datetime(2026, 3, 1)
    fetches = sorted((chance.randint(0, 120), i, chance.randint(1, 30), chance.choice([0, 1, 2, 3, 5, 8, 20])) for i in range(400))  # hour, line, post, popularity
    rows = [(i, "f", i, start + dt.timedelta(hours=h), json.dumps({"id": p, "retweet_count": n, "favorite_count": 0})) for h, i, p, n in fetches]
    for part in (rows[:150], rows[150:310], rows[310:]):
        spark.createDataFrame(part, FEED_LINE_SCHEMA).repartition(3).write.mode("append").parquet(f"{scratch}/lines")
        query = start_alert_stream(read_line_stream(spark, f"{scratch}/lines", FEED_LINE_SCHEMA, None), f"{scratch}/found", f"{scratch}/state")
        query.awaitTermination()
        assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [len(part)]
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2
    found = {(r.tweet_id, (r.fetched_at - start) // dt.timedelta(hours=1)): (r.popularity, r.base_popularity) for r in read_alerts(spark, f"{scratch}/found").collect()}
    expected = {(post, time): a for post in range(1, 31) for time, a in expected_alerts([(h, i, n) for h, i, p, n in fetches if p == post], 24).items()}
    assert found == expected
