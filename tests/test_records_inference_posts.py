"""CSV record reassembly, batched inference and post merging on hand-made rows (all content made up)."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from postpulse.functions import scorers as S
from postpulse.operators import extract as X
from postpulse.operators import inference as I
from postpulse.operators import posts
from postpulse.sources import export_records as R

TEXTS = [
    "plain",
    "with, commas, inside",
    'a "quoted" word',
    "two\nlines",
    "crlf\r\nend",
    "  leading and trailing  ",
    "",
    "emoji \U0001F600 and accents é",
    'tricky ",\n" mix',
    "tab\there",
]


def _features(spark):
    rows = [(t, i, 2 * i, i % 3, len(t), 100 + i, None if i == 4 else 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows,
        "full_text string, retweet_count bigint, favorite_count bigint, num_hashtags bigint, "
        "text_length bigint, user_followers bigint, user_friends bigint",
    )


def _as_lines(spark, folder):
    """The physical lines of the CSV files of ``folder`` as a line table."""
    rows, line_id = [], 0
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, encoding="utf-8", newline="") as handle:
            for n, line in enumerate(handle.read().split("\n"), start=1):
                if line == "" and n > 1:
                    continue
                line_id += 1
                rows.append((line_id, os.path.basename(path), n, line))
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string")


def test_records_span_blocks(spark):
    # a made-up export file whose quoted records cross block boundaries of three lines
    body = io.StringIO()
    writer = csv.writer(body, lineterminator="\n")
    writer.writerow(["h1", "h2"])
    expected = []
    for i in range(12):
        text = "\n".join(f"part {j} of {i}" for j in range(i % 4 + 1))
        writer.writerow([text, str(i)])
        expected.append(text)
    body.write('"never closed,1\n')
    lines = body.getvalue().rstrip("\n").split("\n")
    rows = [(n, "part-00000.csv", n, line) for n, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string")
    for block in (3, 5, 1 << 16):
        records = R.export_records(df, block_size=block).orderBy("record_no").collect()
        assert [r.record_no for r in records] == list(range(1, 15))
        assert [r.record_no for r in records if r.is_header] == [1]
        assert [r.record_no for r in records if not r.is_closed] == [14]
        assert [r.record for r in records][1:-1] == [
            (f'"{t}",{i}' if "\n" in t else f"{t},{i}") for i, t in enumerate(expected)
        ]


def test_stand_in_scores_and_batch_independence(spark):
    texts = [" good good bad", " bad", "", None, " happy wow", "x" * 5000]
    df = spark.createDataFrame([(f"f{i % 2}", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, full_text string")
    results = []
    for batch, parts in ((1, 1), (2, 3), (256, 2)):
        scored = I.score_batches(df.repartition(parts), batch_size=batch)
        results.append(sorted((r.file, r.line_no, tuple((s.label, round(s.score, 12)) for s in r.scores)) for r in scored.collect()))
    assert results[0] == results[1] == results[2]
    first = {(f, n): s for f, n, s in results[0]}
    assert first[("f0", 0)] == (("NEGATIVE", 0.4), ("POSITIVE", 0.6))
    assert first[("f1", 3)] == (("NEGATIVE", 0.5), ("POSITIVE", 0.5))
    weights = S.stand_in_emotion()([" happy wow"])[0]
    assert abs(weights.sum() - 1.0) < 1e-12


def test_augment_scores_once(spark):
    df = _features(spark)
    augmented = I.augment(df).where(F.col("sentiment_score") > 0.4).select("full_text", "emotion_label")
    plan = augmented._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert I.augment(df).count() == len(TEXTS)


def test_top_class_first_maximum_wins(spark):
    df = spark.createDataFrame(
        [([("a", 0.5), ("b", 0.5)],), ([("x", 0.1), ("y", 0.7), ("z", 0.7)],), ([],), (None,)],
        "scores array<struct<label:string,score:double>>",
    )
    got = [r[0] for r in df.select(I.top_class(F.col("scores"))).collect()]
    assert [(g.label, g.score) if g else None for g in got] == [("a", 0.5), ("y", 0.7), None, None]


def _feed(spark, rows):
    data = [(i, "fetch-20260302T00-c000.jsonl", i, dt.datetime(2026, 3, 2, h), line) for i, h, line in rows]
    return spark.createDataFrame(data, "line_id bigint, src_file string, line_no bigint, fetched_at timestamp, line string")


FEED = [
    (1, 1, '{"id": 10, "retweet_count": 1, "favorite_count": 2, "user": {"id": 7}}'),
    (2, 3, '{"id": 10, "retweet_count": 5, "favorite_count": 9, "user": {"id": 7}}'),
    (3, 3, '{"id": 10, "retweet_count": 4, "favorite_count": 8, "user": {"id": 7}}'),
    (4, 2, '{"id": 11, "retweet_count": 3000000000, "favorite_count": 1.5}'),
    (5, 2, '{"id": "12"}'),
    (6, 2, "not json"),
]


def test_latest_post_wins(spark):
    rows = {r.tweet_id: r for r in X.latest_posts(_feed(spark, FEED)).collect()}
    assert set(rows) == {10, 11}
    assert (rows[10].line_id, rows[10].retweet_count, rows[10].n_lines, rows[10].user_id) == (3, 4, 3, 7)
    assert (rows[11].retweet_count, rows[11].favorite_count, rows[11].user_id) == (2147483647, 1, None)


def test_post_merges_are_idempotent_and_order_free(spark, scratch):
    # made-up lines: post 10's latest fetch moves it from March 1 to March 2, which leaves March 1 empty
    created = '"created_at": "Sun Mar 0%d 23:59:59 +0000 2026", '
    rows = [(i, h, line.replace("{", "{" + created % (1 if i == 1 else 2), 1)) for i, h, line in FEED[:3]] + FEED[3:]
    whole = {r.tweet_id: r for r in X.latest_posts(_feed(spark, rows)).collect()}
    for name, batches in (("a", [rows[3:], rows[:1], rows[1:]]), ("b", [rows, rows])):
        table = os.path.join(scratch, name)
        for batch in batches:
            posts.merge_posts(spark, table, _feed(spark, batch))
        found = {r.tweet_id: r for r in posts.current_posts(spark, table).collect()}
        assert {k: tuple(r[c] for c in whole[k].__fields__) for k, r in found.items()} == {k: tuple(r) for k, r in whole.items()}
        assert (found[10].day, found[11].day) == (dt.date(2026, 3, 2), None)
        days = {tuple(r) for r in posts.daily_engagement(posts.current_posts(spark, table)).collect()}
        assert days == {(dt.date(2026, 3, 2), 1, 0, 12.0), (None, 1, 0, 2147483648.0)}


def test_creation_day(spark):
    days = {
        "Sun Mar 01 00:07:22 +0000 2026": dt.date(2026, 3, 1),
        "Sun Mar 01 00:07:22 +0200 2026": dt.date(2026, 2, 28),
        "Tue Feb 31 00:07:22 +0000 2026": None,
        "2026-03-01": None,
        "": None,
    }
    found = spark.createDataFrame([(t,) for t in days], "t string").select("t", X.creation_day(F.col("t")))
    assert dict(map(tuple, found.collect())) == days


def test_author_engagement(spark):
    # made-up lines: post 1 changes hands, and author 8 has no follower count above 0
    lines = [
        (1, 1, '{"id": 1, "retweet_count": 9, "favorite_count": 0, "user": {"id": 7, "followers_count": 50}}'),
        (2, 2, '{"id": 1, "retweet_count": 4, "favorite_count": 0, "user": {"id": 8, "followers_count": 0}}'),
        (3, 1, '{"id": 2, "retweet_count": 1, "favorite_count": 1, "user": {"id": 7, "followers_count": 10}}'),
        (4, 3, '{"id": 3, "retweet_count": 3, "favorite_count": 5, "user": {"id": 7}}'),
        (5, 3, '{"id": 4, "retweet_count": 3, "favorite_count": 5}'),
    ]
    found = {r.user_id: tuple(r)[1:] for r in posts.author_engagement(_feed(spark, lines)).collect()}
    assert found == {7: (2, 5.0, 10, 0.5), 8: (1, 4.0, 0, None)}


def test_popularity_growth(spark):
    # made-up lines: one fetch twice, one without a count, and a loss
    lines = [
        (1, 1, '{"id": 1, "retweet_count": 1, "favorite_count": 1}'),
        (2, 1, '{"id": 1, "retweet_count": 2, "favorite_count": 1}'),
        (3, 2, '{"id": 1, "retweet_count": null, "favorite_count": 1}'),
        (4, 5, '{"id": 1, "retweet_count": 6, "favorite_count": 1}'),
        (5, 6, '{"id": 1, "retweet_count": 0, "favorite_count": 1}'),
        (6, 6, '{"id": 2, "retweet_count": 0, "favorite_count": 1}'),
    ]
    rows = posts.popularity_growth(_feed(spark, lines)).orderBy("fetched_at").collect()
    assert [(r.tweet_id, r.fetched_at.hour, r.previous_fetched_at.hour, r.hours, r.gained) for r in rows] == [
        (1, 5, 1, 4.0, 4),
        (1, 6, 5, 1.0, -6),
    ]


def test_report_by_stored_classes(spark):
    rows = [(1, "POSITIVE", "joy", 10), (2, "POSITIVE", None, 20), (3, "NEGATIVE", "joy", 1), (4, None, None, 500)]
    attached = spark.createDataFrame(rows, "tweet_id long, sentiment_label string, emotion_label string, popularity_score long")
    assert sorted(map(tuple, posts.engagement_report_model_scores(attached).collect())) == [
        ("emotion", "joy", 5.5, 2),
        ("sentiment", "NEGATIVE", 1.0, 1),
        ("sentiment", "POSITIVE", 15.0, 2),
    ]


def test_model_scores_check_reasons(spark):
    labels = spark.createDataFrame(
        [("sentiment", 0, "NEGATIVE"), ("sentiment", 1, "POSITIVE")] + [("emotion", i, l) for i, l in enumerate(S.EMOTION_LABELS)],
        "model string, position int, label string",
    )
    emo = [(l, 1 / 7) for l in S.EMOTION_LABELS]
    scores = spark.createDataFrame(
        [
            (1, [("NEGATIVE", 0.3), ("POSITIVE", 0.7)], emo),
            (2, None, emo),
            (3, [("POSITIVE", 0.3), ("NEGATIVE", 0.7)], emo),
            (4, [("NEGATIVE", 0.4), ("POSITIVE", 0.4)], emo),
        ],
        "score_id bigint, sentiment array<struct<label:string,score:double>>, emotion array<struct<label:string,score:double>>",
    )
    got = {(r.score_id, r.model): r.reason for r in posts.model_scores_check(scores, labels).collect()}
    assert got == {(2, "sentiment"): "missing", (3, "sentiment"): "labels", (4, "sentiment"): "sum"}


def test_hashtag_popularity_brute_force(spark):
    # made-up feed lines: case variants, a repeated tag, a re-fetch and a broken line
    lines = [
        (1, 1, '{"id": 1, "retweet_count": 1, "favorite_count": 1, "entities": {"hashtags": [{"text": "Spark"}, {"text": "spark"}]}}'),
        (2, 2, '{"id": 1, "retweet_count": 5, "favorite_count": 5, "entities": {"hashtags": [{"text": "Spark"}, {"text": "data"}]}}'),
        (3, 1, '{"id": 2, "retweet_count": 0, "favorite_count": 4, "entities": {"hashtags": [{"text": "DATA"}]}}'),
        (4, 1, '{"id": 3, "retweet_count": 2, "favorite_count": 0, "entities": {"hashtags": []}}'),
        (5, 1, '{"id": 4, "entities": {"hashtags": [{"text": "spark"}'),
        (6, 1, '{"id": 5, "retweet_count": 3, "favorite_count": 3, "entities": {"hashtags": [{"indices": [0, 1]}]}}'),
    ]
    got = {r.tag: (r.n_posts, r.avg_popularity) for r in posts.hashtag_popularity(_feed(spark, lines)).collect()}
    assert got == {"spark": (1, 10.0), "data": (2, 7.0)}


def _records(spark, texts, block_size=4):
    rows = [(f"part-{i}.csv", n, line) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"), 1)]
    table = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    return table, R.export_records(table, block_size)


def test_stray_quote_spoils_only_the_open_record(spark):
    # deliberately damaged: the quote in line 3 never closes
    text = "a\nb\n\"c\n" + "\n".join(f"x{i}" for i in range(50))
    _, records = _records(spark, [text, 'd\n"e\nf"\ng'])
    rows = records.collect()
    assert [(r.file, r.record_no) for r in rows if not r.is_closed] == [("part-0.csv", 3)]
    found = {(r.file, r.record_no): (r.line_no, r.record) for r in rows}
    assert found == {
        ("part-0.csv", 1): (1, "a"),
        ("part-0.csv", 2): (2, "b"),
        ("part-0.csv", 3): (3, '"c'),
        ("part-1.csv", 1): (1, "d"),
        ("part-1.csv", 2): (2, '"e\nf"'),
        ("part-1.csv", 3): (4, "g"),
    }


def test_line_ends_belong_to_counts_only_once(spark):
    table, records = _records(spark, ["h\nt,1,2,3,4,5,6\r\r\nu,\"12\n\",2,3,4,5,6\r"])
    assert [r.record[-2:] for r in records.orderBy("record_no").collect()] == ["h", "6\r", ",6"]
    rows = R.scan_features_csv(table).orderBy("line_no").collect()
    assert (rows[0].retweet_count, rows[0].user_friends) == (1, None)  # a CR is left in the last field
    assert (rows[1].retweet_count, rows[1].user_friends) == (None, 6)  # a quoted line break is no digit


def test_score_version_changes(spark):
    def scoring(i, post, version, day, sentiment, emotion):
        both = [None if label is None else [(label, 0.9), ("other", 0.1)] for label in (sentiment, emotion)]
        return i, post, version, dt.datetime(2026, 3, day), *both

    rows = [
        scoring(3, 1, "v2", 9, "POSITIVE", "joy"),
        scoring(1, 1, "v0", 1, "negative", "joy"),
        scoring(2, 1, "v1", 5, "NEGATIVE", None),
        scoring(5, 2, "v1", 2, "POSITIVE", "fear"),  # same time: the higher id is later
        scoring(4, 2, "v0", 2, "NEGATIVE", "joy"),
        scoring(6, 3, "v0", 1, "POSITIVE", "joy"),
    ]
    classes = "array<struct<label: string, score: double>>"
    schema = f"score_id bigint, tweet_id bigint, model_version string, scored_at timestamp, sentiment {classes}, emotion {classes}"
    found = {tuple(r) for r in posts.score_version_changes(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("sentiment", "v0", "v1", "negative", "negative", 1),
        ("sentiment", "v1", "v2", "negative", "positive", 1),
        ("sentiment", "v0", "v1", "negative", "positive", 1),
        ("emotion", "v0", "v1", "joy", "fear", 1),
    }
