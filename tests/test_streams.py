"""The streaming jobs over made-up files landed in two phases, with a restart between them."""

from __future__ import annotations

import datetime as dt
import os

from postpulse.operators import audit
from postpulse.operators import extract as X
from postpulse.streaming import line_streams as S


def _feed_rows(start, n):
    rows = []
    for i in range(start, start + n):
        line = f'{{"id": {i}, "full_text": "post {i} good", "retweet_count": {i % 5}, "favorite_count": {i}}}'
        if i % 7 == 0:
            line = "{broken"
        rows.append((i, f"fetch-20260301T{i % 24:02d}-c000.jsonl", i, dt.datetime(2026, 3, 1, i % 24), line))
    return rows


def _land(spark, folder, rows, schema, parts):
    spark.createDataFrame(rows, schema).repartition(parts).write.mode("append").parquet(folder)


def test_feature_stream_resumes_without_loss_or_repeats(spark, scratch):
    landing, sink, checkpoint = (os.path.join(scratch, n) for n in ("landing", "sink", "checkpoint"))
    first, second = _feed_rows(1, 40), _feed_rows(41, 30)
    _land(spark, landing, first, S.FEED_LINE_SCHEMA, 3)
    S.start_feature_stream(S.read_line_stream(spark, landing, S.FEED_LINE_SCHEMA, 1), sink, checkpoint).awaitTermination()
    assert spark.read.parquet(sink).count() == 40
    _land(spark, landing, second, S.FEED_LINE_SCHEMA, 2)
    S.start_feature_stream(S.read_line_stream(spark, landing, S.FEED_LINE_SCHEMA, 1), sink, checkpoint).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(sink).collect()))
    want = sorted(map(tuple, X.extract_features_lenient(spark.createDataFrame(first + second, S.FEED_LINE_SCHEMA)).collect()))
    assert got == want


def test_audit_stream_counts_each_file_once(spark, scratch):
    landing, counters, checkpoint = (os.path.join(scratch, n) for n in ("landing", "counters", "checkpoint"))
    header = "full_text,retweet_count,favorite_count,num_hashtags,text_length,user_followers,user_friends"

    def export_file(k):
        name = f"part-{k:05d}-x-c000.csv"
        lines = [header, f"text {k},1,{k},0,6,1,1", "short,line", "  "]
        return [(k * 10 + j, name, j + 1, line) for j, line in enumerate(lines)]

    crc = [(999, ".part-00000-x-c000.csv.crc", 1, "junk,1,2,3,4,5,6")]
    first = export_file(0) + export_file(1) + crc
    second = export_file(2)
    _land(spark, landing, first, S.EXPORT_LINE_SCHEMA, 1)
    S.start_audit_stream(S.read_line_stream(spark, landing, S.EXPORT_LINE_SCHEMA), counters, checkpoint).awaitTermination()
    _land(spark, landing, second, S.EXPORT_LINE_SCHEMA, 1)
    S.start_audit_stream(S.read_line_stream(spark, landing, S.EXPORT_LINE_SCHEMA), counters, checkpoint).awaitTermination()
    got = spark.read.parquet(counters).first()
    want = audit.csv_line_audit(spark.createDataFrame(first + second, S.EXPORT_LINE_SCHEMA)).first()
    assert (got.total_lines, got.skipped_lines) == (want.total_lines, want.skipped_lines) == (3, 3)
