"""Reading feed and export files from disk."""

from __future__ import annotations

import os

from postpulse.plans import jobs
from postpulse.sources import feed


def _write(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)


def test_feed_files_by_file_folder_and_glob(spark, scratch):
    folder = os.path.join(scratch, "feed")
    long = "".join(f"line {i}\n" for i in range(5000))
    _write(folder, {"a.jsonl": "x\r\n\n  y\u0085\rz", "b.jsonl": long})
    a = [("a.jsonl", 1, "x"), ("a.jsonl", 2, ""), ("a.jsonl", 3, "  y\u0085"), ("a.jsonl", 4, "z")]
    b = [("b.jsonl", i + 1, f"line {i}") for i in range(5000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # many splits in a file
    try:
        for path, expected in ((folder, a + b), (f"{folder}/a.jsonl", a), (f"{folder}/b*", b)):
            lines = feed.scan_feed_files(spark, path)
            for found in (lines, lines.where("endswith(src_file, '.jsonl')")):
                assert sorted(map(tuple, found.collect())) == expected
                final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
                assert final.count("FileScan text") == 1  # the files are read once
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_consolidated_exports(spark, scratch):
    # made-up exports: other column orders, a short record and a quote that never closes
    one = 'full_text,retweet_count,favorite_count\r\n"a\nb",1,2\r\n\r\nshort,1\r\nc,3,\r\n'
    two = 'favorite_count,full_text,retweet_count\n5,d,7\n"open,1\n2,e,3\n'
    _write(os.path.join(scratch, "tweets_augmented"), {"1.csv": one, "2.csv": two, "3.csv": "full_text\n", "x.crc": "junk\n"})
    table, rejected = os.path.join(scratch, "table"), os.path.join(scratch, "rejected")
    for _ in range(2):  # a second run replaces the first one's tables
        report = jobs.consolidate_exports(spark, scratch, table, rejected)
        assert sorted(map(tuple, report.collect())) == [
            ("tweets_augmented/1.csv", 2, 1, 4, 2),
            ("tweets_augmented/2.csv", 1, 1, 7, 5),
            ("tweets_augmented/3.csv", 0, 0, None, None),
        ]
    rows = spark.read.parquet(table).select("full_text", "retweet_count", "favorite_count").collect()
    assert {tuple(r) for r in rows} == {("a\nb", 1, 2), ("c", 3, None), ("d", 7, 5)}
    bad = spark.read.parquet(rejected).collect()
    assert {tuple(r) for r in bad} == {("tweets_augmented/1.csv", 5, "short,1"), ("tweets_augmented/2.csv", 3, '"open,1')}
