"""Strict and lenient feature extraction over hand-made feed lines (all content made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from postpulse.operators import extract as X
from postpulse.plans import jobs
from postpulse.sources import feed

GOOD = {
    1: '{"full_text":"a,b\\nc \\ud83d\\ude00","retweet_count":3,"favorite_count":null,'
    '"entities":{"hashtags":[{"text":"x"},{"text":"x"}]},"user":{"followers_count":10,"friends_count":2}}',
    2: '  {"id": 5, "full_text": "e\\u0301 #tag", "retweet_count": 4294967296, "favorite_count": -1}  ',
    3: '{"text":"legacy key","user":{},"entities":{}}',
}
BAD = {
    10: "",
    11: " \t ",
    12: "[1,2]",
    13: '{"full_text":"cut',
    14: '{"a":1} trailing',
    15: "{'full_text':'single'}",
    16: '{"retweet_count":12.9,"favorite_count":3000000000,"user":{"followers_count":-1}}',
    17: '{"retweet_count":"12"}',
    18: "null",
    19: '{"user":[1],"full_text":"x"}',
}
REASONS = {10: "not_json", 11: "not_json", 12: "not_object", 13: "not_json", 14: "not_json", 15: "not_json",
           16: "bad_field", 17: "bad_field", 18: "not_object", 19: "bad_field"}


def _lines(spark, rows):
    fetched = dt.datetime(2026, 3, 2)
    data = [(i, "fetch-20260302T00-c000.jsonl", i, fetched, line) for i, line in rows.items()]
    return spark.createDataFrame(data, "line_id bigint, src_file string, line_no bigint, fetched_at timestamp, line string")


def test_strict_violation_reasons(spark):
    got = {r.line_id: r.reason for r in feed.strict_line_violations(_lines(spark, {**GOOD, **BAD})).collect()}
    assert got == REASONS


def test_a_line_must_be_one_json_value(spark):
    one = ['{"a":1}', ' {"a":[1,2]}\t', '{"a":"]"}', "{}", '{"a":1,"a":2}']
    # deliberately broken: more than one value, brackets that close too early
    broken = ['{"a":1},{"b":2}', '{"a":1}]', '{"a":1}] [', '{"a":1}}', '{"a":1},2]', '{"a":1},', ",{}", "{} //"]
    found = feed.strict_line_violations(_lines(spark, dict(enumerate(one + broken)))).collect()
    assert {r.line_id: r.reason for r in found} == {i: "not_json" for i in range(len(one), len(one + broken))}


def test_strict_features(spark):
    rows = {r.line_id: r for r in X.extract_features_strict(_lines(spark, {**GOOD, **BAD})).collect()}
    assert set(rows) == set(GOOD)
    one = rows[1]
    assert one.full_text == "a,b\nc \U0001F600"
    assert (one.retweet_count, one.favorite_count, one.num_hashtags, one.text_length) == (3, None, 2, 7)
    assert (one.user_followers, one.user_friends) == (10, 2)
    two = rows[2]
    # a decomposed accent counts two code points; the text is never searched for tags
    assert (two.text_length, two.num_hashtags, two.retweet_count, two.favorite_count) == (7, 0, 4294967296, -1)
    assert (two.user_followers, two.user_friends) == (0, 0)
    assert rows[3].full_text == "" and rows[3].text_length == 0


def test_strict_scan_fails_on_a_bad_line(spark):
    with pytest.raises(PySparkException):
        feed.scan_json_strict(_lines(spark, {**GOOD, 16: BAD[16]})).collect()
    ok = feed.scan_json_strict(_lines(spark, GOOD)).collect()
    assert len(ok) == 3
    first = [r for r in ok if r.line_id == 1][0]
    assert len(first.hashtags) == 2 and first.favorite_count is None


def test_lenient_features(spark):
    out = X.extract_features_lenient(_lines(spark, {**GOOD, **BAD}))
    rows = {r.line_id: r for r in out.collect()}
    assert len(rows) == len(GOOD) + len(BAD)
    for i in (10, 11, 12, 13, 15, 18):
        assert tuple(rows[i])[1:] == ("", 0, 0, 0, 0, 0, 0)
    one = rows[1]
    assert one.full_text == "a b c \U0001F600" and one.text_length == 8 and one.favorite_count == 0
    assert rows[2].retweet_count == 2147483647 and rows[2].favorite_count == -1
    odd = rows[16]
    assert (odd.retweet_count, odd.favorite_count, odd.user_followers, odd.user_friends) == (12, 2147483647, -1, 0)
    assert rows[17].retweet_count == 0
    assert rows[19].full_text == "x" and rows[19].user_followers == 0
    for r in rows.values():
        assert None not in tuple(r)


def test_written_features_read_back(spark, scratch):
    lines = _lines(spark, {**GOOD, 10: BAD[10], 16: BAD[16]})
    written = jobs.lenient_extract(spark, lines, f"{scratch}/features")
    assert sorted(map(tuple, written.collect())) == [
        ("", 0, 0, 0, 0, 0, 0),
        ("", 0, 0, 0, 0, 0, 0),
        ("", 12, 2147483647, 0, 0, -1, 0),
        ("a b c \U0001F600", 3, 0, 2, 8, 10, 2),
        ("e\u0301 #tag", 2147483647, -1, 0, 7, 0, 0),
    ]


def test_the_last_of_repeated_keys_counts(spark):
    line = '{"lang":"en","retweet_count":1,"retweet_count":4,"user":{"followers_count":2,"followers_count":3},"lang":"de"}'
    for found in (X.extract_features_lenient(_lines(spark, {1: line})), X.extract_features_strict(_lines(spark, {1: line}))):
        assert tuple(found.first()) == (1, "", 4, 0, 0, 0, 3, 0)


def test_only_needed_fields_are_read(spark):
    plan = X.clean_text(_lines(spark, GOOD))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1 and "full_text" in plan and "count" not in plan


def test_lenient_extraction_stays_in_the_jvm(spark):
    plan = X.extract_features_lenient(_lines(spark, GOOD))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_lenient_counts_are_read_once(spark):
    plan = X.extract_features_lenient(_lines(spark, GOOD))._jdf.queryExecution().optimizedPlan().toString()
    for path in feed.COUNT_PATHS:
        assert plan.count(f"{path}, DoubleType") == 1


def test_texts_are_cleaned_without_a_string_per_character(spark):
    plan = X.clean_text(_lines(spark, GOOD))._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan
    odd = '{"full_text":",,\\r\\n\\u0000\\uff0c\\t\\ud83d\\ude00,"}'
    row = X.extract_features_lenient(_lines(spark, {1: odd})).first()
    assert (row.full_text, row.text_length) == ("    \x00\uff0c\t\U0001F600 ", 10)


def test_malformed_flag_marks_only_broken_lines(spark):
    rows = {r.line_id: r.is_malformed for r in X.lenient_malformed_flag(_lines(spark, {**GOOD, **BAD})).collect()}
    assert not any(rows[i] for i in GOOD)
    assert all(rows[i] for i in (10, 11, 12, 13, 15, 18))


def _values(rows):
    return {r.line_id: tuple(r)[1:] for r in rows.collect()}


def test_fields_of_strictly_valid_lines(spark):
    lines = _lines(spark, {**GOOD, **BAD})
    assert _values(X.field_or_default(lines)) == {
        1: ("a,b\nc \U0001F600", 3, None),
        2: ("e\u0301 #tag", 4294967296, -1),
        3: ("", 0, 0),
    }
    assert _values(X.nested_field_or_default(lines)) == {1: (10, 2), 2: (0, 0), 3: (0, 0)}
    assert _values(X.hashtag_count(lines)) == {1: (2,), 2: (0,), 3: (0,)}


def test_texts_of_objects(spark):
    lines = _lines(spark, {**GOOD, **BAD})
    assert _values(X.clean_text(lines)) == {1: ("a b c \U0001F600",), 2: ("e\u0301 #tag",), 19: ("x",)}
    assert _values(X.text_length_codepoints(lines)) == {1: (7,), 2: (7,), 19: (1,)}
    assert _values(X.text_length_utf16(lines)) == {1: (8,), 2: (7,), 19: (1,)}


def test_narrowed_counts_of_objects(spark):
    assert _values(X.narrow_counts(_lines(spark, {**GOOD, **BAD}))) == {
        1: (3, 0, 10, 2),
        2: (2147483647, -1, 0, 0),
        3: (0, 0, 0, 0),
        16: (12, 2147483647, -1, 0),
        17: (0, 0, 0, 0),
        19: (0, 0, 0, 0),
    }


def test_lenient_scan(spark):
    found = _values(feed.scan_json_lenient(_lines(spark, {**GOOD, **BAD})))
    nothing = (None,) * 6
    assert found == {
        1: (True, "a,b\nc \U0001F600", 3.0, None, 2, 10.0, 2.0),
        2: (True, "e\u0301 #tag", 4294967296.0, -1.0, None, None, None),
        3: (True, *nothing),
        16: (True, None, 12.9, 3000000000.0, None, -1.0, None),
        17: (True, *nothing),
        19: (True, "x", *nothing[1:]),
        **{i: (False, *nothing) for i in (10, 11, 12, 13, 14, 15, 18)},
    }


def test_preview_popularity_and_hashtag_flag(spark):
    lines = _lines(spark, {**GOOD, **BAD})
    assert _values(X.preview_rows(lines)) == {
        1: ("a b c \U0001F600", 3, 0, 2, 8, 10, 2),
        2: ("e\u0301 #tag", 2147483647, -1, 0, 7, 0, 0),
        **{i: ("", 0, 0, 0, 0, 0, 0) for i in (3, 10, 11)},
    }
    features = X.extract_features_lenient(_lines(spark, GOOD))
    assert _values(X.popularity_score(features)) == {1: (3,), 2: (2147483646,), 3: (0,)}
    assert _values(X.has_hashtag(features)) == {1: (1,), 2: (0,), 3: (0,)}
