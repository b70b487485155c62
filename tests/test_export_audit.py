"""The line audit of the features export: SQL agreement at scale and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text_lines as TL
from postpulse.operators import audit
from postpulse.plans import export_queries as E
from sql_check import assert_same_rows, data_dir

AUDIT_QUERIES = {
    "scan_part_lines": (E.scan_part_lines, E.SCAN_PART_LINES_SQL),
    "filter_nonblank": (E.filter_nonblank, E.FILTER_NONBLANK_SQL),
    "split_from_right": (E.split_from_right, E.SPLIT_FROM_RIGHT_SQL),
    "filter_field_count": (E.filter_field_count, E.FILTER_FIELD_COUNT_SQL),
    "filter_integer_field": (E.filter_integer_field, E.FILTER_INTEGER_FIELD_SQL),
    "filter_positive_favorites": (E.filter_positive_favorites, E.FILTER_POSITIVE_FAVORITES_SQL),
    "csv_line_audit": (E.csv_line_audit, E.CSV_LINE_AUDIT_SQL),
    "malformed_sample": (E.malformed_sample, E.MALFORMED_SAMPLE_SQL),
    "favorite_histogram": (E.favorite_histogram, E.FAVORITE_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("name", sorted(AUDIT_QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, name, scale):
    query, sql = AUDIT_QUERIES[name]
    base = data_dir(scale)
    assert assert_same_rows(query(spark, base), sql, base) > 0


# Made-up export lines: a header, good records, a multi-line fragment, blanks with tabs,
# CR endings, a checksum file and odd favorite fields.
LINES = [
    ("part-00000-a-c000.csv", 1, "full_text,retweet_count,favorite_count,num_hashtags,text_length,user_followers,user_friends"),
    ("part-00000-a-c000.csv", 2, "hello,1,5,0,5,10,2"),
    ("part-00000-a-c000.csv", 3, '"a, b, c",1,7,0,7,10,2\r'),
    ("part-00000-a-c000.csv", 4, " \t "),
    ("part-00000-a-c000.csv", 5, '"first line'),
    ("part-00000-a-c000.csv", 6, 'second",0,1_000,0,3,1,1'),
    ("part-00000-a-c000.csv", 7, "x,0,2.0,0,1,1,1"),
    ("part-00000-a-c000.csv", 8, "y,0,-3,0,1,1,1"),
    ("part-00000-a-c000.csv", 9, "z,0, +4 ,0,1,1,1"),
    ("part-00001-b-c000.csv", 1, "cut,0,"),
    ("part-00001-b-c000.csv", 2, " w,0,0,0,1,1,1 "),
    ("part-00001-b-c000.csv", 3, "​"),
    (".part-00000-a-c000.csv.crc", 1, "junk,with,many,commas,1,2,3,4"),
]


@pytest.fixture()
def lines(spark):
    rows = [(i + 1, f, n, text) for i, (f, n, text) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string")


def test_part_lines_keep_every_line_of_part_files(lines):
    out = audit.scan_part_lines(lines).collect()
    assert len(out) == len(LINES) - 1
    assert any(r.line.endswith("\r") for r in out)


def test_nonblank_strips_unicode_space_but_not_zero_width(lines):
    out = {r.line_id: r.line for r in audit.filter_nonblank(audit.scan_part_lines(lines)).collect()}
    assert 4 not in out
    assert out[3] == '"a, b, c",1,7,0,7,10,2'
    assert out[11] == "w,0,0,0,1,1,1"
    assert out[12] == "​"


def test_split_from_right_law_and_sizes(lines):
    split = audit.split_from_right(audit.filter_nonblank(audit.scan_part_lines(lines)))
    rows = split.select("line", "fields").collect()
    for r in rows:
        assert ",".join(r.fields) == r.line
        assert len(r.fields) <= 7
    by_line = {r.line: r.fields for r in rows}
    assert by_line['"a, b, c",1,7,0,7,10,2'][0] == '"a, b, c"'
    assert by_line["cut,0,"] == ["cut", "0", ""]


def test_integer_field_rules(lines):
    seven = audit.filter_field_count(audit.split_from_right(audit.filter_nonblank(audit.scan_part_lines(lines))))
    got = {r.line_id: r.favorite_count for r in audit.filter_integer_field(seven).collect()}
    assert got == {2: 5, 3: 7, 6: 1000, 8: -3, 9: 4, 11: 0}


def test_audit_counts(lines):
    row = audit.csv_line_audit(lines).first()
    # total: the six integer fields; skipped: the fragment, the cut line and the zero-width line
    assert (row.total_lines, row.skipped_lines) == (6, 3)


def test_malformed_sample_order(lines):
    rows = audit.malformed_sample(lines).collect()
    assert [(r.rank, r.file, r.line_no) for r in rows] == [
        (1, "part-00000-a-c000.csv", 5),
        (2, "part-00001-b-c000.csv", 1),
        (3, "part-00001-b-c000.csv", 3),
    ]


def test_integer_literal_expression(spark):
    cases = {"12": 12, " -7 ": -7, "+3": 3, "1_000": 1000, "1__0": None, "_1": None, "2.0": None, "": None,
             "99999999999999999999": None, " 5": 5}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", TL.integer_literal(F.col("v")).alias("n")).collect()}
    assert got == cases


def _histogram(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "favorite_count bigint")
    return audit.equal_width_histogram(spark, df, "favorite_count", 30).orderBy("bin").collect()


def test_histogram_bins_sum_and_closed_last_bin(spark):
    values = [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 1000]
    rows = _histogram(spark, values)
    assert len(rows) == 30 and sum(r.n for r in rows) == len(values)
    assert rows[-1].hi == 1000.0 and rows[-1].n == 1 and rows[0].lo == 1.0


def test_histogram_single_value_and_empty(spark):
    one = _histogram(spark, [7, 7])
    assert one[0].lo == 6.5 and one[-1].hi == 7.5 and sum(r.n for r in one) == 2
    assert one[15].n == 2
    none = _histogram(spark, [])
    assert none[0].lo == 0.0 and none[-1].hi == 1.0 and sum(r.n for r in none) == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["top_class", "model_scores_check"])
def test_score_queries_match_sql(spark, scale, name):
    from postpulse.plans import post_queries as P

    query, sql = {"top_class": (P.top_class, P.TOP_CLASS_SQL), "model_scores_check": (P.model_scores_check, P.MODEL_SCORES_CHECK_SQL)}[name]
    base = data_dir(scale)
    assert assert_same_rows(query(spark, base), sql, base) > 0
