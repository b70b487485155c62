"""Queries over the exported CSV files, each taking (spark, base_dir).

The exports arrive as line tables: ``feature_csv_lines`` (the features
export, part files plus checksum files) and ``augmented_csv_lines`` (the
augmented export under ``tweets_augmented/``).  Record-level queries rebuild
RFC 4180 records from the lines; the audit queries judge each physical line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text_lines as TL
from postpulse.operators import audit, regression, stats
from postpulse.operators.median_regression import median_fit
from postpulse.sources import export_records as R
from postpulse.session import shared_dir
from postpulse.sources.tables import read_table


def _feature_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_csv_lines")


def _augmented_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "augmented_csv_lines")


# --- line audit of the features export -------------------------------------------------


def scan_part_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.scan_part_lines(_feature_lines(spark, base_dir)).select("file", "line_no", "line")


def _nonblank(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.filter_nonblank(audit.scan_part_lines(_feature_lines(spark, base_dir)))


def filter_nonblank(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nonblank(spark, base_dir).select("line_id", "line")


def split_from_right(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.split_from_right(_nonblank(spark, base_dir)).select("line_id", "fields")


def _seven(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.filter_field_count(audit.split_from_right(_nonblank(spark, base_dir)))


def filter_field_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _seven(spark, base_dir).select("line_id", "fields")


def filter_integer_field(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.filter_integer_field(_seven(spark, base_dir)).select("line_id", "favorite_count")


def filter_positive_favorites(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = audit.filter_integer_field(_seven(spark, base_dir))
    return audit.filter_positive_favorites(parsed).select("line_id", "favorite_count")


def csv_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.csv_line_audit(_feature_lines(spark, base_dir))


def malformed_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.malformed_sample(_feature_lines(spark, base_dir))


def favorite_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.favorite_histogram(spark, _feature_lines(spark, base_dir))


def feature_csv_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The histogram of the audit; the counters and the sample are printed alongside."""
    lines = _feature_lines(spark, base_dir)
    result = audit.feature_csv_audit(spark, lines)
    return result.histogram


# --- records of the features export ------------------------------------------------------


def scan_features_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.scan_features_csv(_feature_lines(spark, base_dir))


# --- records of the augmented export -----------------------------------------------------


def scan_augmented_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.scan_augmented_csv(_augmented_lines(spark, base_dir))


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.union_by_name(_augmented_lines(spark, base_dir))


def has_media(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.has_media(R.union_by_name(_augmented_lines(spark, base_dir)))


def rescale_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = regression.rescaled(scan_augmented_csv(spark, base_dir))
    return rows.select("file", "line_no", "sentiment_label", "sentiment_score")


def emotion_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.emotion_quartiles(scan_augmented_csv(spark, base_dir))


def emotion_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.emotion_quartiles_approx(scan_augmented_csv(spark, base_dir))


def emotion_box_whiskers(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.emotion_box_whiskers(scan_augmented_csv(spark, base_dir))


def emotion_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.emotion_box_outliers(scan_augmented_csv(spark, base_dir))


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.scatter_points(regression.rescaled(scan_augmented_csv(spark, base_dir)))


def scatter_density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.scatter_density_grid(regression.rescaled(scan_augmented_csv(spark, base_dir)))


def popularity_rank_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of popularity with each regression input, which a few viral posts can't dominate."""
    return stats.rank_correlations(regression_features(spark, base_dir), regression.INPUTS)


# --- regression -----------------------------------------------------------------------------


def regression_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.regression_features(scan_augmented_csv(spark, base_dir))


def _split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The training and the test rows."""
    shared_dir(spark)
    features = regression_features(spark, base_dir).checkpoint()
    test = regression.is_test(regression.last_test_row(features))
    return features.where(~test), features.where(test)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_dir(spark)
    return regression.train_test_split(regression_features(spark, base_dir).checkpoint())


def train_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.train_shape(_split(spark, base_dir)[0])


def train_preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.train_preview_rows(_split(spark, base_dir)[0])


def ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.model_row(spark, regression.ols_fit(_split(spark, base_dir)[0]))


def median_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """What drives the popularity of a typical post: the fit with the least absolute errors, and its loss."""
    model = median_fit(_split(spark, base_dir)[0])
    losses = [F.lit(model[c]).alias(c) for c in ("loss", "constant_loss")]
    return regression.model_row(spark, model).select("*", *losses)


def ols_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _split(spark, base_dir)
    return regression.ols_predict(test, regression.ols_fit(train))


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.regression_metrics(ols_predict(spark, base_dir))


def regression_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("r2")


def regression_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("rmse")


def regression_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("mae")


def regression_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.regression_coefficients(spark, regression.ols_fit(_split(spark, base_dir)[0]))


# --- equivalent SQL of the line audit ----------------------------------------------------------
#
# The audit chain restated in SQL (DuckDB dialect, RE2 regular expressions) over the line
# table ``feature_csv_lines``.  Tests run each statement and compare it with the Spark query
# of the same name.  The white-space class is the one of ``functions.text_lines``.

_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIPPED_PART_LINES_SQL = f"""
WITH part_lines AS (
    SELECT line_id, file, line_no, line
    FROM feature_csv_lines
    WHERE regexp_matches(file, '(^|/)part-[^/]*\\.csv$')
), stripped AS (
    SELECT line_id, file, line_no, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS line
    FROM part_lines
), nonblank AS (
    SELECT *, length(line) - length(replace(line, ',', '')) AS n_commas
    FROM stripped
    WHERE length(line) > 0
), split AS (
    SELECT line_id, file, line_no, line, n_commas,
        CASE WHEN n_commas >= 6 THEN list_value(
            regexp_extract(line, '(?s)^(.*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$', 1),
            regexp_extract(line, '(?s)^(.*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$', 2),
            regexp_extract(line, '(?s)^(.*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$', 3),
            regexp_extract(line, '(?s)^(.*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$', 4),
            regexp_extract(line, '(?s)^(.*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$', 5),
            regexp_extract(line, '(?s)^(.*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$', 6),
            regexp_extract(line, '(?s)^(.*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*)$', 7))
        ELSE string_split(line, ',') END AS fields
    FROM nonblank
), parsed AS (
    SELECT line_id, file, line_no,
        CASE WHEN regexp_matches(fields[3], '(?s)^{_WS}*[+-]?[0-9]+(_[0-9]+)*{_WS}*$')
            THEN TRY_CAST(regexp_replace(fields[3], '_|{_WS}', '', 'g') AS BIGINT) END AS favorite_count
    FROM split
    WHERE n_commas >= 6
)
"""

SCAN_PART_LINES_SQL = """
SELECT file, line_no, line FROM feature_csv_lines WHERE regexp_matches(file, '(^|/)part-[^/]*\\.csv$')
"""

FILTER_NONBLANK_SQL = _STRIPPED_PART_LINES_SQL + "SELECT line_id, line FROM nonblank"

SPLIT_FROM_RIGHT_SQL = _STRIPPED_PART_LINES_SQL + "SELECT line_id, fields FROM split"

FILTER_FIELD_COUNT_SQL = _STRIPPED_PART_LINES_SQL + "SELECT line_id, fields FROM split WHERE n_commas >= 6"

FILTER_INTEGER_FIELD_SQL = (
    _STRIPPED_PART_LINES_SQL + "SELECT line_id, favorite_count FROM parsed WHERE favorite_count IS NOT NULL"
)

FILTER_POSITIVE_FAVORITES_SQL = (
    _STRIPPED_PART_LINES_SQL + "SELECT line_id, favorite_count FROM parsed WHERE favorite_count > 0"
)

CSV_LINE_AUDIT_SQL = (
    _STRIPPED_PART_LINES_SQL
    + """
SELECT
    (SELECT count(*) FROM parsed WHERE favorite_count IS NOT NULL)::BIGINT AS total_lines,
    (SELECT count(*) FROM split WHERE n_commas < 6)::BIGINT AS skipped_lines
"""
)

MALFORMED_SAMPLE_SQL = (
    _STRIPPED_PART_LINES_SQL
    + """
SELECT (row_number() OVER (ORDER BY file COLLATE "binary", line_no))::INT AS rank, file, line_no, line
FROM split
WHERE n_commas < 6
ORDER BY file COLLATE "binary", line_no
LIMIT 25
"""
)

FAVORITE_HISTOGRAM_SQL = (
    _STRIPPED_PART_LINES_SQL
    + """
, v AS (
    SELECT favorite_count::DOUBLE AS v FROM parsed WHERE favorite_count > 0
), r AS (
    SELECT
        CASE WHEN count(*) = 0 THEN 0.0 WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN count(*) = 0 THEN 1.0 WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM v
), edges AS (
    SELECT b.i AS bin,
        r.lo + b.i * ((r.hi - r.lo) / 30) AS lo,
        CASE WHEN b.i = 29 THEN r.hi ELSE r.lo + (b.i + 1) * ((r.hi - r.lo) / 30) END AS hi
    FROM range(30) AS b(i), r
)
SELECT e.bin::INT AS bin, e.lo, e.hi, count(v.v)::BIGINT AS n
FROM edges AS e
LEFT JOIN v ON v.v >= e.lo AND (v.v < e.hi OR (e.bin = 29 AND v.v <= e.hi))
GROUP BY e.bin, e.lo, e.hi
"""
)
