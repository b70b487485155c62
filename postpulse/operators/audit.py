"""Line-by-line audit of the features CSV export.

The export is a folder of ``part-*.csv`` files.  The audit does not parse
CSV records: every physical line is stripped, split at its last six commas
and its favorite-count field (fifth from the right) is parsed.  Lines that
split into fewer than seven fields are *skipped*; lines whose favorite field
is an integer are *total*; positive counts feed a 30-bin histogram.

Everything here is narrow per-line work plus small aggregates, so the audit
scans the lines once per output and never shuffles line text, except for the
25-line sample, which Spark plans as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import text_lines as T

HISTOGRAM_BINS = 30
SAMPLE_SIZE = 25


def scan_part_lines(lines: DataFrame) -> DataFrame:
    """Physical lines of the export's ``part-*.csv`` files, exactly as stored.

    Checksum files (``.part-….crc``) and any other file are left out; nothing
    is merged, split, trimmed or dropped.
    """
    name = F.col("file")
    # a path may carry folders; the file name is its last component
    base = F.regexp_extract(name, "([^/]*)$", 1)
    return lines.where(base.startswith("part-") & base.endswith(".csv")).select(
        "line_id", "file", "line_no", "line"
    )


def filter_nonblank(part_lines: DataFrame) -> DataFrame:
    """Lines stripped of surrounding Unicode white space; empty results are dropped."""
    stripped = part_lines.select("line_id", "file", "line_no", T.strip_white_space(F.col("line")).alias("line"))
    return stripped.where(F.length("line") > 0)


def split_from_right(nonblank: DataFrame) -> DataFrame:
    """Each stripped line split at its last six commas (at most seven fields)."""
    return nonblank.select("line_id", "file", "line_no", "line", T.split_from_right(F.col("line")).alias("fields"))


def filter_field_count(split: DataFrame) -> DataFrame:
    """Lines with exactly seven fields; the others are the audit's skipped lines."""
    return split.where(F.size("fields") == T.FEATURE_FIELDS)


def filter_integer_field(seven: DataFrame) -> DataFrame:
    """Lines whose favorite field (fifth from the right) is an integer literal, with its value."""
    value = T.integer_literal(F.try_element_at(F.col("fields"), F.lit(-5)))
    return seven.select("line_id", "file", "line_no", value.alias("favorite_count")).where(
        F.col("favorite_count").isNotNull()
    )


def filter_positive_favorites(parsed: DataFrame) -> DataFrame:
    """Parsed favorite counts above zero: the histogram's input."""
    return parsed.where(F.col("favorite_count") > 0)


def favorite_values(lines: DataFrame) -> DataFrame:
    """The whole per-line chain from raw export lines to positive favorite counts."""
    seven = filter_field_count(split_from_right(filter_nonblank(scan_part_lines(lines))))
    return filter_positive_favorites(filter_integer_field(seven))


def csv_line_audit(lines: DataFrame) -> DataFrame:
    """One row: ``total_lines`` (integer favorite field) and ``skipped_lines`` (fewer than 7 fields).

    Both counters come from one aggregate over one scan.
    """
    split = split_from_right(filter_nonblank(scan_part_lines(lines)))
    seven = F.size("fields") == T.FEATURE_FIELDS
    parsed = T.integer_literal(F.try_element_at(F.col("fields"), F.lit(-5))).isNotNull()
    return split.agg(
        F.count_if(seven & parsed).cast("bigint").alias("total_lines"),
        F.count_if(~seven).cast("bigint").alias("skipped_lines"),
    )


def malformed_sample(lines: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` skipped lines over all files in (file, line_no) order, ranked 1..n.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one merge
    of at most ``n`` rows per partition, so the ranking window sees only the
    ``n`` survivors.
    """
    split = split_from_right(filter_nonblank(scan_part_lines(lines)))
    first = split.where(F.size("fields") < T.FEATURE_FIELDS).select("file", "line_no", "line")
    first = first.orderBy("file", "line_no").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("file", "line_no")).cast("int").alias("rank"),
        "file",
        "line_no",
        "line",
    )


def histogram_range(lo: float | None, hi: float | None) -> tuple[float, float]:
    """The binned range: [v - 0.5, v + 0.5] for a single value, [0, 1] for none."""
    if lo is None or hi is None:
        return 0.0, 1.0
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def equal_width_histogram(
    spark: SparkSession, values: DataFrame, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Equal-width histogram of ``column`` with every bin present, the last bin closed.

    Edges are ``lo + i * ((hi - lo) / bins)`` in doubles and ``hi`` for the
    last.  A value takes the floor index, capped at ``bins - 1``, then moves
    by one when rounding put it outside its bin's edges.  The range comes
    from one global aggregate (two scalars on the driver); the counts are a
    partial aggregate into ``bins`` groups, so the shuffle is tiny whatever
    the input size.
    """
    stats = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = histogram_range(stats["lo"], stats["hi"])
    width = (hi - lo) / bins

    def edge(i):
        return F.when(i >= bins, F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * F.lit(width))

    v = F.col(column).cast("double")
    guess = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    guess = F.greatest(guess, F.lit(0))
    idx = (
        F.when(v < edge(guess), guess - 1)
        .when((guess < bins - 1) & (v >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = values.where(F.col(column).isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            b,
            edge(b).alias("lo"),
            edge(b + 1).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def favorite_histogram(spark: SparkSession, lines: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Thirty equal-width bins over the positive favorite counts of the export's part files."""
    return equal_width_histogram(spark, favorite_values(lines), "favorite_count", bins)


class AuditResult:
    """The three outputs of the export audit."""

    def __init__(self, histogram: DataFrame, counters: DataFrame, sample: DataFrame):
        self.histogram = histogram
        self.counters = counters
        self.sample = sample


def feature_csv_audit(spark: SparkSession, lines: DataFrame, bins: int = HISTOGRAM_BINS, show: bool = True) -> AuditResult:
    """Audit the features export line by line: counters, a sample of broken lines and the histogram.

    With ``show`` the counters and the sample are printed, as a person
    auditing an export would read them.
    """
    result = AuditResult(favorite_histogram(spark, lines, bins), csv_line_audit(lines), malformed_sample(lines))
    if show:
        result.counters.show()
        result.sample.show(SAMPLE_SIZE, truncate=False)
    return result
