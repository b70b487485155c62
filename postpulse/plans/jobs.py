"""End-to-end jobs: extraction to CSV, labelling with summaries, charts with the regression.

Each job reads its inputs, writes what it must write under a folder it is
given (or a new folder under the session's shared ``spark.checkpoint.dir``)
and returns its main result as a DataFrame.  Written folders are read back
for later steps, which cuts the lineage and guarantees every row is scored
once however many results read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import extract as X
from postpulse.operators import inference as I
from postpulse.operators import regression as M
from postpulse.operators import stats
from postpulse.operators.token_scores import token_scorers
from postpulse.session import new_output_dir, shared_dir
from postpulse.sources import csv_export as C
from postpulse.sources import export_records as R
from postpulse.sources import feed
from postpulse.sources.tables import read_table
from postpulse.sources.text_files import read_text_lines


class StrictReadError(ValueError):
    """The feed holds a line the strict reader rejects."""


def strict_extract(spark: SparkSession, lines: DataFrame, out_dir: str, show_preview: bool = True) -> DataFrame:
    """Validate every line, then write the strict features folder and return its rows.

    Validation is its own pass: on a rejected line nothing is written and any
    earlier folder at ``out_dir`` is left untouched.
    """
    rejected = feed.strict_line_violations(lines).limit(1).collect()
    if rejected:
        r = rejected[0]
        raise StrictReadError(
            f"strict read rejected line_id={r['line_id']} ({r['src_file']}:{r['line_no']}): {r['reason']}"
        )
    if show_preview:
        first = lines.orderBy("src_file", "line_no").limit(5)
        X.extract_features_strict(first).drop("line_id").show(truncate=False)
    C.sink_features_csv(X.extract_features_strict(lines), out_dir)
    return C.read_features_csv(spark, out_dir)


def lenient_extract(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the lenient features of every line as a CSV folder and return its rows."""
    C.sink_features_csv(X.extract_features_lenient(lines), out_dir)
    return C.read_features_csv(spark, out_dir)


def augment_summary(
    spark: SparkSession,
    features: DataFrame,
    output_dir: str = C.AUGMENTED_SUBDIR,
    sentiment_scorer=None,
    emotion_scorer=None,
    batch_size: int = I.BATCH_SIZE,
) -> DataFrame:
    """Label the features, write ``output_dir/tweets_augmented`` and report from the written rows.

    Scoring runs once, in the write; the report reads the folder back.
    """
    augmented = I.augment(features, sentiment_scorer, emotion_scorer, batch_size=batch_size)
    C.sink_augmented_csv(augmented, output_dir)
    return stats.report_with_correlation(C.read_augmented_csv(spark, output_dir))


def end_to_end(spark: SparkSession, lines: DataFrame, sentiment_scorer=None, emotion_scorer=None) -> DataFrame:
    """Lenient extraction, labelling and popularity, then the report and the correlation.

    One aggregate over one scan produces every report row, so each line is
    scored exactly once without writing the labelled rows.
    """
    features = X.extract_features_lenient(lines, keep=())
    augmented = I.augment(features, sentiment_scorer, emotion_scorer)
    return stats.report_with_correlation(augmented)


@dataclass
class ChartRegression:
    """Outputs of :func:`chart_regression`."""

    evaluation: DataFrame
    scatter_points: DataFrame
    emotion_quartiles: DataFrame
    emotion_box_whiskers: DataFrame
    emotion_box_outliers: DataFrame
    coefficients: DataFrame


def chart_regression(spark: SparkSession, augmented: DataFrame, out_dir: str) -> ChartRegression:
    """Chart tables, quartiles and box statistics, then the fit and its evaluation.

    Sentiment is rescaled once; the rescaled rows are checkpointed, so every
    table, the split search and the fit read the same stored rows.  A NULL
    among the model inputs or the target of any row fails the job.  Each
    table is written as Parquet to a folder of its name below ``out_dir``.
    """
    shared_dir(spark)
    rows = M.rescaled(augmented).checkpoint()
    features = M.regression_features(rows, rescale=False).checkpoint()
    M.fail_if_incomplete(features.agg(M.first_incomplete_row()).first()[0])
    test = M.is_test(M.last_test_row(features))
    train = features.where(~test)
    model = M.ols_fit(train)
    metrics = M.regression_metrics(M.ols_predict(features.where(test), model))
    tables = {
        "evaluation": _one_row(spark, M.train_shape(train), metrics),
        "scatter_points": stats.scatter_points(rows),
        "emotion_quartiles": stats.emotion_quartiles(rows),
        "emotion_box_whiskers": stats.emotion_box_whiskers(rows),
        "emotion_box_outliers": stats.emotion_box_outliers(rows),
        "coefficients": M.regression_coefficients(spark, model),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    return ChartRegression(**{name: spark.read.parquet(f"{out_dir}/{name}") for name in tables})


def consolidate_exports(spark: SparkSession, export_dir: str, table_dir: str, rejected_dir: str) -> DataFrame:
    """Load the CSV files under ``export_dir/tweets_augmented`` into one typed table and report on each file.

    Columns are matched by each file's header.  The table and the rejected
    records, each with its file and line, replace what the two folders held.
    The report counts loaded and rejected records and sums the loaded counts.
    """
    shared_dir(spark)
    lines = read_text_lines(spark, f"{export_dir}/{C.AUGMENTED_SUBDIR}/*.csv", line_sep="\n")
    lines = lines.withColumn("file", F.concat(F.lit(f"{C.AUGMENTED_SUBDIR}/"), "file"))
    records = R.typed_by_header(lines).checkpoint()
    is_rejected = ~F.col("is_loaded") & ~F.col("is_header")
    loaded = records.where("is_loaded").drop("record", "is_header", "is_loaded")
    loaded.write.mode("overwrite").parquet(table_dir)
    records.where(is_rejected).select("file", "line_no", "record").write.mode("overwrite").parquet(rejected_dir)
    return records.groupBy("file").agg(
        F.count_if("is_loaded").alias("n_loaded"),
        F.count_if(is_rejected).alias("n_rejected"),
        F.sum(F.when(F.col("is_loaded"), F.col("retweet_count"))).alias("retweets"),
        F.sum(F.when(F.col("is_loaded"), F.col("favorite_count"))).alias("favorites"),
    )


def _one_row(spark: SparkSession, shape: DataFrame, metrics: DataFrame) -> DataFrame:
    s = shape.first()
    m = metrics.first()
    return spark.createDataFrame(
        [(s["n_rows"], s["n_features"], m["r2"], m["rmse"], m["mae"])],
        "n_train bigint, n_features int, r2 double, rmse double, mae double",
    )


# --- queries taking (spark, base_dir) ------------------------------------------------------------


def strict_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "tweet_lines")
    return strict_extract(spark, lines, new_output_dir(spark, "features-strict"))


def lenient_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "tweet_lines")
    return lenient_extract(spark, lines, new_output_dir(spark, "features-lenient"))


def sink_features_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict features of the accepted lines, written and read back."""
    out = new_output_dir(spark, "features-sink")
    C.sink_features_csv(X.extract_features_strict(read_table(spark, base_dir, "tweet_lines")), out)
    return C.read_features_csv(spark, out)


def sink_augmented_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled features records, written under dir/tweets_augmented and read back."""
    out = new_output_dir(spark, "augmented-sink")
    records = R.scan_features_csv(read_table(spark, base_dir, "feature_csv_lines"))
    C.sink_augmented_csv(I.augment(records), out)
    return C.read_augmented_csv(spark, out)


def media_label_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole feed as a labelled export with media counts, written under dir/tweets_augmented and read back."""
    out = new_output_dir(spark, "media-export")
    scorers = token_scorers(read_table(spark, base_dir, "text_model"))
    features = X.features_with_media(read_table(spark, base_dir, "tweet_lines"))
    labelled = I.augment(features, scorers["sentiment"], scorers["emotion"])
    C.sink_augmented_csv(labelled, out, columns=C.AUGMENTED_WITH_MEDIA)
    return C.read_augmented_csv(spark, out, C.AUGMENTED_WITH_MEDIA)


def augment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    records = R.scan_features_csv(read_table(spark, base_dir, "feature_csv_lines"))
    return augment_summary(spark, records.drop("file", "line_no"), new_output_dir(spark, "augment-summary"))


def end_to_end_engagement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return end_to_end(spark, read_table(spark, base_dir, "tweet_lines"))


def chart_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    augmented = R.scan_augmented_csv(read_table(spark, base_dir, "augmented_csv_lines"))
    return chart_regression(spark, augmented, new_output_dir(spark, "chart-regression")).evaluation
