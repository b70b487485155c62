"""Structured Streaming versions of the feed extraction, the engagement report and the export audit.

Input arrives as new Parquet files of line rows in a landing folder (the
feed's ``tweet_lines`` layout or the export's ``feature_csv_lines`` layout).
Spark's file source records every file it has taken in the query's
checkpoint, so a stopped query resumes with exactly the files it has not
processed yet.

* :func:`start_feature_stream` appends lenient features to a Parquet sink;
  the file sink commits each micro-batch once through its metadata log, so a
  restart neither loses nor repeats rows.
* :func:`start_report_stream` keeps the grouped sums of the engagement
  report as streaming aggregate state (a few dozen groups whatever the
  input size) and rewrites the whole report after every micro-batch.
* :func:`start_audit_stream` keeps the two line counters as state and
  rewrites them after every micro-batch.

No watermark is set: every line counts whenever it arrives, and the state is
bounded by the number of groups, not by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators import audit, inference, stats
from postpulse.operators import extract as X

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_line_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """New Parquet files of ``landing_dir`` as a stream, at most ``max_files_per_trigger`` per micro-batch.

    With None, a micro-batch takes all files that have arrived, so it can keep the whole cluster busy.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


def start_feature_stream(
    lines: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the lenient features of each new line (with ``line_id``) to the Parquet folder ``sink_dir``."""
    features = X.extract_features_lenient(lines)
    writer = features.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start(sink_dir)


def start_report_stream(
    lines: DataFrame,
    report_dir: str,
    checkpoint_dir: str,
    sentiment_scorer=None,
    emotion_scorer=None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the engagement report with the length correlation current in the Parquet folder ``report_dir``.

    Each line is extracted, scored once and folded into the grouped state;
    after every micro-batch the complete state (one row per group) is turned
    into the report and written over the previous one.  Rewriting a batch
    after a failure writes the same report again.
    """
    features = X.extract_features_lenient(lines, keep=())
    augmented = inference.augment(features, sentiment_scorer, emotion_scorer)
    groups = stats.report_groups(augmented, with_corr=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the report reads it twice
        stats.report_from_groups(batch).write.mode("overwrite").parquet(report_dir)
        batch.unpersist()

    writer = groups.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()


def start_audit_stream(
    lines: DataFrame,
    counters_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the export line counters (total and skipped lines) current in the Parquet folder ``counters_dir``."""
    counters = audit.csv_line_audit(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counters_dir)

    writer = counters.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()
