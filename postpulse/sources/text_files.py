"""Reading text files as line tables: file name, line number and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """The lines of a file, a folder's files or a glob's files: ``file`` (its name), ``line_no`` from 1, ``line``.

    LF, CR and CRLF end a line unless ``line_sep`` names one line end.  Large
    files are read in splits.  A line's number is its place in its split plus
    the lines of the file's earlier splits, which a table of one row per split
    carries.  That table and the numbered lines come from one shuffle, so the
    files are read once.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    split = ("_path", "_start", "file")
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("_id"),  # consecutive within a split
        F.col("value").alias("line"),
    ).repartition(*split)
    earlier = Window.partitionBy("_path", "file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # no line is null; counting the column itself keeps it in the shuffle, which both uses can then share
    splits = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count("line").alias("_lines"))
    splits = splits.select(*split, "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return lines.join(splits, list(split)).select("file", line_no.alias("line_no"), "line")
