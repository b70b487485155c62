"""Readers of the raw post feed: one row per physical JSON line.

The feed arrives as a line table (``line_id``, ``src_file``, ``line_no``,
``fetched_at``, ``line``).  Every reader here is a single narrow projection
over that table: no shuffle, no Python worker.  Column pruning keeps the scan
to the columns a reader needs.

Two readings exist because the post-engagement jobs were built around two
extractors with different rules:

* the *strict* reader accepts only well-typed JSON objects and fails the whole
  read on any other line (:func:`scan_json_strict`); the rejected lines and
  their reasons are listed by :func:`strict_line_violations` so they can be
  quarantined first;
* the *lenient* reader keeps every line and reads counts as doubles
  (:func:`scan_json_lenient`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import json_values as J
from postpulse.sources.text_files import read_text_lines

# JSON paths read from a post object.
TEXT = "$.full_text"
RETWEETS = "$.retweet_count"
FAVORITES = "$.favorite_count"
ENTITIES = "$.entities"
HASHTAGS = "$.entities.hashtags"
USER = "$.user"
FOLLOWERS = "$.user.followers_count"
FRIENDS = "$.user.friends_count"
POST_ID = "$.id"
USER_ID = "$.user.id"

COUNT_PATHS = (RETWEETS, FAVORITES, FOLLOWERS, FRIENDS)


# Paths of objects and arrays; the others hold text or numbers.
CONTAINERS = (ENTITIES, HASHTAGS, USER)

# Paths whose JSON type the strict reader tests; each type is computed once per line.
TYPED_PATHS = (TEXT, RETWEETS, FAVORITES, ENTITIES, HASHTAGS, USER, FOLLOWERS, FRIENDS)


def scan_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The feed's lines from a text file, a folder or a glob: ``src_file``, ``line_no``, ``line``."""
    return read_text_lines(spark, path).withColumnRenamed("file", "src_file")


def type_column(path: str) -> str:
    """Name of the column holding the JSON type of ``path`` (see :func:`parse_feed`)."""
    return "_t_" + path.removeprefix("$.").replace(".", "_")


def parse_feed(lines: DataFrame, typed: Iterable[str] = (), line_col: str = "line") -> DataFrame:
    """Add ``_v`` (VARIANT), ``_one`` (one JSON value), ``_obj`` (one JSON object) and type columns.

    Every other column of ``lines`` is kept.  The JSON type of each path in
    ``typed`` is its own column, projected once, so the several tests that
    read a type (inside conditional expressions, which Spark's
    common-subexpression elimination does not share) read the column instead
    of walking the VARIANT again.  Name only the paths whose type is read:
    Spark can't drop unused ones.

    An object may repeat a key; the last value counts.  Spark reads this from
    a setting of the session, which is set here.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    typed = tuple(typed)
    line = F.col(line_col)
    marked = lines.withColumn("_marked", J.parse_marked(line))
    one = J.is_one_json_value(line, F.col("_marked"))
    with_variant = marked.select(*lines.columns, J.value_of(F.col("_marked")).alias("_v"), one.alias("_one"))
    types = [(J.json_type if p in CONTAINERS else J.scalar_type)(F.col("_v"), p).alias(type_column(p)) for p in typed]
    parsed = with_variant.select("*", *types)
    parsed = parsed.withColumn("_obj", F.col("_one") & J.starts_as_object(line))
    # Catalyst pushes a filter below projections by inlining their expressions,
    # which would parse each line again for every reference in the filter.  A
    # filter cannot pass a generator whose output it reads, so the parsed
    # columns are re-emitted through a one-row generator: each line is parsed
    # once, and later filters on its columns run above that point.
    derived = ["_v", "_one", *[type_column(p) for p in typed], "_obj"]
    kept = [c for c in lines.columns if c not in derived]
    return parsed.select(*kept, F.inline(F.array(F.struct(*derived))))


def _t(path: str) -> Column:
    return F.col(type_column(path))


def strict_reason() -> Column:
    """Reason the strict reader rejects a parsed line, or NULL when it accepts it.

    Expects the columns of :func:`parse_feed`.
    """
    count_bad = [_t(p).isNotNull() & ~J.is_integer(_t(p)) & ~J.is_null(_t(p)) for p in COUNT_PATHS]
    bad_field = (
        (_t(TEXT).isNotNull() & ~J.is_string(_t(TEXT)))
        | (_t(ENTITIES).isNotNull() & ~J.is_object(_t(ENTITIES)))
        | (_t(USER).isNotNull() & ~J.is_object(_t(USER)))
        | (_t(HASHTAGS).isNotNull() & ~J.is_array(_t(HASHTAGS)))
    )
    for c in count_bad:
        bad_field = bad_field | c
    return (
        F.when(~F.col("_one"), F.lit("not_json"))
        .when(~F.col("_obj"), F.lit("not_object"))
        .when(bad_field, F.lit("bad_field"))
    )


def strict_line_violations(lines: DataFrame) -> DataFrame:
    """Every line the strict reader rejects, with the first reason that applies.

    Reasons, in order: ``not_json`` (not exactly one JSON value), ``not_object``
    and ``bad_field`` (a known field of the wrong JSON type; counts must be
    integers or null).  Accepted lines are absent.
    """
    parsed = parse_feed(lines.select("line_id", "src_file", "line_no", "line"), TYPED_PATHS)
    return (
        parsed.withColumn("reason", strict_reason())
        .where(F.col("reason").isNotNull())
        .select("line_id", "src_file", "line_no", "reason")
    )


def accepted_strict(lines: DataFrame) -> DataFrame:
    """Parsed lines the strict reader accepts (``_v`` kept for field reads)."""
    return parse_feed(lines, TYPED_PATHS).where(strict_reason().isNull())


def _fail_on_rejected(parsed: DataFrame) -> DataFrame:
    """Fail the query at run time on the first rejected line; pass accepted ones."""
    reason = strict_reason()
    message = F.concat(
        F.lit("strict feed read rejected line_id="),
        F.col("line_id").cast("string"),
        F.lit(" ("),
        reason,
        F.lit(")"),
    )
    return parsed.where(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def scan_json_strict(lines: DataFrame) -> DataFrame:
    """Parse each line as one JSON object under the raw schema, failing on any rejected line.

    Absent keys, keys under an absent parent and explicit nulls are all NULL;
    ``hashtags`` holds each element of ``entities.hashtags`` rendered as JSON.
    """
    parsed = _fail_on_rejected(parse_feed(lines.select("line_id", "line"), TYPED_PATHS))
    v = F.col("_v")
    hashtags = F.transform(F.try_variant_get(v, HASHTAGS, "array<variant>"), lambda x: F.to_json(x))
    return parsed.select(
        "line_id",
        J.get_string(v, TEXT).alias("full_text"),
        J.get_long(v, RETWEETS).alias("retweet_count"),
        J.get_long(v, FAVORITES).alias("favorite_count"),
        hashtags.alias("hashtags"),
        J.get_long(v, FOLLOWERS).alias("followers_count"),
        J.get_long(v, FRIENDS).alias("friends_count"),
    )


def _number_or_null(path: str) -> Column:
    return F.when(J.is_number(_t(path)), J.get_double(F.col("_v"), path))


def scan_json_lenient(lines: DataFrame) -> DataFrame:
    """Parse every line leniently; counts are doubles, non-objects give an empty row.

    ``is_object`` tells whether the line is one JSON object.  For objects a
    field of the wrong JSON type is NULL.  The row count equals the input's.
    """
    parsed = parse_feed(lines.select("line_id", "line"), (TEXT, *COUNT_PATHS))
    obj = F.col("_obj")
    v = F.col("_v")
    text = F.when(J.is_string(_t(TEXT)), J.get_string(v, TEXT))
    return parsed.select(
        "line_id",
        obj.alias("is_object"),
        F.when(obj, text).alias("full_text"),
        F.when(obj, _number_or_null(RETWEETS)).alias("retweet_count"),
        F.when(obj, _number_or_null(FAVORITES)).alias("favorite_count"),
        F.when(obj, J.array_size_at(v, HASHTAGS)).alias("n_hashtags"),
        F.when(obj, _number_or_null(FOLLOWERS)).alias("followers_count"),
        F.when(obj, _number_or_null(FRIENDS)).alias("friends_count"),
    )
