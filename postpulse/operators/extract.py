"""Feature extraction from the raw feed: the seven-column features table.

Both extractors are one projection over the parsed feed (see
:mod:`postpulse.sources.feed`), so Spark runs them as a single narrow stage
inside whole-stage code generation, with no Python worker.

Features, in order: ``full_text``, ``retweet_count``, ``favorite_count``,
``num_hashtags``, ``text_length``, ``user_followers``, ``user_friends``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import json_values as J
from postpulse.sources import feed

FEATURES = (
    "full_text",
    "retweet_count",
    "favorite_count",
    "num_hashtags",
    "text_length",
    "user_followers",
    "user_friends",
)


# paths whose JSON type the lenient features depend on
FEATURE_PATHS = (feed.TEXT, *feed.COUNT_PATHS)


def _t(path: str) -> Column:
    return F.col(feed.type_column(path))


def _strict_count(path: str) -> Column:
    """0 when the key (or its parent) is absent, NULL when null, else the integer."""
    t = _t(path)
    return F.when(t.isNull(), F.lit(0).cast("bigint")).when(J.is_null(t), F.lit(None).cast("bigint")).otherwise(
        J.get_long(F.col("_v"), path)
    )


def _strict_text() -> Column:
    return F.coalesce(J.get_string(F.col("_v"), feed.TEXT), F.lit(""))


def _strict_hashtags() -> Column:
    return F.coalesce(J.array_size_at(F.col("_v"), feed.HASHTAGS), F.lit(0).cast("bigint"))


def extract_features_strict(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The seven features of every line the strict reader accepts.

    Text is unchanged and measured in code points; absent keys take the
    defaults ('' and 0) while an explicit null count stays NULL.  Counts keep
    their full 64-bit value.
    """
    parsed = feed.accepted_strict(lines)
    text = _strict_text()
    return parsed.select(
        *keep,
        text.alias("full_text"),
        _strict_count(feed.RETWEETS).alias("retweet_count"),
        _strict_count(feed.FAVORITES).alias("favorite_count"),
        _strict_hashtags().alias("num_hashtags"),
        J.length_codepoints(text).alias("text_length"),
        _strict_count(feed.FOLLOWERS).alias("user_followers"),
        _strict_count(feed.FRIENDS).alias("user_friends"),
    )


def field_or_default(lines: DataFrame) -> DataFrame:
    """Top-level text and the two engagement counts of strictly valid lines, with defaults."""
    parsed = feed.accepted_strict(lines)
    return parsed.select(
        "line_id",
        _strict_text().alias("full_text"),
        _strict_count(feed.RETWEETS).alias("retweet_count"),
        _strict_count(feed.FAVORITES).alias("favorite_count"),
    )


def nested_field_or_default(lines: DataFrame) -> DataFrame:
    """Follower and friend counts from the nested user object of strictly valid lines."""
    parsed = feed.accepted_strict(lines)
    return parsed.select(
        "line_id",
        _strict_count(feed.FOLLOWERS).alias("user_followers"),
        _strict_count(feed.FRIENDS).alias("user_friends"),
    )


def hashtag_count(lines: DataFrame) -> DataFrame:
    """Number of hashtag entries of strictly valid lines, repeats included; text is not searched."""
    parsed = feed.accepted_strict(lines)
    return parsed.select("line_id", _strict_hashtags().alias("num_hashtags"))


def lenient_count(path: str) -> Column:
    """The JSON number at ``path`` of a parsed line, truncated and saturated to 32 bits; 0 when not a number."""
    number = J.narrow_count(J.get_double(F.col("_v"), path))
    return F.when(J.is_number(_t(path)), number).otherwise(F.lit(0).cast("bigint"))


def _lenient_text() -> Column:
    t = _t(feed.TEXT)
    return F.when(J.is_string(t), J.get_string(F.col("_v"), feed.TEXT)).otherwise(F.lit(""))


def lenient_feature_columns() -> list[Column]:
    """The seven lenient feature columns over parsed lines with the types of :data:`FEATURE_PATHS`."""
    obj = F.col("_obj")
    text = _lenient_text()
    zero = F.lit(0).cast("bigint")
    hashtags = F.coalesce(J.array_size_at(F.col("_v"), feed.HASHTAGS), zero)
    return [
        F.when(obj, J.clean_text(text)).otherwise(F.lit("")).alias("full_text"),
        F.when(obj, lenient_count(feed.RETWEETS)).otherwise(zero).alias("retweet_count"),
        F.when(obj, lenient_count(feed.FAVORITES)).otherwise(zero).alias("favorite_count"),
        F.when(obj, hashtags).otherwise(zero).alias("num_hashtags"),
        F.when(obj, J.length_utf16(text)).otherwise(zero).alias("text_length"),
        F.when(obj, lenient_count(feed.FOLLOWERS)).otherwise(zero).alias("user_followers"),
        F.when(obj, lenient_count(feed.FRIENDS)).otherwise(zero).alias("user_friends"),
    ]


def extract_features_lenient(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The seven features of every line; a line that is not one JSON object gives all zeros.

    Text has commas, CR and LF replaced by spaces and is measured in UTF-16
    units; counts are truncated toward zero and saturated to 32 bits; absent,
    null or wrongly typed values give 0.  No value is NULL and the row count
    equals the input's.
    """
    parsed = feed.parse_feed(lines.select(*{*keep, "line"}), FEATURE_PATHS)
    return parsed.select(*keep, *lenient_feature_columns())


def features_with_media(lines: DataFrame) -> DataFrame:
    """The seven lenient features of every line, and ``num_media``, the number of its media entries."""
    parsed = feed.parse_feed(lines.select("line"), FEATURE_PATHS)
    media = F.when(F.col("_obj"), J.array_size_at(F.col("_v"), "$.extended_entities.media"))
    return parsed.select(*lenient_feature_columns(), F.coalesce(media, F.lit(0)).cast("bigint").alias("num_media"))


def lenient_malformed_flag(lines: DataFrame) -> DataFrame:
    """``is_malformed``: the lenient all-zero row comes from the line itself, not its values."""
    parsed = feed.parse_feed(lines.select("line_id", "line"))
    return parsed.select("line_id", (~F.col("_obj")).alias("is_malformed"))


def _object_texts(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object whose full_text is a string, with that text."""
    parsed = feed.parse_feed(lines.select("line_id", "line"), (feed.TEXT,))
    return parsed.where(F.col("_obj") & J.is_string(_t(feed.TEXT))).select(
        "line_id", J.get_string(F.col("_v"), feed.TEXT).alias("full_text")
    )


def clean_text(lines: DataFrame) -> DataFrame:
    """Post texts with each comma, CR and LF replaced by one space."""
    return _object_texts(lines).select("line_id", J.clean_text(F.col("full_text")).alias("clean_text"))


def text_length_codepoints(lines: DataFrame) -> DataFrame:
    """Post text length in Unicode code points."""
    return _object_texts(lines).select("line_id", J.length_codepoints(F.col("full_text")).alias("text_length"))


def text_length_utf16(lines: DataFrame) -> DataFrame:
    """Post text length in UTF-16 code units."""
    return _object_texts(lines).select("line_id", J.length_utf16(F.col("full_text")).alias("text_length"))


def narrow_counts(lines: DataFrame) -> DataFrame:
    """The four counts of each JSON-object line narrowed to 32 bits as the lenient reader does."""
    parsed = feed.parse_feed(lines.select("line_id", "line"), feed.COUNT_PATHS).where(F.col("_obj"))
    return parsed.select(
        "line_id",
        lenient_count(feed.RETWEETS).alias("retweet_count"),
        lenient_count(feed.FAVORITES).alias("favorite_count"),
        lenient_count(feed.FOLLOWERS).alias("user_followers"),
        lenient_count(feed.FRIENDS).alias("user_friends"),
    )


def popularity(retweets: Column, favorites: Column) -> Column:
    """Unweighted popularity: retweets plus favorites, 64-bit; NULL when either is NULL."""
    return (retweets.cast("bigint") + favorites.cast("bigint")).alias("popularity_score")


def has_hashtag_flag(num_hashtags: Column) -> Column:
    """1 when the post has at least one hashtag entry, else 0 (NULL gives 0)."""
    return F.when(num_hashtags > 0, F.lit(1)).otherwise(F.lit(0))


def popularity_score(features: DataFrame) -> DataFrame:
    return features.select("line_id", popularity(F.col("retweet_count"), F.col("favorite_count")))


def has_hashtag(features: DataFrame) -> DataFrame:
    return features.select("line_id", has_hashtag_flag(F.col("num_hashtags")).alias("has_hashtag"))


def preview_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The features of the first ``n`` lines in (src_file, line_no) order.

    Spark plans ``orderBy().limit()`` as a distributed top-k: each partition
    keeps its best ``n`` rows and only those reach the final merge.
    """
    first = lines.select("line_id", "src_file", "line_no", "line").orderBy("src_file", "line_no").limit(n)
    parsed = feed.parse_feed(first, FEATURE_PATHS)
    return parsed.select("line_id", *lenient_feature_columns())


def creation_time(created_at: Column) -> Column:
    """The time in a text such as 'Sun Mar 01 00:07:22 +0000 2026'; NULL for any other form."""
    form = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}\z"
    # Spark doesn't parse names of weekdays
    return F.try_to_timestamp(F.when(created_at.rlike(form), F.substring(created_at, 5, 26)), F.lit("MMM dd HH:mm:ss Z yyyy"))


def creation_day(created_at: Column) -> Column:
    """UTC date of a time that :func:`creation_time` reads."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(creation_time(created_at)) / 86400).cast("int"))


def hashtags(parsed: Column) -> Column:
    """The texts of a parsed line's hashtags in lower case, each once; entries without a text are left out."""
    entries = F.try_variant_get(parsed, feed.HASHTAGS, "array<variant>")
    named = F.filter(entries, lambda t: J.is_string(J.scalar_type(t, "$.text")))
    tags = F.array_distinct(F.transform(named, lambda t: F.lower(J.get_string(t, "$.text"))))
    return F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda t: t != "")


def post_columns() -> dict[str, tuple[Column, tuple[str, ...]]]:
    """What can be read of a post's line: each column, and the paths whose JSON types it depends on.

    Counts follow the lenient reading.  ``has_counts`` tells whether the line
    really holds both engagement counts; ``followers`` is NULL where the line
    has no number.
    """
    v = F.col("_v")
    user_id = F.when(J.is_integer(J.scalar_type(v, feed.USER_ID)), J.get_long(v, feed.USER_ID))
    created_at = J.get_string(v, "$.created_at")
    text = _lenient_text()
    return {
        "tweet_id": (J.get_long(v, feed.POST_ID), ()),
        "user_id": (user_id, ()),
        "retweet_count": (lenient_count(feed.RETWEETS), (feed.RETWEETS,)),
        "favorite_count": (lenient_count(feed.FAVORITES), (feed.FAVORITES,)),
        "fetched_at": (F.col("fetched_at"), ()),
        "line_id": (F.col("line_id"), ()),
        "has_counts": (J.is_number(_t(feed.RETWEETS)) & J.is_number(_t(feed.FAVORITES)), (feed.RETWEETS, feed.FAVORITES)),
        "followers": (F.when(J.is_number(_t(feed.FOLLOWERS)), lenient_count(feed.FOLLOWERS)), (feed.FOLLOWERS,)),
        "num_hashtags": (F.coalesce(J.array_size_at(v, feed.HASHTAGS), F.lit(0)).cast("bigint"), ()),
        "created_at": (creation_time(created_at), ()),
        "day": (creation_day(created_at), ()),
        "full_text": (J.clean_text(text), (feed.TEXT,)),
        "text_length": (J.length_utf16(text), (feed.TEXT,)),
        "user_followers": (lenient_count(feed.FOLLOWERS), (feed.FOLLOWERS,)),
        "user_friends": (lenient_count(feed.FRIENDS), (feed.FRIENDS,)),
        "tags": (hashtags(v), ()),
    }


def post_lines(lines: DataFrame, *names: str) -> DataFrame:
    """The columns ``names`` of :func:`post_columns` for each feed line that is a JSON object with an integer ``id``."""
    columns = {name: post_columns()[name] for name in names}
    typed = dict.fromkeys(path for _, paths in columns.values() for path in paths)
    parsed = feed.parse_feed(lines.select("line_id", "fetched_at", "line"), typed)
    posts = parsed.where(F.col("_obj") & J.is_integer(J.scalar_type(F.col("_v"), feed.POST_ID)))
    return posts.select(*[column.alias(name) for name, (column, _) in columns.items()])


def latest_posts(lines: DataFrame, *names: str) -> DataFrame:
    """One current row per post id: ``tweet_id``, the columns ``names`` and ``n_lines``, its number of lines.

    The greatest fetched_at counts, then the greatest line_id.  ``max_by``
    over a struct is a declarative aggregate, so Spark combines it map-side
    before the shuffle and a re-fetched post never sends more than one row per
    partition to the reducer.
    """
    names = names or ("user_id", "retweet_count", "favorite_count", "fetched_at", "line_id")
    winner = F.max_by(F.struct(*names), F.struct("fetched_at", "line_id")).alias("w")
    rows = post_lines(lines, *dict.fromkeys(("tweet_id", "fetched_at", "line_id", *names)))
    posts = rows.groupBy("tweet_id").agg(winner, F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    return posts.select("tweet_id", *[f"w.{c}" for c in names], "n_lines")
