"""Current post rows and the classifiers' stored scores.

The feed repeats posts: exact copies of a line and later re-fetches with
grown counts.  The current row of a post is its latest fetch.
:func:`merge_posts` keeps these rows in a table divided by creation day, beside
a table of the lines seen, so merging the same lines again changes nothing,
and batches may arrive in any order.

Stored scorings attach to posts the same way: the latest scoring per post
is a map-side combined ``max_by``, joined to the current rows on the post id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators import extract as X
from postpulse.operators.asof import attach_valid
from postpulse.operators.inference import top_class

POST_SCHEMA = (
    "tweet_id bigint, user_id bigint, retweet_count bigint, favorite_count bigint, num_hashtags bigint, "
    "fetched_at timestamp, line_id bigint, day date"
)


def merged_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current posts of the tables at ``table_dir``."""
    # a day that lost all its posts holds one row without an id
    return spark.read.schema(POST_SCHEMA).parquet(f"{table_dir}/posts").where("tweet_id IS NOT NULL")


def _one_per_post(rows: DataFrame) -> DataFrame:
    names = [c for c in rows.columns if c != "tweet_id"]
    latest = F.max_by(F.struct(*names), F.struct("fetched_at", "line_id")).alias("w")
    return rows.groupBy("tweet_id").agg(latest).select("tweet_id", "w.*")


def merge_posts(spark: SparkSession, table_dir: str, lines: DataFrame) -> None:
    """Merge feed lines into the tables below ``table_dir``, which are created if missing.

    ``posts`` has one row per post.  A later fetch replaces the row, also when
    it moves the post to another day.  Only days that gain, lose or change
    posts are rewritten.  ``lines`` keeps what was read of every line, one folder
    for each merge, so a post's row doesn't grow with its fetches.  Lines that
    are merged again are stored again but count once.
    """
    spark.createDataFrame([], POST_SCHEMA).write.mode("ignore").parquet(f"{table_dir}/posts")
    table = merged_posts(spark, table_dir)
    stored = f"{table_dir}/lines/merge={uuid.uuid4().hex}"
    X.post_lines(lines, *table.columns).write.parquet(stored)
    incoming = spark.read.schema(POST_SCHEMA).parquet(stored)

    held = table.join(incoming.select("tweet_id"), "tweet_id", "left_semi")
    days = incoming.select("day").union(held.select("day")).distinct().collect()
    if not days:
        return
    touched = F.col("day").isin([d.day for d in days if d.day])
    if any(d.day is None for d in days):
        touched = F.coalesce(touched, F.lit(True))
    merged = _one_per_post(table.where(touched).unionByName(incoming))
    emptied = spark.createDataFrame(days, "day date")
    rows = merged.unionByName(emptied, allowMissingColumns=True).hint("rebalance", "day")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table_dir}/posts")


def current_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The posts of the tables at ``table_dir``; ``n_lines`` counts the lines merged into each."""
    lines = spark.read.schema("tweet_id bigint, line_id bigint").parquet(f"{table_dir}/lines")
    n_lines = lines.groupBy("tweet_id").agg(F.count_distinct("line_id").alias("n_lines"))
    return merged_posts(spark, table_dir).join(n_lines, "tweet_id")


def daily_engagement(posts: DataFrame) -> DataFrame:
    """Posts, posts with hashtags and mean popularity per creation day."""
    return posts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("num_hashtags") > 0).alias("n_with_hashtag"),
        F.avg((F.col("retweet_count") + F.col("favorite_count")).cast("double")).alias("avg_popularity"),
    )


def author_engagement(lines: DataFrame) -> DataFrame:
    """Posts, mean popularity and popularity per follower of each author.

    Each post counts once, for the author in its latest fetch.  The follower
    count is the latest one known from any line of the author.
    """
    place = ("fetched_at", "line_id")
    popularity = (F.col("retweet_count") + F.col("favorite_count")).alias("popularity")
    known = F.when(F.col("followers").isNotNull(), F.struct(*place, "followers"))
    names = ("tweet_id", "user_id", "retweet_count", "favorite_count", "followers", *place)
    per_post = X.post_lines(lines, *names).groupBy("tweet_id", "user_id").agg(
        F.max(F.struct(*place, popularity)).alias("line"), F.max(known).alias("known")
    )
    is_current = F.col("line") == F.max("line").over(Window.partitionBy("tweet_id"))
    authors = per_post.withColumn("is_current", is_current).where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count_if("is_current").alias("n_posts"),
        F.avg(F.when(F.col("is_current"), F.col("line.popularity").cast("double"))).alias("avg_popularity"),
        F.max("known").getField("followers").alias("followers"),
    )
    per_follower = F.when(F.col("followers") > 0, F.col("avg_popularity") / F.col("followers"))
    return authors.where("n_posts > 0").withColumn("popularity_per_follower", per_follower)


def fetches(lines: DataFrame) -> DataFrame:
    """Each fetch of a post with its popularity: ``tweet_id``, ``fetched_at``, ``popularity``.

    Lines without both counts are skipped.  Of a post's lines fetched at the same time the last one counts.
    """
    popularity = F.col("retweet_count") + F.col("favorite_count")
    rows = X.post_lines(lines, "tweet_id", "retweet_count", "favorite_count", "has_counts", "fetched_at", "line_id")
    return rows.where("has_counts").groupBy("tweet_id", "fetched_at").agg(F.max_by(popularity, "line_id").alias("popularity"))


def popularity_growth(lines: DataFrame) -> DataFrame:
    """What each post gained between one fetch and the next; lines without both counts are skipped."""
    before = F.lag(F.struct("fetched_at", "popularity")).over(Window.partitionBy("tweet_id").orderBy("fetched_at"))
    micros = F.unix_micros("fetched_at") - F.unix_micros("before.fetched_at")
    return fetches(lines).withColumn("before", before).where("before IS NOT NULL").select(
        "tweet_id",
        "fetched_at",
        F.col("before.fetched_at").alias("previous_fetched_at"),
        (micros / 3.6e9).alias("hours"),
        (F.col("popularity") - F.col("before.popularity")).alias("gained"),
    )


def growth_curves(lines: DataFrame) -> DataFrame:
    """Each post's popularity at every whole hour of its age: ``tweet_id``, ``age_hours``, ``popularity``.

    Between two fetches popularity follows a straight line in time; before the
    first and after the last there is no row.  The age counts from the creation
    time in the post's latest line; posts without one are left out.
    """
    names = ("tweet_id", "fetched_at", "line_id", "created_at", "retweet_count", "favorite_count", "has_counts")
    counted = F.when(F.col("has_counts"), F.col("retweet_count") + F.col("favorite_count"))
    found = X.post_lines(lines, *names).groupBy("tweet_id", "fetched_at").agg(
        F.max_by(counted, F.when(F.col("has_counts"), F.col("line_id"))).alias("popularity"),
        F.max_by("created_at", "line_id").alias("created_at"),
    )
    created = F.max_by("created_at", "fetched_at").over(Window.partitionBy("tweet_id"))
    age = (F.unix_micros("fetched_at") - F.unix_micros("created_at")) / 3.6e9
    aged = found.withColumn("created_at", created).where("created_at IS NOT NULL AND popularity IS NOT NULL")
    aged = aged.select("tweet_id", age.alias("age"), F.col("popularity").cast("double").alias("popularity"))
    following = F.lead(F.struct("age", "popularity")).over(Window.partitionBy("tweet_id").orderBy("age")).alias("next")
    first = F.ceil("age")
    # up to the next fetch, which gives the value at its own time; the last fetch only gives that
    last = F.coalesce(F.ceil("next.age") - 1, F.floor("age"))
    hours = aged.select("*", following).withColumn("age_hours", F.explode(F.when(first <= last, F.sequence(first, last))))
    part = (F.col("age_hours") - F.col("age")) / (F.col("next.age") - F.col("age"))
    grown = F.when(F.col("age_hours") > F.col("age"), part * (F.col("next.popularity") - F.col("popularity"))).otherwise(0.0)
    return hours.select("tweet_id", "age_hours", (F.col("popularity") + grown).alias("popularity"))


def latest_scoring(scores: DataFrame) -> DataFrame:
    """The scoring per post with the greatest (scored_at, score_id)."""
    pick = F.max_by(F.struct("score_id", "sentiment", "emotion"), F.struct("scored_at", "score_id"))
    return scores.groupBy("tweet_id").agg(pick.alias("s")).select(
        "tweet_id", "s.score_id", "s.sentiment", "s.emotion"
    )


def top_classes(scores: DataFrame) -> DataFrame:
    """Winning sentiment and emotion class of every scoring; the first highest score wins ties."""
    s = top_class(F.col("sentiment"))
    e = top_class(F.col("emotion"))
    return scores.select(
        "score_id",
        s.getField("label").alias("sentiment_label"),
        s.getField("score").alias("sentiment_score"),
        e.getField("label").alias("emotion_label"),
        e.getField("score").alias("emotion_score"),
    )


def score_version_changes(scores: DataFrame) -> DataFrame:
    """How often each winning class followed each other one when a post was scored again.

    Every scoring is compared with the post's scoring just before it, once per
    classifier.  Comparisons with a missing label on either side don't count.
    """
    labels = {m: F.lower(top_class(F.col(m)).getField("label")) for m in ("sentiment", "emotion")}
    scored = scores.select("tweet_id", "scored_at", "score_id", "model_version", *[c.alias(m) for m, c in labels.items()])
    before = F.lag(F.struct("model_version", *labels)).over(Window.partitionBy("tweet_id").orderBy("scored_at", "score_id"))
    pairs = [
        F.struct(F.lit(m).alias("model"), F.col(f"before.{m}").alias("from_label"), F.col(m).alias("to_label")) for m in labels
    ]
    compared = scored.withColumn("before", before).select(
        F.col("before.model_version").alias("from_version"), F.col("model_version").alias("to_version"), F.explode(F.array(*pairs)).alias("p")
    )
    complete = compared.select("p.*", "from_version", "to_version").where("from_label IS NOT NULL AND to_label IS NOT NULL")
    return complete.groupBy("model", "from_version", "to_version", "from_label", "to_label").agg(F.count("*").alias("n"))


def score_at_fetch(fetched: DataFrame, scores: DataFrame) -> DataFrame:
    """Each line of a post with the scoring that was valid when it was fetched, so past reports can be reproduced.

    ``fetched`` has ``line_id``, ``tweet_id`` and ``fetched_at``, and is read twice.
    """
    # only the winning labels are shuffled, not whole score arrays
    labels = [top_class(F.col(m)).getField("label").alias(f"{m}_label") for m in ("sentiment", "emotion")]
    begun = scores.select("tweet_id", "score_id", "model_version", "scored_at", *labels)
    found = attach_valid(fetched, begun, "tweet_id", "fetched_at", "scored_at", "score_id")
    return found.select(*fetched.columns, *[f"valid.{c}" for c in begun.columns if c != "tweet_id"])


def model_scores_attach(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Each current post with its latest scoring's winning classes and its popularity."""
    # only the winning classes are shuffled, not whole score arrays
    winners = {model: top_class(F.col(model)) for model in ("sentiment", "emotion")}
    latest = latest_scoring(scores.withColumns(winners))
    joined = current.select("tweet_id", "retweet_count", "favorite_count").join(latest, "tweet_id", "left")
    s, e = F.col("sentiment"), F.col("emotion")
    return joined.select(
        "tweet_id",
        (F.col("retweet_count") + F.col("favorite_count")).cast("bigint").alias("popularity_score"),
        "score_id",
        s.getField("label").alias("sentiment_label"),
        s.getField("score").alias("sentiment_score"),
        e.getField("label").alias("emotion_label"),
        e.getField("score").alias("emotion_score"),
    )


def engagement_report_model_scores(attached: DataFrame) -> DataFrame:
    """Mean popularity and post count per sentiment and per emotion label, from one scan."""
    grouped = attached.groupingSets(
        [["sentiment_label"], ["emotion_label"]], "sentiment_label", "emotion_label"
    ).agg(
        F.avg(F.col("popularity_score").cast("double")).alias("avg_popularity"),
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.grouping_id("sentiment_label", "emotion_label").alias("_gid"),
    )
    dimension = F.when(F.col("_gid") == 1, "sentiment").otherwise("emotion")
    key = F.when(F.col("_gid") == 1, F.col("sentiment_label")).otherwise(F.col("emotion_label"))
    return grouped.select(dimension.alias("dimension"), key.alias("key"), "avg_popularity", "n_posts").where(
        F.col("key").isNotNull()
    )


def model_scores_check(scores: DataFrame, class_order: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Score arrays that are missing, mislabelled or not a distribution, with the first failing reason.

    Each scoring is checked once per model; the declared class order (one
    short label array per model) joins on the model name.
    """
    expected = class_order.dropDuplicates(["model", "position"]).groupBy("model").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "label"))), lambda x: x["label"]).alias(
            "expected"
        )
    )
    checks = scores.select(
        "score_id",
        F.inline(
            F.array(
                F.struct(F.lit("sentiment").alias("model"), F.col("sentiment").alias("scores")),
                F.struct(F.lit("emotion").alias("model"), F.col("emotion").alias("scores")),
            )
        ),
    )
    # one row per model (two): broadcast instead of shuffling every scoring onto two keys
    joined = checks.join(F.broadcast(expected), "model", "left")
    labels = F.transform("scores", lambda x: x["label"])
    values = F.transform("scores", lambda x: x["score"])
    out_of_range = F.exists(values, lambda v: v.isNull() | (v < 0) | (v > 1))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    reason = (
        F.when(F.col("scores").isNull(), "missing")
        .when(F.col("expected").isNull() | ~F.coalesce(labels == F.col("expected"), F.lit(False)), "labels")
        .when(out_of_range | (F.abs(total - 1.0) > tolerance), "sum")
    )
    return joined.select("score_id", "model", reason.alias("reason")).where(F.col("reason").isNotNull())


def hashtag_popularity(lines: DataFrame) -> DataFrame:
    """Posts and mean popularity per hashtag over the current posts (latest fetch per post).

    A tag is its ``text`` lower-cased, so case variants meet; a post listing a
    tag twice counts once for it.  The latest fetch of each post carries its
    tags through a map-side combined ``max_by``; the per-tag aggregate is
    combined map-side too, so a tag on a large share of all posts sends one
    partial row per partition to the shuffle.
    """
    current = X.latest_posts(lines, "tags", "retweet_count", "favorite_count")
    per_tag = current.select(F.explode("tags").alias("tag"), (F.col("retweet_count") + F.col("favorite_count")).alias("popularity_score"))
    return per_tag.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.avg(F.col("popularity_score").cast("double")).alias("avg_popularity"),
    )
