"""Grouped summaries of labelled posts: means, correlation, quartiles, box plots, scatter data.

Every summary is a partial-then-final aggregate, so each task combines its
own rows before the shuffle and a hot group (one label may hold a third of
all rows) costs one pre-aggregated row per task, not a third of the data in
one task.  Exact quartiles and rank correlations count equal values map-side
and take ranks from running counts over narrow value ranges
(:func:`running_counts`), so no task holds all values of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POPULARITY = "popularity_score"

REPORT_DIMENSIONS = ("sentiment", "emotion", "has_hashtag")


def hashtag_group(num_hashtags: Column) -> Column:
    """True when the post has hashtags; a NULL count falls in false."""
    return F.coalesce(num_hashtags > 0, F.lit(False))


def avg_popularity_by(df: DataFrame, key: str) -> DataFrame:
    """Mean non-NULL popularity per non-NULL value of ``key``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(F.col(POPULARITY).cast("double")).alias("avg_popularity"))
    )


def avg_popularity_by_sentiment(augmented: DataFrame) -> DataFrame:
    return avg_popularity_by(augmented, "sentiment_label")


def avg_popularity_by_emotion(augmented: DataFrame) -> DataFrame:
    return avg_popularity_by(augmented, "emotion_label")


def avg_popularity_by_hashtag(augmented: DataFrame) -> DataFrame:
    keyed = augmented.select(hashtag_group(F.col("num_hashtags")).alias("has_hashtag"), POPULARITY)
    return keyed.groupBy("has_hashtag").agg(F.avg(F.col(POPULARITY).cast("double")).alias("avg_popularity"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over pairs with both values non-NULL; NULL when undefined, never an error.

    ``corr`` raises on a constant column under ANSI mode; the regression sums
    skip incomplete pairs and ``try_divide`` turns a zero variance into NULL.
    The result is clamped to [-1, 1] against rounding.
    """
    x = x.cast("double")
    y = y.cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    # rounding can leave a tiny non-zero variance for a constant column, so test it exactly
    defined = (F.count_if(both) >= 2) & (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(defined, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def corr_length_popularity(augmented: DataFrame) -> DataFrame:
    return augmented.agg(pearson(F.col("text_length"), F.col(POPULARITY)).alias("corr"))


def report_groups(augmented: DataFrame, with_corr: bool) -> DataFrame:
    """One aggregate over one scan: the three groupings, plus the grand total when ``with_corr``.

    ``groupingSets`` expands each row once per grouping before the partial
    aggregate, so the correlation sums ride along in the same scan and the
    input (for example a scored table) is evaluated once.
    """
    keyed = augmented.select(
        F.col("sentiment_label").alias("sentiment"),
        F.col("emotion_label").alias("emotion"),
        F.when(hashtag_group(F.col("num_hashtags")), "true").otherwise("false").alias("has_hashtag"),
        F.col(POPULARITY).cast("double").alias("_pop"),
        F.col("text_length").cast("double").alias("_len"),
    )
    sets = [["sentiment"], ["emotion"], ["has_hashtag"]] + ([[]] if with_corr else [])
    grouped = keyed.groupingSets(sets, "sentiment", "emotion", "has_hashtag").agg(
        F.avg("_pop").alias("avg_popularity"),
        pearson(F.col("_len"), F.col("_pop")).alias("corr"),
        F.grouping_id("sentiment", "emotion", "has_hashtag").alias("_gid"),
    )
    # grouping_id bits: sentiment 4, emotion 2, has_hashtag 1; a grouped column's bit is 0
    dimension = (
        F.when(F.col("_gid") == 3, "sentiment")
        .when(F.col("_gid") == 5, "emotion")
        .when(F.col("_gid") == 6, "has_hashtag")
        .otherwise("corr_text_length")
    )
    key = F.coalesce(F.col("sentiment"), F.col("emotion"), F.col("has_hashtag"))
    return grouped.select(dimension.alias("dimension"), key.alias("key"), "avg_popularity", "corr")


def _numbered(groups: DataFrame) -> DataFrame:
    """Number the label rows by dimension (sentiment, emotion, has_hashtag), then key.

    The window runs over the grouped result, one row per class label.
    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    rows = groups.where(F.col("key").isNotNull())
    order = F.when(F.col("dimension") == "sentiment", 1).when(F.col("dimension") == "emotion", 2).otherwise(3)
    position = F.row_number().over(Window.orderBy(order, F.col("key"))).cast("int")
    return rows.select("dimension", "key", position.alias("position"), "avg_popularity")


def engagement_report(augmented: DataFrame) -> DataFrame:
    """Mean popularity by sentiment, by emotion and by hashtag presence, numbered in a fixed order."""
    return _numbered(report_groups(augmented, with_corr=False))


def report_with_correlation(augmented: DataFrame) -> DataFrame:
    """The engagement report as (dimension, key, position, value) plus the length correlation row.

    Both come from one aggregate; the grouped result is cached (it is a
    handful of rows) so the report and the correlation row do not re-run it.
    """
    return report_from_groups(report_groups(augmented, with_corr=True).cache())


def report_from_groups(groups: DataFrame) -> DataFrame:
    """The (dimension, key, position, value) rows from :func:`report_groups` output with the correlation."""
    report = _numbered(groups.where(F.col("dimension") != "corr_text_length")).select(
        "dimension", "key", "position", F.col("avg_popularity").alias("value")
    )
    corr = groups.where(F.col("dimension") == "corr_text_length").select(
        "dimension",
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("int").alias("position"),
        F.col("corr").alias("value"),
    )
    return report.unionByName(corr)


def value_counts(augmented: DataFrame, key: str = "emotion_label", value: str = POPULARITY) -> DataFrame:
    """(key, value, cnt) over rows with both non-NULL: a map-side combined count."""
    return (
        augmented.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def value_range(value: Column) -> Column:
    """A number that never falls as ``value`` grows, equal over ranges about 0.4% wide."""
    v = value.cast("double")
    exponent = F.floor(F.log2(F.abs(v)))
    place = (exponent + 1100) * 1024 + F.floor(F.abs(v) / F.pow(F.lit(2.0), exponent) * 256)
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v) * place).cast("bigint")


def running_counts(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``before``, how many rows of ``key`` have a smaller value, and ``n``, how many rows it has.

    ``counts`` has one row per (key, value) and the number of its rows in
    ``cnt``.  Windows count inside narrow value ranges.  A table of one row per
    range, whose size doesn't grow with the rows, carries the counts across.
    """
    # no value is null, so no range is; a range that may be null would give the two sides of the
    # join below different filters, and Spark would compute ``counts`` for each of them
    ranged = counts.withColumn("_range", F.coalesce(value_range(F.col(value)), F.lit(0)))
    ranges = ranged.groupBy(key, "_range").agg(F.sum("cnt").alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        key,
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(key)).alias("n"),
    )
    inside = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_inside", F.coalesce(F.sum("cnt").over(inside), F.lit(0))).join(offsets, [key, "_range"])
    return placed.withColumn("before", F.col("_offset") + F.col("_inside")).drop("_range", "_offset", "_inside")


def emotion_quartiles(augmented: DataFrame, key: str = "emotion_label") -> DataFrame:
    """Exact interpolated quartiles, count and maximum of popularity per label."""
    ranked = running_counts(value_counts(augmented, key), key, POPULARITY)
    found = []
    for name, part in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        place = (F.col("n") - 1) * F.lit(part)
        for side, rank in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            found.append(F.max(F.when(F.col("before") <= rank, F.col(POPULARITY))).alias(f"{name}_{side}"))
    per_label = ranked.groupBy(key).agg(F.max("n").alias("n"), F.max(POPULARITY).alias("max_value"), *found)

    def between(name: str, part: float) -> Column:
        place = (F.col("n") - 1) * F.lit(part)
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        weighted = (F.ceil(place) - place) * lo + (place - F.floor(place)) * hi
        return F.when(lo == hi, lo.cast("double")).otherwise(weighted).alias(name)

    return per_label.select(
        key,
        between("q1", 0.25),
        between("median", 0.5),
        between("q3", 0.75),
        F.col("n").cast("bigint").alias("n"),
        F.col("max_value").cast("bigint").alias("max_value"),
    )


def emotion_quartiles_approx(augmented: DataFrame, key: str = "emotion_label", accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's bounded-memory quantile sketch; count and maximum stay exact.

    With ``accuracy`` 10000 each estimate's rank is within n / 10000 of the
    exact rank.
    """
    rows = augmented.where(F.col(key).isNotNull() & F.col(POPULARITY).isNotNull())
    q = F.percentile_approx(F.col(POPULARITY), [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(key).agg(
        q[0].cast("double").alias("q1"),
        q[1].cast("double").alias("median"),
        q[2].cast("double").alias("q3"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.max(POPULARITY).cast("bigint").alias("max_value"),
    )


def _box(counts: DataFrame, quartiles: DataFrame, key: str) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return counts.join(quartiles.select(key, "q1", "median", "q3"), key).select(
        key,
        POPULARITY,
        "cnt",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * iqr).alias("_lo_fence"),
        (F.col("q3") + 1.5 * iqr).alias("_hi_fence"),
    )


def emotion_box_whiskers(augmented: DataFrame, key: str = "emotion_label") -> DataFrame:
    """Whiskers: the furthest values within 1.5 IQR of the box, never inside the box.

    Works on the (label, value, count) table, joined to the one-row-per-label
    quartiles.
    """
    counts = value_counts(augmented, key)
    box = _box(counts, emotion_quartiles(augmented, key), key)
    v = F.col(POPULARITY).cast("double")
    return box.groupBy(key, "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("_lo"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("_hi"),
    ).select(
        key,
        "q1",
        "median",
        "q3",
        F.least(F.col("_lo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("whisker_hi"),
    )


def emotion_box_outliers(augmented: DataFrame, key: str = "emotion_label") -> DataFrame:
    """Values strictly beyond a label's whiskers, with how many records hold each."""
    counts = value_counts(augmented, key)
    whiskers = emotion_box_whiskers(augmented, key)
    v = F.col(POPULARITY).cast("double")
    return (
        counts.join(whiskers.select(key, "whisker_lo", "whisker_hi"), key)
        .where((v < F.col("whisker_lo")) | (v > F.col("whisker_hi")))
        .select(key, F.col(POPULARITY).cast("bigint").alias(POPULARITY), F.col("cnt").cast("bigint").alias("n"))
    )


SCATTER_X = ("sentiment_score", "num_hashtags", "text_length", "user_followers")
SCATTER_Y = ("popularity_score", "favorite_count", "retweet_count")


def scatter_pairs(df: DataFrame, xs=SCATTER_X, ys=SCATTER_Y) -> DataFrame:
    """One row per record and chart pair with both values non-NULL: (x_name, y_name, x, y).

    ``inline`` over an array of structs emits all pairs from one scan.
    """
    pairs = [
        F.struct(F.lit(x).alias("x_name"), F.lit(y).alias("y_name"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for x in xs
        for y in ys
    ]
    return df.select(F.inline(F.array(*pairs))).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def scatter_points(df: DataFrame) -> DataFrame:
    """Each distinct point of the twelve charts with the number of records drawn on it."""
    return scatter_pairs(df).groupBy("x_name", "y_name", "x", "y").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def scatter_density_grid(df: DataFrame, cells: int = 100) -> DataFrame:
    """The twelve charts binned onto a ``cells`` x ``cells`` grid per pair.

    The per-pair ranges are a twelve-row table, broadcast to the binning
    stage, so each task reduces its records to cells before the shuffle.
    """
    points = scatter_pairs(df)
    ranges = points.groupBy("x_name", "y_name").agg(
        F.min("x").alias("xmin"), F.max("x").alias("xmax"), F.min("y").alias("ymin"), F.max("y").alias("ymax")
    )

    def index(v: str, lo: str, hi: str) -> Column:
        span = F.col(hi) - F.col(lo)
        raw = F.floor(F.lit(float(cells)) * (F.col(v) - F.col(lo)) / span)
        return F.when(span == 0, F.lit(0)).otherwise(F.least(raw, F.lit(cells - 1))).cast("int")

    binned = points.join(F.broadcast(ranges), ["x_name", "y_name"]).select(
        "x_name",
        "y_name",
        index("x", "xmin", "xmax").alias("ix"),
        index("y", "ymin", "ymax").alias("iy"),
        "xmin",
        "xmax",
        "ymin",
        "ymax",
    )
    cell = binned.groupBy("x_name", "y_name", "ix", "iy", "xmin", "xmax", "ymin", "ymax").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    return cell.select(
        "x_name",
        "y_name",
        "ix",
        "iy",
        (F.col("xmin") + F.col("ix") * (F.col("xmax") - F.col("xmin")) / cells).alias("x_lo"),
        (F.col("ymin") + F.col("iy") * (F.col("ymax") - F.col("ymin")) / cells).alias("y_lo"),
        "n",
    )


def rank_correlations(rows: DataFrame, inputs: tuple[str, ...], target: str = POPULARITY) -> DataFrame:
    """Spearman's rank correlation of each input with ``target``: (feature, n, rho).

    Only rows with both values count, and equal values share their mean rank.
    ``rho`` is NULL for fewer than two rows or a constant column.  Every input
    has a row.
    """
    pairs = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"), F.col(target).alias("y")) for c in inputs
    ]
    both = rows.select(F.inline(F.array(*pairs))).where("x IS NOT NULL AND y IS NOT NULL")
    points = both.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("cnt"))

    def ranks(value: str) -> DataFrame:
        """The mean rank of each value of a feature, as its distance from the middle rank (n + 1) / 2."""
        counts = points.groupBy("feature", value).agg(F.sum("cnt").alias("cnt"))
        centred = F.col("before") + (F.col("cnt") - F.col("n")) / 2
        return running_counts(counts, "feature", value).select("feature", value, centred.alias(f"r{value}"))

    by_input = points.join(ranks("y"), ["feature", "y"]).groupBy("feature", "x").agg(
        F.sum("cnt").alias("cnt"),
        F.sum(F.col("cnt") * F.col("ry")).alias("sum_ry"),
        F.sum(F.col("cnt") * F.col("ry") * F.col("ry")).alias("sum_ry2"),
    )
    sums = by_input.join(ranks("x"), ["feature", "x"]).groupBy("feature").agg(
        F.sum("cnt").alias("n"),
        F.sum(F.col("rx") * F.col("sum_ry")).alias("sxy"),
        F.sum(F.col("cnt") * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum("sum_ry2").alias("syy"),
    )
    rho = F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy"))
    rho = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)))
    features = rows.sparkSession.createDataFrame([(c,) for c in inputs], "feature string")
    return features.join(sums, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), rho.alias("rho")
    )
