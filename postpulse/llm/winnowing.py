"""Document fingerprints by winnowing, in DataFrame operations only.

A text's word k-grams are hashed in order.  Of every window of neighbouring hashes the smallest is
chosen, the rightmost of equal ones.  Two texts that share ``GRAM + WINDOW - 1`` words in a row
therefore share a chosen hash.  Positions are kept with the hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postpulse.llm.frames import saved

GRAM, WINDOW = 4, 8  # powers of two
_POSITION_BITS = 28  # the low bits of a chosen value hold its position, counted down


def _over_windows(df: DataFrame, column: str, width: int, combine) -> DataFrame:
    """Combine every window of ``width`` neighbouring elements, in steps that double the width.

    An array shorter than ``width`` is one window.
    """
    ahead = 1
    while ahead < width:
        later = F.slice(column, 1 + ahead, F.greatest(F.size(column) - ahead, F.lit(0)))
        df = df.withColumn(column, F.zip_with(column, later, combine))
        ahead *= 2
    return df.withColumn(column, F.slice(column, 1, F.greatest(F.size(column) - (width - 1), F.lit(1))))


def fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the chosen hashes of ``text`` in order of position, with their positions.

    A text with fewer words than a k-gram has one hash; one without words, or null, has none.
    """
    last = (1 << _POSITION_BITS) - 1
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    df = _over_windows(df, name, GRAM, lambda a, b: F.xxhash64(a, b))
    df = df.withColumn(name, F.transform(name, lambda h, i: h.bitwiseAND(F.lit(~last)).bitwiseOR(F.lit(last) - i)))
    df = _over_windows(df, name, WINDOW, lambda a, b: F.least(a, b))
    return df.withColumn(name, F.array_distinct(name))


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all hashes of two fingerprints, wherever they stand; 1 if both are empty."""
    one, other = (F.transform(c, lambda p: F.shiftright(p, _POSITION_BITS)) for c in (a, b))
    either = F.size(F.array_union(one, other))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / either)


def _predecessors(docs: DataFrame) -> DataFrame:
    """For each id the one before it, in a circle, and that text's length.

    Ids are sorted in ranges.  Only the last id of each range crosses to the next one.
    """
    lengths = docs.groupBy("id").agg(F.max(F.length("text")).alias("length"))
    ranged = saved(lengths.repartitionByRange("id").withColumn("range", F.spark_partition_id()))
    own = F.struct("id", "length")
    ends = ranged.groupBy("range").agg(F.max(own).alias("end"))
    whole = W.orderBy("range")  # one row for each range
    last = F.last("end").over(whole.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    ends = ends.select("range", F.coalesce(F.lag("end").over(whole), last).alias("end"))
    before = F.lag(own).over(W.partitionBy("range").orderBy("id"))
    return (
        ranged.withColumn("before", before)
        .join(ends, "range")
        .select("id", F.coalesce("before", "end").alias("before"))
        .select("id", F.col("before.id").alias("before"), F.coalesce("before.length", F.lit(0)).alias("length_before"))
    )


def compare_with_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and a copy whose last quarter comes from the start of the next text.

    The next text is that of the next higher ``id``; the last one is followed by the first.  Returns
    ``id``, ``text``, ``edited``, their fingerprints, and ``near_edited`` and ``near_next``, the
    likeness of the text's fingerprint to those of the edited and of the next text.  A null text
    counts as empty.  Where several rows share an id, each is paired with every row of the next id.
    """
    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    marked = fingerprint(texts, "text", "fingerprint").join(_predecessors(texts), "id")
    quarter = F.floor(F.length("text") / 4).cast("int")
    heads = marked.select(
        F.col("before").alias("id"),
        F.left("text", F.floor(F.col("length_before") / 4).cast("int")).alias("head"),
        F.col("fingerprint").alias("next_fingerprint"),
    )
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("head", quarter))
    both = marked.select("id", "text", "fingerprint").join(heads, "id").withColumn("edited", edited)
    both = fingerprint(both, "edited", "edited_fingerprint")
    return both.select(
        "id",
        "text",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
