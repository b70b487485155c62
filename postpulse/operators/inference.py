"""Batched text inference as one Arrow-batched Python stage.

:func:`score_columns` runs any number of scorers over one text column in a
single iterator pandas UDF: Spark streams Arrow record batches to the Python
worker, the UDF cuts them into chunks of ``batch_size`` texts and calls each
scorer on every chunk, so each row is scored exactly once per model and
model state is loaded once per worker.  The
UDF returns only class probabilities; labels are attached and the winning
class picked with JVM expressions afterwards.

The UDF is marked non-deterministic so Catalyst never duplicates it when a
later filter or projection refers to its output (a deterministic Python UDF
referenced twice is planned as two ``ArrowEvalPython`` nodes).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import scorers as S

BATCH_SIZE = 256

CLASS_SCORES = T.ArrayType(
    T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])
)


def _probabilities_udf(scorers: dict[str, object], batch_size: int):
    names = list(scorers)
    schema = T.StructType([T.StructField(n, T.ArrayType(T.DoubleType())) for n in names])

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = ["" if t is None else t for t in texts.tolist()]
            out = {n: [] for n in names}
            for start in range(0, len(values), batch_size):
                chunk = values[start : start + batch_size]
                for n in names:
                    out[n].extend(scorers[n](chunk).tolist())
            yield pd.DataFrame(out)

    return F.pandas_udf(run, schema).asNondeterministic()


def with_labels(probabilities: Column, labels: tuple[str, ...]) -> Column:
    """Pair an array of probabilities with the class labels, in class order."""
    label_array = F.array(*[F.lit(label) for label in labels])
    return F.transform(
        probabilities, lambda p, i: F.struct(F.element_at(label_array, i + 1).alias("label"), p.alias("score"))
    )


def top_class(scores: Column) -> Column:
    """The (label, score) element with the highest score; the earliest one wins a tie.

    ``array_max`` over structs would break ties by label, so the position of
    the first maximum score is looked up instead.  A NULL or empty array
    gives NULL.
    """
    values = scores.getField("score")
    best = F.array_position(values, F.array_max(values))
    return F.when(best > 0, F.element_at(scores, best.cast("int")))


def score_columns(
    df: DataFrame,
    text_col: str,
    scorers: dict[str, object],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add one ``array<struct<label, score>>`` column per scorer; all run in one Arrow-batched Python stage."""
    scored = df.withColumn("_probs", _probabilities_udf(scorers, batch_size)(F.col(text_col)))
    for name, scorer in scorers.items():
        scored = scored.withColumn(name, with_labels(F.col("_probs").getField(name), tuple(scorer.labels)))
    return scored.drop("_probs")


def score_batches(
    records: DataFrame,
    scorer: object | None = None,
    text_col: str = "full_text",
    keys: tuple[str, ...] = ("file", "line_no"),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """One class distribution per record (``scores``), computed in batches of ``batch_size``."""
    scorer = scorer or S.stand_in_sentiment()
    return score_columns(records.select(*keys, text_col), text_col, {"scores": scorer}, batch_size).select(
        *keys, "scores"
    )


def emotion_distribution(records: DataFrame, scorer: object | None = None, **kw) -> DataFrame:
    """The whole emotion distribution of each record's text."""
    return score_batches(records, scorer or S.stand_in_emotion(), **kw)


def _classified(records: DataFrame, scorer: object, prefix: str, keys: tuple[str, ...], **kw) -> DataFrame:
    scored = score_batches(records, scorer, keys=keys, **kw)
    top = top_class(F.col("scores"))
    return scored.select(*keys, top.getField("label").alias(f"{prefix}_label"), top.getField("score").alias(f"{prefix}_score"))


def classify_sentiment(
    records: DataFrame, scorer: object | None = None, keys: tuple[str, ...] = ("file", "line_no"), **kw
) -> DataFrame:
    """Winning sentiment class of each record's text and its probability."""
    return _classified(records, scorer or S.stand_in_sentiment(), "sentiment", keys, **kw)


def classify_emotion(
    records: DataFrame, scorer: object | None = None, keys: tuple[str, ...] = ("file", "line_no"), **kw
) -> DataFrame:
    """Top emotion of each record's text and its probability."""
    return _classified(records, scorer or S.stand_in_emotion(), "emotion", keys, **kw)


def popularity(retweets: Column, favorites: Column) -> Column:
    """Retweets plus favorites as BIGINT; NULL when either is NULL."""
    return retweets.cast("bigint") + favorites.cast("bigint")


def augment(
    features: DataFrame,
    sentiment_scorer: object | None = None,
    emotion_scorer: object | None = None,
    text_col: str = "full_text",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Append sentiment, emotion and popularity to every row, keeping all input columns.

    Both models score in the same Python stage; every row is kept and the
    stored text is not changed.
    """
    scorers = {
        "_sentiment": sentiment_scorer or S.stand_in_sentiment(),
        "_emotion": emotion_scorer or S.stand_in_emotion(),
    }
    scored = score_columns(features, text_col, scorers, batch_size)
    sentiment = top_class(F.col("_sentiment"))
    emotion = top_class(F.col("_emotion"))
    return scored.select(
        *features.columns,
        sentiment.getField("label").alias("sentiment_label"),
        sentiment.getField("score").alias("sentiment_score"),
        emotion.getField("label").alias("emotion_label"),
        emotion.getField("score").alias("emotion_score"),
        popularity(F.col("retweet_count"), F.col("favorite_count")).alias("popularity_score"),
    )
