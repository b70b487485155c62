"""Scoring texts with linear models given as a table of token weights.

A class's logit is its constant term plus the weights of the text's tokens,
each counted as often as it occurs.  Tokens are what white space separates,
with A-Z in lower case.  Weights are joined to the tokens, and the sums of a
text are combined before they are shuffled.
"""

from __future__ import annotations

import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.scorers import TokenWeightScorer
from postpulse.operators import extract as X


def text_tokens(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def classify_by_tokens(texts: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Winning class and its probability per model: ``key``, ``<model>_label``, ``<model>_score``.

    ``texts`` has one row per ``key``, with ``full_text`` (NULL counts as
    empty).  ``weights`` has ``model``, ``label``, ``token`` and ``weight``;
    the token '' holds the constant term.  The alphabetically first class wins
    ties.
    """
    constant = F.max(F.when(F.col("token") == "", F.col("weight"))).alias("constant")
    classes = weights.groupBy("model", "label").agg(constant).orderBy("model", "label").collect()
    names = [f"_w{i}" for i in range(len(classes))]
    wide = weights.groupBy("token").agg(
        *[
            F.max(F.when((F.col("model") == c["model"]) & (F.col("label") == c["label"]), F.col("weight"))).alias(name)
            for name, c in zip(names, classes)
        ]
    )
    tokens = texts.select(key, F.explode_outer(text_tokens(F.col("full_text"))).alias("token"))
    sums = tokens.join(wide, "token", "left").groupBy(key).agg(*[F.sum(name).alias(name) for name in names])
    found = [F.col(key)]
    for model in sorted({c["model"] for c in classes}):
        logits = [
            (c["label"], F.coalesce(F.col(name), F.lit(0.0)) + F.lit(c["constant"] or 0.0))
            for name, c in zip(names, classes)
            if c["model"] == model
        ]
        best = F.array_max(F.array(*[v for _, v in logits]))
        label = F.coalesce(*[F.when(v == best, F.lit(name)) for name, v in logits])
        total = sum((F.exp(v - best) for _, v in logits), F.lit(0.0))
        found += [label.alias(f"{model}_label"), (1 / total).alias(f"{model}_score")]
    return sums.select(*found)


def token_scorers(weights: DataFrame, most_rows: int = 1_000_000) -> dict[str, TokenWeightScorer]:
    """A scorer per model in ``weights``, for batched scoring; its classes are in alphabetical order.

    Scorers travel to every Python worker, so a table of more than
    ``most_rows`` weights is refused; :func:`classify_by_tokens` has no limit.
    """
    rows = weights.groupBy("model", "label", "token").agg(F.max("weight").alias("weight")).limit(most_rows + 1).collect()
    if len(rows) > most_rows:
        raise ValueError(f"more than {most_rows} token weights")
    found = {}
    for model in {r["model"] for r in rows}:
        own = [r for r in rows if r["model"] == model]
        labels = sorted({r["label"] for r in own})
        table = defaultdict(lambda n=len(labels): [0.0] * n)
        for r in own:
            table[r["token"]][labels.index(r["label"])] = r["weight"]
        found[model] = TokenWeightScorer(tuple(labels), {token: tuple(w) for token, w in table.items()})
    return found


def backfill_scores(
    spark: SparkSession, lines: DataFrame, scores: DataFrame, weights: DataFrame, added_dir: str, run: str
) -> DataFrame:
    """Score the current posts that have no complete scoring yet, and add the results to ``added_dir``.

    A stored scoring is complete when it holds classes of both models.  Posts
    scored by earlier runs into the same folder are skipped too.  ``run``
    names this run; its rows are returned.
    """
    schema = (
        "tweet_id bigint, emotion_label string, emotion_score double, sentiment_label string, sentiment_score double, run string"
    )
    spark.createDataFrame([], schema).write.mode("ignore").parquet(added_dir)
    added = spark.read.schema(schema).parquet(added_dir)
    complete = scores.where((F.size("sentiment") > 0) & (F.size("emotion") > 0)).select("tweet_id")
    open_lines = X.post_lines(lines, "tweet_id", "full_text", "fetched_at", "line_id").join(complete.union(added.select("tweet_id")), "tweet_id", "left_anti")
    latest = F.max_by("full_text", F.struct("fetched_at", "line_id")).alias("full_text")
    found = classify_by_tokens(open_lines.groupBy("tweet_id").agg(latest), "tweet_id", weights)
    found.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(added_dir)
    return spark.read.schema(schema).parquet(added_dir).where(F.col("run") == run).drop("run")
