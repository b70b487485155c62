"""Text quality by a sparse ensemble of rules.

Paths of small decision trees over text statistics become conjunctive rules.  A logistic regression
with an L1 penalty weighs them and drops most.  The rules that remain are compiled into one Spark
column expression, so scoring is a projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.frames import text_rows
from postpulse.llm.tree_splits import best_split, thresholds
from postpulse.llm.word_hashes import hash_words, slices, text_bytes

STATISTICS = (
    "words",  # number of words, as a logarithm
    "word_bytes",  # mean length of a word
    "upper",  # capitals among ASCII letters
    "digits",  # digits among all bytes
    "marks",  # ASCII signs other than letters, digits, white space, full stop and comma, among all bytes
    "bare_marks",  # words of one byte that is such a sign, among all words
    "lines",  # line breaks for each word
    "distinct_words",  # logarithm of the number of different words over that of all words
    "distinct_pairs",  # different word pairs among all pairs
    "repeats",  # words equal to the word before
)

_LETTERS = [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
_PLAIN = [*_LETTERS, *range(ord("0"), ord("9") + 1), *range(0x00, 0x21), ord("."), ord(","), 0x7F]


def _byte_set(members: list[int]) -> np.ndarray:
    found = np.zeros(256, np.int64)
    found[members] = 1
    return found


_IS_LETTER, _IS_UPPER, _IS_DIGIT, _IS_BREAK = map(
    _byte_set, (_LETTERS, [*range(ord("A"), ord("Z") + 1)], [*range(ord("0"), ord("9") + 1)], [ord("\n")])
)
_IS_MARK = 1 - _byte_set([*_PLAIN, *range(0x80, 0x100)])


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    order = np.argsort(values)
    order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=n)


def statistics_of(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares of nothing are 0."""
    data, offsets = text_bytes(column)
    words = hash_words(column)
    n, counts = len(column), words.counts()

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][offsets])

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    size = np.diff(offsets)
    owner = np.repeat(np.arange(n), counts)
    starts, pairs = words.windows(2)
    again = np.bincount(owner[starts[words.hashes[starts] == words.hashes[starts + 1]]], minlength=n)
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = data <= 0x20
    marks = _IS_MARK[data]
    columns = {
        "words": np.log1p(counts),
        "word_bytes": share(total(data > 0x20), counts),
        "upper": share(total(_IS_UPPER[data]), total(_IS_LETTER[data])),
        "digits": share(total(_IS_DIGIT[data]), size),
        "marks": share(total(marks), size),
        "bare_marks": share(total(marks * (edge[:-2] & edge[2:])), counts),
        "lines": share(total(_IS_BREAK[data]), counts),
        "distinct_words": np.log1p(_distinct(words.hashes, owner, n)) / np.log1p(np.maximum(counts, 1)),
        "distinct_pairs": share(_distinct(pairs, owner[starts], n), counts - 1),
        "repeats": share(again, counts),
    }
    return np.stack([columns[c].astype(float) for c in STATISTICS], axis=1)


def text_statistics(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``row`` (a struct of the other columns, and of the text with ``keep_text``) and ``statistics``, an array in the order of ``STATISTICS``.

    Whole texts are counted.  A null text reads as empty, whose statistics are all 0.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = statistics_of(part["text"])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([part["row"], lists], names=["row", "statistics"])

    rows = text_rows(docs, text, keep_text)
    return rows.mapInArrow(measure, T.StructType([rows.schema["row"], T.StructField("statistics", T.ArrayType(T.DoubleType()))]))


Rule = frozenset[tuple[int, bool, float]]  # statistic, whether above, threshold


def tree_rules(statistics: np.ndarray, labels: np.ndarray, n_trees: int, depth: int) -> list[Rule]:
    """The paths from the root to every other node of trees grown on resampled rows and random features."""
    chance = np.random.default_rng(1)
    edges, bins = thresholds(statistics)
    n_bins, n_features = 1 + max(map(len, edges)), statistics.shape[1]
    rules: set[Rule] = set()

    def grow(rows: np.ndarray, path: Rule, level: int = 0) -> None:
        features = chance.permutation(n_features)[: max(1, n_features // 2)]
        if level == depth or not (split := best_split(bins[rows], labels[rows], features, n_bins)):
            return
        feature, last = split
        for above in (False, True):
            tests = {(f, a): t for f, a, t in path} | {(feature, above): float(edges[feature][last])}  # a later test is narrower
            longer = frozenset((f, a, t) for (f, a), t in tests.items())
            rules.add(longer)
            grow(rows[(bins[rows, feature] > last) == above], longer, level + 1)

    for _ in range(n_trees):
        grow(chance.integers(0, len(labels), len(labels)), frozenset())
    return sorted(rules, key=sorted)


def lasso_weights(met: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L1 penalty, by accelerated proximal steps."""
    inputs = np.c_[met, np.ones(len(met))]
    rate = 4 * len(met) / np.linalg.norm(inputs, 2) ** 2
    weights = ahead = np.zeros(inputs.shape[1])
    shrink = np.r_[np.full(met.shape[1], rate * penalty), 0]
    for step in range(steps):
        slope = inputs.T @ (1 / (1 + np.exp(-inputs @ ahead)) - labels) / len(met)
        moved = ahead - rate * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights[:-1], float(weights[-1])


@dataclass
class RuleModel:
    """Weighted rules; ``score`` is the probability of a positive label."""

    weights: dict[Rule, float]
    intercept: float

    def score(self, statistics: str = "statistics") -> Column:
        total = F.lit(self.intercept)
        for rule, weight in sorted(self.weights.items(), key=lambda x: sorted(x[0])):
            total = total + F.when(holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistics: str = "statistics") -> Column:
    """The rule as a Spark condition."""
    met = F.lit(True)
    for feature, above, threshold in sorted(rule):
        value = F.col(statistics)[feature]
        met = met & ((value > threshold) if above else (value <= threshold))
    return met


def fit_rules(statistics: np.ndarray, labels: np.ndarray, n_trees: int = 30, depth: int = 3, penalty: float = 0.0005) -> RuleModel:
    """Fit a model to rows of ``STATISTICS`` and their labels, 0 or 1.

    Without two different labels there is nothing to tell apart: the model then scores everything near
    that label, or 0.5 if there are no rows.
    """
    if len(np.unique(labels)) < 2:
        return RuleModel({}, 5.0 * (2 * labels[0] - 1) if len(labels) else 0.0)
    rules = tree_rules(statistics, labels, n_trees, depth)
    met = np.ones((len(labels), len(rules)))
    for column, rule in enumerate(rules):
        for feature, above, threshold in rule:
            met[:, column] *= (statistics[:, feature] > threshold) == above
    met, first = np.unique(met, axis=1, return_index=True)  # rules that hold for the same rows are one
    rules = [rules[i] for i in first]
    weights, intercept = lasso_weights(met, labels, penalty)
    return RuleModel({r: float(w) for r, w in zip(rules, weights) if w}, intercept)


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", most_labelled: int = 20_000) -> RuleModel:
    """Fit a model to the labelled documents.

    At most ``most_labelled`` labels are used, those with the smallest hash of their id.  This bounds
    the sample that is broadcast to the documents and whose statistics the driver gathers for the fit.  Null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(id).agg(F.max(label).cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64(id), id).limit(most_labelled)
    measured = text_statistics(docs.select(id, "text").join(F.broadcast(sample), id).select("text", "label"))
    rows = measured.select("row.label", "statistics").collect()
    return fit_rules(np.array([r.statistics for r in rows]).reshape(-1, len(STATISTICS)), np.array([r.label for r in rows]))
