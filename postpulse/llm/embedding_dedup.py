"""Groups of near-duplicate vectors by cross-polytope hashing.

Vectors are turned by random signs and fast Hadamard transforms.  The axis on which a turned vector is
longest, with its sign, is its hash.  A bucket is named by two such hashes, or by three where two would
give too few buckets for the rows, and each vector also enters the buckets that its next-longest axes name.
Vectors that share a bucket are compared by cosine.
Equal vectors are one class from the start, so a vector with many copies is compared once.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from postpulse.llm.blocks import block_pairs
from postpulse.llm.components import components
from postpulse.llm.frames import saved

# Hashes that name a bucket, with the tables and the buckets in each that find over 95% of the pairs of cosine 0.9
# (64 dimensions: 99.8% and 99.9%; 768: 95.8% and 96.2%)
TABLES_AND_PROBES = {2: (4, 4), 3: (8, 6)}
BLOCK = 1000  # vectors of a bucket compared with each other at a time
TASK_MEMBERS = 20_000  # rows that one task handles, on average; a member has one for each of its block pairs


def _turn(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate rows, whose length is a power of two, by rounds of sign flips and Hadamard transforms."""
    n, size = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < size:
            halves = vectors.reshape(n, -1, 2, step)
            vectors = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
    return vectors


def _padded_size(dimension: int) -> int:
    return 1 << max(1, int(dimension - 1).bit_length())


def hashes_for(rows: int, dimension: int) -> int:
    """Hashes that name a bucket, so that ``rows`` vectors without near copies put about ``BLOCK`` or fewer in each."""
    return 2 if rows * TABLES_AND_PROBES[2][1] <= BLOCK * (2 * _padded_size(dimension)) ** 2 else 3


def bucket_keys(vectors: np.ndarray, hashes: int = 2) -> np.ndarray:
    """The buckets of each vector in all tables, its own one first in every table."""
    size = _padded_size(vectors.shape[1])
    padded = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    chance = np.random.default_rng(7)
    tables, probes = TABLES_AND_PROBES[hashes]
    ranks = np.array(sorted(product(range(min(3, size)), repeat=hashes), key=sum))  # of the axes that name a bucket
    keys = []
    for table in range(tables):
        key = np.full((len(vectors), len(ranks)), table, np.int64)
        cost = np.zeros(key.shape)
        for rank in ranks.T:
            turned = _turn(padded, chance.choice([-1.0, 1.0], size=(3, size)))
            axes = np.argsort(-np.abs(turned), axis=1)[:, :3]
            along = np.take_along_axis(turned, axes, axis=1)
            key = key * 2 * size + (2 * axes + (along > 0))[:, rank]
            cost += (np.abs(along[:, :1]) - np.abs(along))[:, rank]
        best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        keys.append(np.take_along_axis(key, best, axis=1))
    return np.concatenate(keys, axis=1)


def _matrix(column, dimension: int) -> np.ndarray:
    """Rows of unit length; shorter vectors are filled up with zeros."""
    rows = [np.asarray(v, float) for v in column]
    found = np.zeros((len(rows), dimension))
    for i, row in enumerate(rows):
        found[i, : len(row)] = row
    found /= np.maximum(np.abs(found).max(axis=1, keepdims=True), 1e-300)  # keeps squares in range
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _first_shared(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket that the vectors of each pair share."""
    found = np.empty(len(a), np.int64)
    for at in range(0, len(a), 4096):
        one, other = keys[a[at : at + 4096]], keys[b[at : at + 4096]]
        shared = (one[:, :, None] == other[:, None, :]).any(axis=2)
        found[at : at + 4096] = np.where(shared, one, np.iinfo(np.int64).max).min(axis=1)
    return found


def _compare(dimension: int, hashes: int, least_cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("i", "ascending"), ("j", "ascending")])
        ids, key, own, i, j, copies = (table[c].to_numpy() for c in ("id", "key", "own", "i", "j", "copies"))
        vectors = _matrix(table["vector"].to_pylist(), dimension)
        keys = bucket_keys(vectors, hashes)
        new = (key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
        bounds = np.r_[0, np.flatnonzero(new) + 1, len(ids)]
        links, least = np.zeros(len(ids), np.int64), ids.copy()
        for start, end in zip(bounds, bounds[1:]):
            near = np.triu(vectors[start:end] @ vectors[start:end].T >= least_cosine, 1)
            a, b = np.nonzero(near)
            a, b = a + start, b + start
            if i[start] != j[start]:  # pairs within one block are compared elsewhere
                across = own[a] != own[b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            before = None
            while before is None or (least[start:end] != before).any():
                before = least[start:end].copy()
                smaller = np.minimum(least[a], least[b])
                np.minimum.at(least, a, smaller)
                np.minimum.at(least, b, smaller)
            first = _first_shared(keys, a, b) == key[start]  # each pair counts in one bucket only
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
        some = (links > 0) | (least != ids)
        return pa.table({"id": ids[some], "links": links[some], "least": least[some]})

    return compare


def _parts(members: DataFrame) -> DataFrame:
    """Block pairs of all buckets with two members or more, dealt into parts of about ``TASK_MEMBERS`` rows."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    sizes = saved(sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK)))
    rows = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    part = F.pmod(F.xxhash64("key", "i", "j"), F.lit(1 + rows // TASK_MEMBERS))
    return block_pairs(members.join(sizes.drop("n"), "key")).withColumn("part", part)


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``, and group what links connect.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is the vector's
    own).  Every link is confirmed in double precision; hashing finds nearly all pairs, not surely
    all.  Null and zero vectors, and those with null or non-finite components, have no links.  Rows
    that share an id count as one vector, the greatest.
    """
    usable = F.exists(vector, lambda x: x != 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.when(usable, F.col(vector)).alias("vector"))
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    known = rows.where("vector is not null").groupBy("id").agg(F.max("vector").alias("vector")).withColumn("digest", digest)
    classes = known.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    dimension, n_classes = classes.agg(F.max(F.size("vector")), F.count("*")).first()
    dimension = dimension or 1
    hashes = hashes_for(n_classes, dimension)

    @pandas_udf("array<long>")
    def keys_of(column):
        import pandas as pd

        return pd.Series([*bucket_keys(_matrix(column, dimension), hashes)], dtype=object)

    members = classes.select("id", F.explode(F.array_distinct(keys_of("vector"))).alias("key"))
    dealt = _parts(members).join(classes.drop("digest"), "id")
    found = saved(dealt.groupBy("part").applyInArrow(_compare(dimension, hashes, least_cosine), "id long, links long, least long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    grouped = components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    linked = classes.drop("vector").join(counts.join(grouped, "id", "left"), "id", "left").select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    return (
        rows.select("id")
        .join(known.select("id", "digest").join(linked, "digest").drop("digest"), "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.expr("id = component_id"))
    )
