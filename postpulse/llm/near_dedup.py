"""Groups of near-duplicate documents by min-max MinHash and exact confirmation.

Documents with equal shingle sets are one class from the start.  One document of each class gets band
keys; classes that share a key are compared on their full shingle sets, so a link is never a guess.
Large buckets are compared block by block, and each comparison returns only as many links as it takes
to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.blocks import block_pairs
from postpulse.llm.bpe import binary_array
from postpulse.llm.components import components
from postpulse.llm.frames import saved
from postpulse.llm.minhash import shingle_sets, signatures
from postpulse.llm.word_hashes import slices

# classes of a bucket compared with each other at a time, and the bytes of their texts
BLOCK, BLOCK_BYTES = 1000, 16 << 20


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Set size, text size, set digest and band keys of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = shingle_sets(part["text"], width)
                sizes = np.diff(bounds)
                digest, keys = signatures(hashes, bounds)
                filled = np.r_[0, np.cumsum(sizes > 0)]
                flat = pa.array(keys.ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array((filled * keys.shape[1]).astype(np.int32)), flat)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(sizes, pa.int64()), part["n_bytes"], binary_array(digest, filled * 16), lists],
                    names=["id", "n_shingles", "n_bytes", "digest", "keys"],
                )

    sized = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(sign, "id long, n_shingles long, n_bytes long, digest binary, keys array<long>")


def _buckets(classes: DataFrame) -> DataFrame:
    """Members of every bucket with two classes or more; buckets of equal members are kept once."""
    members = classes.select("id", "n_bytes", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"), F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("least")
    )
    chosen = sizes.where("n > 1").groupBy("n", "n_bytes", "who", "least").agg(F.min("key").alias("key"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.least("n", F.ceil(F.col("n_bytes") / BLOCK_BYTES)))
    return members.select("id", "key").join(chosen.select("key", blocks.alias("blocks")), "key")


def linking_forest(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity reaches ``percent``, one less than each group has.

    Every pair is compared exactly, except those that earlier links connect.
    """
    sizes = np.diff(bounds)
    order = np.argsort(sizes, kind="stable")
    ascending = sizes[order]
    code = np.unique(hashes, return_inverse=True)[1]
    has = np.zeros(len(code) + 1, np.int32)
    group = np.arange(len(sizes))
    found = []
    for place, x in enumerate(order[1:], 1):
        least = np.searchsorted(ascending, -(-percent * sizes[x] // 100))
        others = order[least:place]
        own = code[bounds[x] : bounds[x + 1]]
        has[own] = 1
        while len(others := others[group[others] != group[x]]):
            at, others = others[:64], others[64:]
            lengths = sizes[at]
            ends = np.cumsum(lengths)
            elements = code[np.repeat(bounds[at] - ends + lengths, lengths) + np.arange(ends[-1])]
            shared = np.add.reduceat(has[elements], ends - lengths)
            for y in at[100 * shared >= percent * (sizes[x] + lengths - shared)]:
                if group[y] != group[x]:
                    found.append((int(x), int(y)))
                    group[group == group[y]] = group[x]
        has[own] = 0
    return found


def _compare(width: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        hashes, bounds = shingle_sets(table["text"].combine_chunks(), width)
        some = np.diff(bounds) > 0
        ids = table["id"].to_numpy()[some]
        links = np.array(linking_forest(hashes, np.r_[bounds[:-1][some], bounds[-1]], percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return compare


def _same_id(filled: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of different texts that share an id."""
    first = F.min("digest").over(Window.partitionBy("id"))
    pairs = filled.select("digest", first.alias("first")).where("digest <> first").distinct()
    a = classes.select("digest", F.col("id").alias("a"))
    b = classes.select(F.col("digest").alias("first"), F.col("id").alias("b"))
    return pairs.join(a, "digest").join(b, "first").select("a", "b")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Shingles are runs of ``width`` words in lower case (A-Z).  Returns one row per input row: ``id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that
    is the document's own).  A text of fewer words is one shingle; a null, empty or blank text has
    none and is linked with nothing.  Texts that share an id count as one document.  ``id`` must be an
    integer column without nulls.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = saved(_signed(texts, width))
    alike = signed.where("n_shingles > 0").groupBy("digest")
    classes = saved(alike.agg(F.min("id").alias("id"), F.max("n_bytes").alias("n_bytes"), F.first("keys").alias("keys")))
    tasks = block_pairs(_buckets(classes)).select("id", F.xxhash64("key", "i", "j").alias("task"))
    links = tasks.join(texts, "id").groupBy("task").applyInArrow(_compare(width, percent), "a long, b long")
    filled = signed.where("n_shingles > 0").select("id", "n_shingles", "digest")
    # groups are sought among classes, so that copies add no links
    grouped = components(links.union(_same_id(filled, classes))).withColumnRenamed("node", "id")
    of_class = classes.select("id", "digest").join(grouped, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    blank = signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    found = filled.join(of_class, "digest").select(blank.columns).union(blank)
    return found.withColumn("kept", F.expr("id = component_id"))
