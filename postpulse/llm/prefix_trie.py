"""What conversations have in common from their first turn on, as a trie of all shared beginnings.

Equal conversations are counted as one.  The rest are dealt by ranges of their turns, and each task builds
a ternary search tree of its range.  Most nodes lie in one range and are final there.  Nodes that the next
range may hold too lie on the paths of the first and last conversations of a range; only these are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.frames import saved
from postpulse.llm.ternary_tree import TernaryTree, medians_first

# bytes of a turn in a path: the digest of role and text, then the text's length
DIGEST, TURN = 16, 20
# turns that decide the range of a conversation; a hash decides where they are equal
HEAD = 8 * TURN
# ids of conversations that may share an array
ID_BLOCK = 1024

_SCHEMA = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
    "first_ended long, shard long, chars long, key string, parent_key string, path long"
)


class Trie(NamedTuple):
    nodes: DataFrame
    ended: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as one binary value, ``TURN`` bytes a turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.concat(F.md5(content), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("begin"), turn.alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("t"))
    path = F.unhex(F.array_join(F.transform(ordered, lambda t: t.id), ""))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of one range: final nodes, and a row for each step of the paths that other ranges may share."""
    rows = sorted((path, n, first) for b in batches for path, n, first in zip(*(b[c].to_pylist() for c in ("path", "n", "first"))))
    if not rows:
        return
    cut = [[path[i : i + TURN] for i in range(0, len(path), TURN)] for path, *_ in rows]
    turns = sorted({turn for path in cut for turn in path})
    number = {turn: i for i, turn in enumerate(turns)}
    tree = TernaryTree()
    last = [0] * len(rows)
    for i in medians_first(len(rows)):
        last[i] = tree.insert([number[turn] for turn in cut[i]])

    size = len(tree.item)
    chars = [0, *(int.from_bytes(turns[item][DIGEST:], "big") for item in tree.item[1:])]
    depth, members, children, leaves, saved_chars = ([0] * size for _ in range(5))
    least, ended, key = [None] * size, [None] * size, [None] * size
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    steps = []
    heads = {rows[0][0][:HEAD], rows[-1][0][:HEAD]}
    for (path, n, first), node, own in zip(rows, last, cut):
        members[node], least[node], ended[node] = n, first, first
        if path[:HEAD] in heads:
            digest, before = hashlib.md5(), None
            for at, turn in zip(tree.path(node), [b"", *own]):
                digest.update(turn)
                steps.append((at, before, first, key[at] is None))
                before = key[at] = digest.hexdigest()
    # a node comes after its parent, so this meets all that lies below a node before the node itself
    for node in range(size - 1, 0, -1):
        up = tree.parent[node]
        members[up] += members[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        if key[node] is None:
            leaves[node] = leaves[node] or 1
            saved_chars[node] += (members[node] - 1) * chars[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved_chars[up] += saved_chars[node]

    shard = min(first for *_, first in rows)
    schema = pa.schema(
        [(c, pa.int32() if c == "depth" else pa.string() if "key" in c else pa.int64()) for c in (f.split()[0] for f in _SCHEMA.split(", "))]
    )

    def final() -> Iterator[tuple]:
        for i in range(1, size):
            if key[i] is None:
                up = tree.parent[i]
                above = (None, key[up]) if key[up] else (least[up], None)
                yield least[i], depth[i], above[0], members[i], children[i], leaves[i], saved_chars[i], ended[i], shard, None, None, above[1], None

    def shared() -> Iterator[tuple]:
        for i, before, path, first in steps:
            own = (members[i], children[i], leaves[i], saved_chars[i], ended[i]) if first else (0, 0, 0, 0, None)
            yield least[i] if first else None, depth[i], None, *own, shard, chars[i], key[i], before, path

    for found in (final(), shared()):
        while part := [row for row, _ in zip(found, range(10_000))]:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _merged(steps: DataFrame) -> DataFrame:
    """The nodes of the paths that ranges may share, each once, with sums over all that lies below."""
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    least = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent_key", "first_ended", "chars", "path")]
    nodes = saved(steps.groupBy("key").agg(*total, *least))
    below = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("below"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("below", F.lit(0))).drop("below")
    # each node belongs to one path through it, so that running sums along paths count it once
    own = nodes.select(
        "path",
        "depth",
        F.expr("n_leaves + int(n_children = 0)").alias("leaves"),
        F.expr("saved_chars + (n_convs - 1) * chars").alias("saved"),
    )
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    along = steps.select("key", "path", "depth").join(own, ["path", "depth"], "left")
    along = along.select("key", *[F.sum(F.coalesce(c, F.lit(0))).over(upwards).alias(c) for c in ("leaves", "saved")])
    sums = along.groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars"))
    above = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return saved(nodes.drop("n_leaves", "saved_chars").join(sums, "key").join(above, "parent_key", "left"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = 500_000) -> Trie:
    """The trie of all conversations: a node for each different sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered by
    ``turn``, a null first, then by role and text; every row counts, also a repeated one.  Turns are equal if role
    and text are; null reads as empty.  Turns without a ``conv_id`` are left out.  ``conversations`` may name further
    ``conv_id``s that have no turns.

    ``nodes`` has a row per node.  ``conv_id`` is the smallest conversation that begins with the node's turns, and
    with ``depth``, the number of these turns, tells nodes apart; ``parent_conv_id`` is that of the node one turn
    shorter.  ``n_convs`` conversations begin so.  ``n_children`` nodes follow, ``n_leaves`` is the number of nodes
    below (or the node itself) that nothing follows, and ``saved_chars`` the text that needs no second reading if
    conversations share what they have in common from this node's last turn on.  ``first_ended`` is the
    smallest conversation that has no further turns, or null.

    ``ended`` lists all conversations by where they end: arrays ``conv_ids`` of up to 1024 ascending ids,
    each range of ids in an array of its own, with the node's ``first_ended``.

    No conversations give no nodes.  A task holds a range of about ``range_turns`` turns of different
    conversations, and each conversation whole, at 20 bytes a turn.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ended = saved(_paths(turns, conversations).groupBy("path", block).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids")))
    different = ended.groupBy("path").agg(F.sum(F.size("conv_ids")).alias("n"), F.min(F.col("conv_ids")[0]).alias("first"))
    n_turns = ended.agg(F.sum(F.length("path") / TURN + 1)).first()[0] or 0
    n_ranges = int(max(n_turns // range_turns, min(n_turns // 5_000, 64))) + 1
    ranges = different.repartitionByRange(n_ranges, F.substring("path", 1, HEAD), F.xxhash64("path"))
    found = saved(ranges.mapInArrow(_grow, _SCHEMA))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "first_ended"]
    steps, final = found.where("key is not null"), found.where("key is null")
    merged = _merged(steps)
    # by range and key, as most nodes may follow the same one
    above = steps.where("conv_id is not null").select("shard", "key").join(merged.select("key", "conv_id"), "key")
    above = above.select("shard", F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    hanging = final.where("parent_key is not null").drop("parent_conv_id").join(above, ["shard", "parent_key"])
    nodes = final.where("parent_key is null").select(columns)
    nodes = nodes.unionByName(hanging.withColumnRenamed("above", "parent_conv_id").select(columns)).unionByName(merged.select(columns))
    first = F.min(F.col("conv_ids")[0]).over(Window.partitionBy("path"))
    return Trie(nodes, ended.select(first.alias("first_ended"), "conv_ids"))
