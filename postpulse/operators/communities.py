"""Groups of hashtags that are used together.

Tags are linked by the posts that have both.  A grouping is good if far more of
the links lie inside its groups than chance would give; its modularity measures
this.  Tags start alone and move to the neighbouring group that raises modularity
most.  The groups then become the nodes of a smaller graph, and the search goes on
there until no group joins another.

All tags move at the same time, so two that want to join each other would swap for
ever.  A chance order of the groups prevents this: a tag only moves up that order,
which is drawn anew for each round.  Several searches with different orders run side
by side, in the same jobs, and the best one counts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEARCHES = 8
ROUNDS = 14  # at most, before groups become nodes; what is left to move then moves as a group


def tag_links(posts: DataFrame) -> DataFrame:
    """Pairs of tags with the number of posts that have both: ``a``, ``b`` (``a`` < ``b``) and ``weight``.

    ``posts`` has ``tags``, an array without repeats.
    """
    ordered = posts.select(F.array_sort("tags").alias("tags")).where("size(tags) > 1")
    first = ordered.select("tags", F.posexplode("tags").alias("i", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(tags, i + 2, size(tags))")).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("weight"))


def _moved(nodes: DataFrame, links: DataFrame, total: int, turn: int) -> DataFrame:
    """``nodes`` after one round of moves; ``restless`` marks those that wanted to move."""
    totals = nodes.groupBy("search", "community").agg(F.sum("degree").alias("held"))
    own = nodes.select("search", "node", F.col("community").alias("own"), "degree")
    ends = nodes.select("search", F.col("node").alias("b"), "community")
    near = links.join(ends, ["search", "b"]).select("search", F.col("a").alias("node"), "community", "weight")
    alone = nodes.select("search", "node", "community", F.lit(0).cast("bigint").alias("weight"))
    near = near.union(alone).groupBy("search", "node", "community").agg(F.sum("weight").alias("weight"))

    stays = F.col("community") == F.col("own")
    others = F.col("held") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree").cast("double") * others / total
    rated = near.join(totals, ["search", "community"]).join(own, ["search", "node"]).withColumn("gain", gain)
    best = rated.groupBy("search", "node").agg(
        F.first("own").alias("own"),
        F.first("degree").alias("degree"),
        F.max(F.when(stays, F.col("gain"))).alias("now"),
        F.max(F.struct("gain", "community")).alias("best"),
    )

    def place(group):
        return F.xxhash64("search", F.lit(turn), group)

    restless = F.col("best.gain") > F.col("now") + 1e-9
    moves = restless & (place("own") < place("best.community"))
    community = F.when(moves, F.col("best.community")).otherwise(F.col("own"))
    return best.select("search", "node", community.alias("community"), "degree", restless.alias("restless"))


def communities(links: DataFrame, table_dir: str, searches: int = SEARCHES) -> DataFrame:
    """The group of every linked tag: ``tag`` and ``community``, the group's first tag in code point order.

    ``links`` is that of :func:`tag_links`.  Every round is written as a table below
    ``table_dir``, so plans stay short, and only counts and sums come to the driver.
    The same links give the same groups.
    """
    steps = count()

    def stored(table: DataFrame) -> DataFrame:
        path = f"{table_dir}/step-{next(steps)}"
        table.write.parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    both_ways = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    search = F.explode(F.sequence(F.lit(1), F.lit(searches))).alias("search")
    links = stored(links.select(both_ways, "weight").select(search, "a", "b", "weight"))
    nodes = stored(links.groupBy("search", F.col("a").alias("node")).agg(F.sum("weight").alias("degree")))
    members = nodes.select("search", F.col("node").alias("tag"), F.col("node").alias("community"))
    total = nodes.where("search = 1").agg(F.sum("degree")).first()[0] or 1
    turn, before, left = 0, None, nodes.count()
    while left != before:
        placed = nodes.withColumn("community", F.col("node"))
        for _ in range(ROUNDS):
            turn += 1
            placed = stored(_moved(placed, links, total, turn))
            if placed.where("restless").isEmpty():
                break
        group = placed.select("search", "node", "community")
        of_a, of_b = (group.select("search", F.col("node").alias(end), F.col("community").alias(f"to_{end}")) for end in "ab")
        joined = links.join(of_a, ["search", "a"]).join(of_b, ["search", "b"]).where("to_a <> to_b")
        merged = joined.groupBy("search", F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = stored(merged.agg(F.sum("weight").alias("weight")))
        nodes = stored(placed.groupBy("search", F.col("community").alias("node")).agg(F.sum("degree").alias("degree")))
        moved = members.withColumnRenamed("community", "node").join(group, ["search", "node"])
        members = stored(moved.select("search", "tag", "community"))
        before, left = left, nodes.count()

    # modularity is 1 - links between groups - links inside groups by chance
    between = links.select("search", (F.col("weight") / total).alias("lost"))
    chance = nodes.select("search", F.pow(F.col("degree") / total, 2).alias("lost"))
    best = between.union(chance).groupBy("search").agg(F.sum("lost").alias("lost")).orderBy(F.round("lost", 9), "search").first()
    found = members.where(F.col("search") == (best["search"] if best else 0))
    names = found.groupBy("community").agg(F.min("tag").alias("name"))
    return found.join(names, "community").select("tag", F.col("name").alias("community"))
