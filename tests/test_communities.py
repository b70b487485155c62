"""Groups of hashtags against planted groups and against greedy merging."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from postpulse.operators.communities import communities, tag_links


def modularity(links, group):
    total = sum(links.values())
    inside = sum(w for (a, b), w in links.items() if group[a] == group[b])
    held = Counter()
    for pair, w in links.items():
        for tag in pair:
            held[group[tag]] += w
    return inside / total - sum((d / (2 * total)) ** 2 for d in held.values())


def greedy_groups(links):
    """Tags start alone; the two groups whose merger raises modularity most are merged, while any does."""
    group = {tag: tag for pair in links for tag in pair}
    while True:
        joined = {pair: {t: pair[0] if g == pair[1] else g for t, g in group.items()} for pair in combinations(sorted(set(group.values())), 2)}
        best = max(joined.values(), key=lambda g: modularity(links, g), default=group)
        if modularity(links, best) <= modularity(links, group) + 1e-12:
            return group
        group = best


def brute_links(posts):
    return Counter(pair for tags in posts if tags for pair in combinations(sorted(tags), 2))


def test_planted_groups_are_found(spark, scratch):
    chance = random.Random(3)
    planted = {"art": "abcde", "bio": "fghij", "car": "klmno"}
    posts = [chance.sample([name, *tags], 3) for name, tags in planted.items() for _ in range(60)]
    posts += [["a", "f"], ["g", "l"], ["lone"], [], None]  # links between groups, and posts without any
    table = spark.createDataFrame([(p,) for p in posts], "tags array<string>")
    links = tag_links(table)
    assert {(r.a, r.b): r.weight for r in links.collect()} == brute_links(posts)
    found = {r.tag: r.community for r in communities(links, f"{scratch}/steps", searches=4).collect()}
    assert found == {tag: tags[0] if tags[0] < name else name for name, tags in planted.items() for tag in [name, *tags]}


def test_groups_are_as_good_as_greedy_ones(spark, scratch):
    chance = random.Random(5)
    # one tag is on a third of all posts, and the rest have no clear groups
    posts = [{chance.choice("abcdefghijklmnopqr") for _ in range(3)} | ({"hot"} if i % 3 == 0 else set()) for i in range(60)]
    table = spark.createDataFrame([(sorted(p),) for p in posts], "tags array<string>")
    found = {r.tag: r.community for r in communities(tag_links(table), f"{scratch}/steps").collect()}
    links = brute_links(posts)
    assert set(found) == {tag for pair in links for tag in pair}
    assert all(name == min(t for t, g in found.items() if g == name) for name in found.values())
    assert modularity(links, found) >= 0.95 * modularity(links, greedy_groups(links))


def test_no_links_no_groups(spark, scratch):
    table = spark.createDataFrame([(["a"],), (None,)], "tags array<string>")
    assert communities(tag_links(table), f"{scratch}/steps").count() == 0
