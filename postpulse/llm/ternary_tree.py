"""A ternary search tree over sequences of numbers, kept in flat lists."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator


def medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle of every range before its halves."""
    ranges = deque([(0, n)])
    while ranges:
        a, b = ranges.popleft()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(a, middle), (middle + 1, b)]


class TernaryTree:
    """Node 0 is the empty sequence.  Every other node adds the number ``item`` to its ``parent``'s sequence.

    The nodes that continue a sequence form a binary search tree, which hangs on ``down``.  It is balanced if
    sorted sequences are inserted medians first.  A node's number is greater than its parent's.
    """

    def __init__(self) -> None:
        self.item, self.parent = [-1], [-1]
        self.down, self.less, self.greater = [0], [0], [0]  # 0: none

    def _added(self, item: int, parent: int) -> int:
        for column, value in ((self.item, item), (self.parent, parent), (self.down, 0), (self.less, 0), (self.greater, 0)):
            column.append(value)
        return len(self.item) - 1

    def insert(self, sequence: list[int]) -> int:
        """The node of ``sequence``, which is added with all its prefixes where they are missing."""
        node = 0
        for item in sequence:
            links, at = self.down, node
            while links[at]:
                at = links[at]
                if self.item[at] == item:
                    break
                links = self.less if item < self.item[at] else self.greater
            else:
                links[at] = self._added(item, node)
                at = links[at]
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]
