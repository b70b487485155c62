"""Shards against the laws they promise: equal sizes, gapless slots, and the table's mixture in each."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from postpulse.llm.queries import mixed_shards
from postpulse.llm.sharding import interleave


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, shard int, hash string, n int")


def _found(df):
    return [(r.row.doc_id, r.row.source, r.shard, r.slot) for r in df.collect()]


# a source with most rows, one as large as the number of shards, single rows, and rows without a source
ROWS = [(i, "large" if i < 700 else "small" if i < 716 else None if i < 790 else f"single {i}", 5, "h", 1) for i in range(1003)]


@pytest.fixture(scope="module")
def dealt(spark):
    return _found(interleave(_table(spark, ROWS), n_shards=16))


def test_every_row_once_and_slots_without_gaps(dealt):
    assert sorted(d for d, *_ in dealt) == list(range(1003))
    slots = defaultdict(list)
    for _, _, shard, slot in dealt:
        slots[shard].append(slot)
    assert sorted(slots) == list(range(16))
    assert {len(s) for s in slots.values()} == {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_every_shard_has_the_mixture(dealt):
    held = Counter((source if source in ("large", "small", None) else "single", shard) for _, source, shard, _ in dealt)
    for shard in range(16):
        assert abs(held["large", shard] - 700 / 16) <= 6  # the single sources fall by chance and shift the cuts
        assert abs(held["small", shard] - 1) <= 1
        assert abs(held[None, shard] - 74 / 16) <= 2
        assert held["single", shard] > 2


def test_two_sources_match_to_the_row(spark):
    rows = [(i, "a" if i % 4 else "b", 0, "", 0) for i in range(1600)]
    held = Counter((source, shard) for _, source, shard, _ in _found(interleave(_table(spark, rows), n_shards=8)))
    assert all(abs(held["a", s] - 150) <= 1 and abs(held["b", s] - 50) <= 1 for s in range(8))


def test_rows_are_shuffled_alike_on_any_partitioning(spark, dealt):
    again = _found(interleave(_table(spark, ROWS[::-1]).repartition(7), n_shards=16))
    assert sorted(again, key=str) == sorted(dealt, key=str)
    other = _found(interleave(_table(spark, ROWS), n_shards=16, seed=1))
    assert sorted(other, key=str) != sorted(dealt, key=str)
    first = [d for d, source, shard, slot in sorted(dealt, key=lambda r: r[2:]) if source == "large"]
    assert first != sorted(first)


def test_empty_tables_repeated_rows_and_few_rows(spark):
    assert _found(interleave(_table(spark, []))) == []
    repeated = _found(interleave(_table(spark, [(1, "a", 0, "", 0)] * 40 + [(None, None, None, None, None)] * 8), n_shards=4))
    assert Counter(shard for *_, shard, _ in repeated) == {0: 12, 1: 12, 2: 12, 3: 12}
    assert len({(shard, slot) for *_, shard, slot in repeated}) == 48
    few = _found(interleave(_table(spark, ROWS[:3]), n_shards=16))
    assert len({shard for *_, shard, _ in few}) == 3


def test_query_gives_sizes_and_checksums_of_texts(spark, scratch):
    rows = [(1, "día", "x"), (2, None, "x"), (3, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in mixed_shards(spark, scratch).collect()}
    assert {i: r["size"] for i, r in found.items()} == {1: 5, 2: 1, 3: 1}
    assert {i: r.text_crc32 for i, r in found.items()} == {1: zlib.crc32("día".encode()), 2: 0, 3: 0}
    assert {(r.law, r.grown_shard) for r in found.values()} == {("rows", None)}
