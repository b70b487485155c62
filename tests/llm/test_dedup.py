"""Duplicate removal against brute force: repeated passages, near copies, near vectors, components."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_near_copies
from made_up import ODD_TEXTS, made_up_words
from postpulse.llm import embedding_dedup, near_dedup
from postpulse.llm.components import components
from postpulse.llm.blocks import block_pairs
from postpulse.llm.embedding_dedup import near_vectors
from postpulse.llm.near_dedup import near_duplicates
from postpulse.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_by_brute_force(texts, width):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for own in words:
        keep = [True] * len(own)
        for i in range(len(own) - width + 1):
            if seen[tuple(own[i : i + width])] > 1:
                keep[i : i + width] = [False] * width
        out.append([w for w, k in zip(own, keep) if k])
    return words, out


@pytest.mark.parametrize("width", [5, 8])
def test_repeated_passages(docs_of, width):
    shared = made_up_words(1, 30)
    texts = [*ODD_TEXTS, " ".join(shared), " ".join(shared)]
    for i in range(40):
        own = made_up_words(10 + i, 25)
        a = i % 20
        own[a:a] = shared[a : a + width - 1 + i % 3]  # one word short of a passage, exact, one longer
        texts.append("\n".join(own))
    texts.append("same words " * 12)  # repeats itself
    found = remove_repeated_passages(docs_of(enumerate(texts)), width=width, chunk_chars=900)
    rows = {r.row.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, (words, kept) in enumerate(zip(*kept_by_brute_force(texts, width))):
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(words) - len(kept))
        assert WORD.findall(rows[i].kept_text) == kept
        assert rows[i].row.n_words == 7


def test_repeated_passages_of_empty_table(docs_of):
    assert remove_repeated_passages(docs_of([])).count() == 0


def shingles(text, width):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def groups_by_brute_force(ids, linked):
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and linked(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [1000, 7])  # the small block splits the buckets
def test_near_copies(docs_of, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    chance = random.Random(3)
    texts = [*ODD_TEXTS, "one two", "ONE  two"]
    for seed in range(4):
        base = made_up_words(seed, 120)
        for copy in range(12):
            own = list(base)
            for _ in range(copy // 2):
                own[chance.randrange(120)] = "changed"
            texts.append(" ".join(own))
    sets = [shingles(t, 4) for t in texts]

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common > 0 and 100 * common >= 80 * len(sets[a] | sets[b])

    want = groups_by_brute_force(range(len(texts)), linked)
    found = near_duplicates(docs_of(enumerate(texts)), width=4).collect()
    assert {r.id: r.component_id for r in found} == want
    assert {r.id: r.n_shingles for r in found} == dict(enumerate(map(len, sets)))
    assert all(r.kept == (r.id == r.component_id) for r in found)


def test_tasks_are_bounded_by_text_size(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 20_000)
    classes = spark.createDataFrame([(i, 5_000, [1, 2]) for i in range(40)], "id long, n_bytes long, keys array<long>")
    tasks = block_pairs(near_dedup._buckets(classes)).groupBy("key", "i", "j").count().collect()
    assert max(r["count"] for r in tasks) * 5_000 < 100_000


def test_near_copies_in_blocks_of_few_bytes(docs_of, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 2_000)
    words = made_up_words(8, 200)
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(0, 200, 10)]
    assert {r.component_id for r in near_duplicates(docs_of(enumerate(texts))).collect()} == {0}


def test_documents_without_an_id_of_their_own_stay(spark, docs_of):
    a, b, c, d = (" ".join(made_up_words(seed, 60)) for seed in range(20, 24))
    rows = [(1, a), (1, a), (1, b), (2, c), (None, d), (None, d), (None, c)]
    for some in (rows, [r for r in rows if r != (1, b)]):
        docs = docs_of(some).selectExpr("*", "5 as first", "'k' as _key", "6 as key")  # names that the stage uses too
        kept = keep_one_of_near_copies(spark, docs, "")
        assert kept.columns == docs.columns and {tuple(r) for r in kept.select("first", "_key", "key").collect()} == {(5, "k", 6)}
        assert Counter(map(tuple, kept.select("doc_id", "text").collect())) == Counter(set(some) - {(None, c)})


def test_near_copies_beside_blank_texts(docs_of):
    long = " ".join(made_up_words(30, 400_000))  # over the size that is hashed at a time
    for texts in ([None] * 5, [" ", long, None, long, ""]):
        found = {r.id: r for r in near_duplicates(docs_of(enumerate(texts)).coalesce(1)).collect()}
        copies = [i for i, t in enumerate(texts) if t == long]
        assert {i: r.component_id for i, r in found.items()} == {i: copies[0] if i in copies else i for i in range(5)}
        assert all((r.n_shingles > 0) == (i in copies) for i, r in found.items())


def test_texts_that_share_an_id_are_one_document(docs_of):
    a, b, c = (" ".join(made_up_words(seed, 60)) for seed in range(40, 43))
    rows = [(1, a), (5, a), (5, b), (7, b), (7, None), (8, c), (5, b)]
    found = near_duplicates(docs_of(rows)).collect()
    assert sorted((r.id, r.component_id, r.n_shingles > 0) for r in found) == [
        (1, 1, True), (5, 1, True), (5, 1, True), (5, 1, True), (7, 1, True), (7, 7, False), (8, 8, True)
    ]


def test_near_copies_of_empty_table(docs_of):
    assert near_duplicates(docs_of([])).count() == 0


@pytest.mark.parametrize("hashes", [2, 3])
def test_buckets_shared_by_near_vectors(hashes):
    chance = np.random.default_rng(1)
    one, other = chance.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    near = 0.9 * one + np.sqrt(1 - 0.81) * other / np.linalg.norm(other, axis=1, keepdims=True)  # cosine 0.9
    keys, near_keys = (embedding_dedup.bucket_keys(v, hashes) for v in (one, near))
    assert (keys[:, :, None] == near_keys[:, None]).any(axis=(1, 2)).mean() >= 0.95


def test_more_rows_get_more_buckets():
    assert [embedding_dedup.hashes_for(n, 64) for n in (0, 10**6, 10**8)] == [2, 2, 3]


@pytest.mark.parametrize("block, hashes", [(1000, 2), (5, 3)])
def test_near_vectors(spark, monkeypatch, block, hashes):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "hashes_for", lambda rows, dimension: hashes)
    chance = np.random.default_rng(5)
    base = chance.normal(size=(6, 48))
    rows = [base[i % 6] * (1 + i) + chance.normal(size=48) * 0.1 * (1 + i) for i in range(60)]
    usable = [r.tolist() for r in rows] + [rows[0].tolist()] + [rows[1].tolist()] * 12
    n = len(usable)
    vectors = usable + [None, [0.0] * 48, [float("nan")] * 48, [None] * 48, [float("inf")] + [1.0] * 47, []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in usable])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = groups_by_brute_force(range(len(vectors)), lambda a, b: b < n and near[a, b])
    found = {r.id: r for r in near_vectors(table).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert [found[i].n_links for i in range(len(vectors))] == [*near.sum(axis=1), *[0] * 6]
    assert near_vectors(table.limit(0)).count() == 0


def test_parts_count_every_row_of_a_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 2)
    monkeypatch.setattr(embedding_dedup, "TASK_MEMBERS", 100)
    members = spark.range(200).selectExpr("id", "5L as key")
    sizes = [r["count"] for r in embedding_dedup._parts(members).groupBy("part").count().collect()]
    assert sum(sizes) == 200 * 100 and sum(sizes) / len(sizes) < 150


def test_components(spark):
    path = [(i, i + 1) for i in range(20)]
    links = spark.createDataFrame([*path, (30, 31), (31, 30), (31, 32), (40, 40), (99, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert {i: c for i, c in found.items() if i != c} == {**{i: 0 for i in range(1, 21)}, 99: 0, 31: 30, 32: 30}
