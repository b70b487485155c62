"""Periodic runs and common prefixes against brute force on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from made_up import ODD_TEXTS
from postpulse.llm.common_prefixes import BLOCK, COVER, CommonPrefixes
from postpulse.llm.periodic_runs import collapse_runs, find_runs
from postpulse.llm.word_hashes import hash_words


def runs_by_brute_force(words, least=6, repeats=4):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i - start + p >= max(least, repeats * p):
                found.setdefault((start, i - start + p), p)
            i = max(i, start + 1)
    return sorted((start, p, length) for (start, length), p in found.items())


def made_up_texts(chance):
    for _ in range(chance.randint(1, 6)):
        n = chance.randint(0, chance.choice([5, 40, 300]))
        letters = chance.choice(["a", "ab", "abcdefgh"])
        words = [chance.choice(letters) for _ in range(n)]
        if n and chance.random() < 0.7:  # a stretch that repeats to the end
            a = chance.randrange(n)
            p = 1 + (n - a) // chance.randint(3, 10)
            words = [words[i if i < a else a + (i - a) % p] for i in range(n)]
        yield words


def test_cover_reaches_every_distance():
    assert {(a - b) % BLOCK for a in COVER for b in COVER} == set(range(BLOCK))


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_brute_force(seed):
    texts = list(made_up_texts(random.Random(seed)))
    text, *run = find_runs(hash_words(pa.array([" ".join(t) for t in texts])))
    found = [[] for _ in texts]
    for owner, start, length, period in zip(text, *run):
        found[owner].append((start, period, length))
    assert found == [runs_by_brute_force(t) for t in texts]


def test_other_limits():
    words = "x a b a b a c c c".split()
    text, *run = find_runs(hash_words(pa.array([" ".join(words)])), least=3, repeats=2)
    assert [tuple(map(int, r)) for r in zip(*run)] == [(1, 5, 2), (6, 3, 1)]


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_common_prefixes_equal_brute_force(letters):
    chance = random.Random(len(letters))
    words = [chance.choice(letters) for _ in range(150)] * 2
    pairs = [(i, j) for i in range(0, 300, 7) for j in range(300) if i != j]
    i, j = np.array(pairs).T
    found = CommonPrefixes(hash_words(pa.array([" ".join(words)])).hashes)(i, j)
    for a, b, n in zip(i, j, found):
        a, b = min(a, b), max(a, b)
        assert words[a : a + n] == words[b : b + n] and (b + n == 300 or words[a + n] != words[b + n])


def test_one_word_repeated_very_often():
    text, *run = find_runs(hash_words(pa.array(["no " * 300_000 + "yes"])))
    assert [tuple(map(int, r)) for r in zip(*run)] == [(0, 300_000, 1)]


def test_collapsed_texts(docs_of):
    texts = ["so  it\ngoes on on on on on on and on", "a b  c", "on on on on on", *ODD_TEXTS]
    found = {r.row.doc_id: r for r in collapse_runs(docs_of(enumerate(texts))).collect()}
    assert [tuple(r) for r in found[0].runs] == [(3, 6, 1)] and found[0].collapsed == "so it goes on and on"
    assert all(found[i].runs == [] and found[i].collapsed == (t or "") for i, t in enumerate(texts) if i)
    assert found[0].n_words == 11 and found[3].n_words == 0 and found[1].row.n_words == 7
    assert collapse_runs(docs_of([])).count() == 0
    spaced = collapse_runs(docs_of([(1, "a b  c"), (1, "a b  c"), (None, None)]), one_space=True)
    assert sorted(r.collapsed for r in spaced.collect()) == ["", "a b c", "a b c"]
