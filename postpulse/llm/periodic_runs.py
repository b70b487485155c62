"""Stretches of text that repeat the same words over and over, found exactly and collapsed.

For every period p, words on a grid of about 3 p are compared with those p further on.  A run of four periods
can't slip through this grid, and all grids together have about n log n places for n words.  From each hit,
common prefixes in both directions give the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.common_prefixes import CommonPrefixes
from postpulse.llm.frames import text_rows
from postpulse.llm.word_hashes import Words, hash_words, mix, slices

# places compared at a time, words that must agree there, and places then extended to runs at a time
PLACES, PROBE, HITS = 1 << 20, 4, 1 << 14


def _hits(words: np.ndarray, starts: np.ndarray, counts: np.ndarray, least: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which every run of the texts is met at least once."""
    most = np.where(counts >= least, counts // repeats, 0)
    text = np.repeat(np.arange(len(counts)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    same = np.maximum(least, repeats * period) - period  # words of a run that equal the one a period on
    probe = min(PROBE, same.min(initial=PROBE))
    step = same - probe + 1
    places = (counts[text] - period - probe) // step + 1
    ends = np.cumsum(places)
    a = 0
    while a < len(text):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - places[a] + PLACES, "right")))
        own = np.repeat(np.arange(a, b), places[a:b])
        x = starts[text[own]] + step[own] * (np.arange(len(own)) - (ends[own] - places[own] - ends[a] + places[a]))
        y = x + period[own]
        for ahead in range(probe):
            equal = words[x + ahead] == words[y + ahead]
            x, y = x[equal], y[equal]
        yield x, y - x
        a = b


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Each run once, with its smallest period; it is also met at multiples of this."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _within(runs: np.ndarray, x: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which places repeat, at a multiple of its period, a run that is found already."""
    if not len(runs):
        return np.zeros(len(x), bool)
    start, length, own = runs[np.searchsorted(runs[:, 0], x, "right") - 1].T
    return (start <= x) & (x + period <= start + length) & (period % own == 0)


def find_runs(words: Words, least: int = 6, repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of several texts: text, first word in it, length and period, by text, first word and period.

    A run is a stretch with smallest period p of at least ``least`` words and ``repeats`` times p that neither
    neighbouring word extends.
    """
    counts = words.counts()
    after = np.arange(len(counts), dtype=np.uint64)
    joined = np.insert(words.hashes, words.first[1:], mix(after ^ np.uint64(1 << 62)))  # no run crosses these marks
    starts = words.first[:-1] + np.arange(len(counts))
    runs = np.zeros((0, 3), np.int64)
    ahead = behind = None
    for x, period in _hits(joined, starts, counts, least, repeats):
        while len(x := x[new := ~_within(runs, x, period)]):
            period = period[new]
            ahead = ahead or CommonPrefixes(joined)
            behind = behind or CommonPrefixes(joined[::-1])
            now, own = x[:HITS], period[:HITS]
            before = behind(len(joined) - now - own, len(joined) - now)
            length = before + ahead(now, now + own) + own
            whole = length >= np.maximum(least, repeats * own)
            runs = _smallest(np.concatenate([runs, np.stack([now - before, length, own], axis=1)[whole]]))
            x, period = x[HITS:], period[HITS:]
    start, length, period = runs.T
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = np.searchsorted(starts, start, "right") - 1
    return text, start - starts[text], length, period


def _repeated(words: Words, text: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words lie in a run after its first period."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, words.first[text] + start + period, 1)
    np.add.at(change, words.first[text] + start + length, -1)
    return np.cumsum(change)[:-1] > 0


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 6, repeats: int = 4, one_space: bool = False) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    A run is a stretch of consecutive words whose smallest period p fits ``repeats`` times at least, of ``least``
    words or more, that neither neighbouring word extends.  Returns one row per input row: ``row`` (a struct of the
    other columns), ``n_words``, ``runs`` (an array of ``start``, the first word's number from 0, ``length`` and
    ``period``, by start and period) and ``collapsed``: the text as it was if it has no run, else the words left,
    joined by one space (with ``one_space`` always so).  A null or empty text has no words, no runs and an empty
    ``collapsed``; repeated rows give repeated results; an empty table gives an empty one.  Words are told apart by
    64-bit hashes.  A text is handled whole by one task, in memory that grows with its number of words.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part["text"])
                owner, *run = find_runs(words, least, repeats)
                keep = ~_repeated(words, owner, *run)
                bounds = np.searchsorted(owner, np.arange(len(part) + 1))
                collapsed = []
                for own, a, b, n in zip(part["text"].to_pylist(), words.first, words.first[1:], np.diff(bounds)):
                    if n or one_space:
                        own = b" ".join(compress((own or "").encode().split(), keep[a:b].tolist())).decode()
                    collapsed.append(own or "")
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in run], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row"],
                        pa.array(words.counts(), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                        pa.array(collapsed, pa.string()),
                    ],
                    names=["row", "n_words", "runs", "collapsed"],
                )

    rows = text_rows(docs, text)
    schema = rows.selectExpr(
        "row", "0L AS n_words", "array(named_struct('start', 0L, 'length', 0L, 'period', 0L)) AS runs", "'' AS collapsed"
    ).schema
    return rows.mapInArrow(collapse, schema)
