"""Removal of word passages that occur more than once in a corpus.

Fixed-block anchors find them.  Each text is cut into non-overlapping reference blocks of half the
passage width, so every passage of full width holds at least one whole block of its own text.  All
rolling windows of block width probe the index of these blocks.  A hit is extended to both sides:
every full-width window around it is compared by content, and runs of confirmed windows are the
maximal exact repeats.

Texts are dealt into chunks of bounded size.  A chunk sends each different window once, packed into
one row per hash range, so a passage that a third of all texts share costs one entry per chunk, and
answers come back as bits in the order sent.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.frames import text_rows
from postpulse.llm.word_hashes import Words, hash_words

_RANGE_SCHEMA = "part int, chunk int, packed binary"
_LOW_BITS = np.uint64((1 << 38) - 1)
_ONE, _TWO = np.uint64(1), np.uint64(2)


def _parts_of(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Hash range of each 63-bit key; ascending keys give ascending ranges."""
    return ((keys >> np.uint64(31)) * np.uint64(n_parts)) >> np.uint64(32)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def _packed(chunk: int, parts: np.ndarray, rows: np.ndarray) -> pa.Table:
    """One output row per hash range that has entries; ``rows`` holds an entry's bytes per row."""
    first = _run_starts(parts)
    offsets = (np.r_[first, len(parts)] * rows.shape[1]).astype(np.int32)
    blobs = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])
    return pa.table({"part": pa.array(parts[first].astype(np.int32)), "chunk": pa.array(np.full(len(first), chunk, np.int32)), "packed": blobs})


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 63-bit keys of ``key << 1 | flag``, whether each came twice, and its highest flag."""
    values = np.sort(values)
    keys = values >> _ONE
    first = _run_starts(keys)
    counts = np.diff(np.r_[first, len(keys)])
    return keys[first], counts > 1, (values[first + counts - 1] & _ONE) == 1


def _block_keys(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and ``key << 1 | reference`` of every rolling window of block width."""
    starts, hashes = words.windows(block)
    own = np.repeat(words.first[:-1], words.counts())[starts]
    return starts, (hashes & ~_ONE) | ((starts - own) % block == 0)


def _probe(block: int, n_parts: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, twice, reference = _distinct(_block_keys(hash_words(table["text"]), block)[1])
        entries = ((keys & _LOW_BITS) << _TWO) | (twice.astype(np.uint64) << _ONE) | reference
        return _packed(key[0].as_py(), _parts_of(keys, n_parts), entries.view(np.uint8).reshape(-1, 8)[:, :5])

    return send


def _joined(table: pa.Table, width: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Chunks of a hash range's rows, the bounds of their entries, and all entries as numbers."""
    blobs = table["packed"].to_pylist()
    data = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, width)
    entries = np.zeros((len(data), 8), np.uint8)
    entries[:, :width] = data
    return table["chunk"].to_pylist(), np.cumsum([0, *(len(b) // width for b in blobs)]), entries.view(np.uint64).ravel()


def _answer_blocks(table: pa.Table) -> pa.Table:
    """A bit for each entry sent: its block occurs twice, and once as a reference block."""
    chunks, bounds, entries = _joined(table, 5)
    order = np.argsort(entries >> _TWO, kind="stable")
    keys = (entries >> _TWO)[order]
    first = _run_starts(keys)
    times = np.add.reduceat(1 + ((entries[order] >> _ONE) & _ONE).astype(np.int64), first)
    reference = np.maximum.reduceat((entries[order] & _ONE).astype(np.int64), first)
    hits = np.empty(len(entries), bool)
    hits[order] = np.repeat((times > 1) & (reference > 0), np.diff(np.r_[first, len(keys)]))
    bits = [np.packbits(hits[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.table({"part": table["part"], "chunk": pa.array(chunks, pa.int32()), "packed": pa.array(bits, pa.binary())})


def _extend(block: int, width: int, n_parts: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        words = hash_words(table["text"])
        starts, values = _block_keys(words, block)
        keys = _distinct(values)[0]
        hit = np.zeros(len(keys), bool)
        parts, answered = _parts_of(keys, n_parts), answers["part"].to_numpy().astype(np.uint64)
        bounds = zip(np.searchsorted(parts, answered), np.searchsorted(parts, answered, "right"))
        for (a, b), bits in zip(bounds, answers["packed"].to_pylist()):
            hit[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        anchors = np.zeros(len(words.hashes) + 1, np.int64)
        anchors[starts[_among(values >> _ONE, keys[hit])] + 1] = 1
        anchors = np.cumsum(anchors)
        around, hashes = words.windows(width)
        near = anchors[around + width - block + 1] > anchors[around]
        found, twice, _ = _distinct(hashes[near] & ~_ONE)
        entries = (found << _ONE) | twice
        return _packed(key[0].as_py() if key[0].is_valid else 0, _parts_of(found, n_parts), entries.view(np.uint8).reshape(-1, 8))

    return send


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in the ascending array ``wanted``."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _answer_windows(table: pa.Table) -> pa.Table:
    """To each chunk, those of its windows that occur more than once."""
    chunks, bounds, entries = _joined(table, 8)
    keys, twice, flagged = _distinct(entries)
    repeated = keys[twice | flagged]
    back = [(k := entries[a:b] >> _ONE)[_among(k, repeated)].tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.table({"part": table["part"], "chunk": pa.array(chunks, pa.int32()), "packed": pa.array(back, pa.binary())})


def _remove(width: int, one_space: bool):
    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = hash_words(table["text"])
        starts, hashes = words.windows(width)
        repeated = np.sort(np.frombuffer(b"".join(answers["packed"].to_pylist()), np.uint64))
        begin = starts[_among(hashes >> _ONE, repeated)]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + width, -1)
        keep = np.cumsum(change)[:-1] == 0
        removed = np.diff(np.r_[0, np.cumsum(~keep)][words.first])
        kept = []
        for text, a, b, n in zip(table["text"].to_pylist(), words.first, words.first[1:], removed):
            if n or one_space:
                text = b" ".join(compress((text or "").encode().split(), keep[a:b].tolist())).decode()
            kept.append(text or "")
        return pa.table(
            {
                "row": table["row"],
                "n_words": pa.array(words.counts(), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    return cut


def remove_repeated_passages(docs: DataFrame, text: str = "text", width: int = 35, chunk_chars: int = 2_000_000, one_space: bool = False) -> DataFrame:
    """Remove every word that lies in a run of ``width`` words found elsewhere too.

    "Elsewhere" is any other position of the corpus, the same text included, and all copies go.
    Repeats are judged on the input, not on what is left.  Returns one row per input row: ``row``
    (a struct of the other columns), ``n_words``, ``n_removed`` and ``kept_text``: the text as it was if
    nothing was removed, else the kept words joined by one space (with ``one_space`` always so).  A null or empty text has no words and an empty ``kept_text``; repeated
    rows are copies of each other; an empty table gives an empty result.  Equal windows are told by
    63-bit content hashes.

    ``chunk_chars`` is the text one task handles at a time; the number of chunks follows the input.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    n = math.ceil(chars / chunk_chars) + 1
    block = (width + 1) // 2
    # the text's own hash would gather its copies in one chunk
    other = [F.col(f"row.`{c}`") for c, kind in docs.dtypes if c != text and "map<" not in kind]
    rows = text_rows(docs, text).withColumn("chunk", F.pmod(F.xxhash64(*other), F.lit(n)).cast("int"))
    texts = rows.groupBy("chunk")
    probes = texts.applyInArrow(_probe(block, n), _RANGE_SCHEMA)
    anchors = probes.groupBy("part").applyInArrow(_answer_blocks, _RANGE_SCHEMA)
    windows = texts.cogroup(anchors.groupBy("chunk")).applyInArrow(_extend(block, width, n), _RANGE_SCHEMA)
    repeats = windows.groupBy("part").applyInArrow(_answer_windows, _RANGE_SCHEMA)
    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return texts.cogroup(repeats.groupBy("chunk")).applyInArrow(_remove(width, one_space), schema)
