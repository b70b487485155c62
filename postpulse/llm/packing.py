"""Packing of tokenized documents into sequences of fixed capacity.

Bounded-space online best-fit: each task keeps a fixed number of open sequences.  A bitset keyed by
free space gives the one that a piece fills best, and when too many are open the fullest closes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postpulse.llm.bpe import binary_array, codec, read_vocabulary
from postpulse.llm.frames import text_rows
from postpulse.llm.word_hashes import slices


class OpenSequences:
    """Open sequences by free space; places pieces where the least room remains."""

    def __init__(self, capacity: int, most_open: int, first_id: int):
        self._capacity, self._most_open, self._next = capacity, most_open, first_id
        self._free = 0  # bit f is set while a sequence with f free places is open
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open = 0

    def _take(self, free: int) -> int:
        found = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free ^= 1 << free
        self._open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece, and the piece's place in it."""
        fitting = self._free >> length << length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._capacity, self._next
            self._next += 1
        if left := free - length:
            self._by_free[left].append(sequence)
            self._free |= 1 << left
            self._open += 1
            if self._open > self._most_open:
                self._take((self._free & -self._free).bit_length() - 1)
        return sequence, self._capacity - free


def _cut(offsets: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of all pieces; a long document's first piece is its rest."""
    lengths = np.diff(offsets)
    counts = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = lengths[doc] - (counts[doc] - 1) * capacity
    start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
    return doc, piece, start, np.where(piece > 0, capacity, first)


def pack_documents(
    docs: DataFrame,
    text: str = "text",
    vocabulary: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    most_open: int = 4096,
) -> DataFrame:
    """Pack all documents, each closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut.  Their first piece may be shorter; the others fill
    a sequence each.  The pieces of one Arrow batch are placed longest first, and open sequences stay
    open for the next batch.  Returns one row per piece: ``row`` (a struct of the input columns
    without the text), ``piece``, ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, gapless from 0 within a
    sequence.  Null and empty texts are a single ``end_id``; repeated rows are packed once each.
    """
    vocabulary = vocabulary or read_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            parts = []
            for part in slices(batch, "text"):
                ids, offsets = bpe.encode(part["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                parts.append((part["row"], ids, offsets + np.arange(len(offsets))))
            pieces = [_cut(offsets, capacity) for _, _, offsets in parts]
            lengths = np.concatenate([p[3] for p in pieces]) if pieces else np.zeros(0, np.int64)
            order = np.argsort(-lengths, kind="stable")
            places = np.empty((len(lengths), 2), np.int64)
            places[order] = np.array([sequences.place(n) for n in lengths[order].tolist()], np.int64).reshape(-1, 2)
            at = 0
            for (rows, ids, offsets), (doc, piece, start, length) in zip(parts, pieces):
                own = places[at : at + len(doc)]
                at += len(doc)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.take(pa.array(doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        binary_array(ids.astype("<u4"), np.r_[0, np.cumsum(length)] * 4),
                        pa.array(own[:, 0], pa.int64()),
                        pa.array(own[:, 1], pa.int64()),
                    ],
                    names=names,
                )

    rows = text_rows(docs, text)
    fields = [rows.schema["row"], T.StructField("piece", T.IntegerType())]
    fields += [T.StructField(c, T.LongType()) for c in ("start", "length")]
    fields += [T.StructField("ids", T.BinaryType())]
    fields += [T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")]
    names = [f.name for f in fields]
    return rows.mapInArrow(pack, T.StructType(fields))
