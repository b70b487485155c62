"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A pair of neighbouring bytes that stands inside no token of the vocabulary can never be merged
across, so every such pair marks a certain cut.  Words are cut there, the fragments are merged
independently of each other, and their ids are concatenated.  The vocabulary comes from a
``tokenizers`` JSON file of a byte-level BPE model.

All steps work on the UTF-8 bytes of a whole Arrow column with NumPy: finding the words, merging new
ones, and looking up the ids of known ones.  Known words are told by 64-bit hashes.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postpulse.llm.frames import text_rows
from postpulse.llm.word_hashes import hash_ranges, slices, text_bytes

VOCABULARY_FILE = "byte_bpe_50k.json"
_NEVER = np.iinfo(np.int64).max
_MOST_KNOWN = 1_500_000  # a worker that knows more words forgets them before the next texts

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# code points with the Unicode property White_Space
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# English endings that are words of their own after an apostrophe
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    classes[_WHITE_SPACE] = _SPACE
    return classes


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that begin at ``at``."""
    points = data[at].astype(np.int32)
    wide = np.flatnonzero(points >= 0xC0)
    lead = points[wide]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    value = lead & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        value[more] = (value[more] << 6) | (data[at[wide[more]] + k] & 0x3F)
    points[wide] = value
    return points


def word_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """First bytes of the words into which byte-level models split text before merging.

    A word is a run of letters, of numbers or of other signs, each with one space before it if there
    is one; an English ending such as ``'s``; or white space up to the last character before the next
    word.  ``edges`` are the ascending first bytes of separate pieces, which no word crosses.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = _code_points(data, at)
    kind = _character_classes()[points]
    edge = np.zeros(len(at) + 1, bool)
    edge[np.searchsorted(at, edges)] = True
    edge[-1] = True
    begins = edge.copy()
    begins[1:-1] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    # white space right before a word: a space goes to the word, any other character stands alone
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:-1])
    begins[last] = True
    begins[last[points[last] == 0x20] + 1] = False
    marks = np.flatnonzero((points == ord("'")) & begins[:-1])
    for ending in _ENDINGS:
        n = len(ending)
        found = marks[marks + n < len(at)]
        for k, c in enumerate(ending, 1):
            found = found[(points[found + k] == ord(c)) & ~edge[found + k]]
        begins[found + 1] = False
        begins[found + n + 1] = True
    return at[begins[:-1]]


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the ranges that begin at ``starts``, range after range."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class ByteBpe:
    """Encodes Arrow columns of texts to token ids and back."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        symbols = _byte_symbols()
        ids = spec["model"]["vocab"]
        special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        token_bytes = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in ids.items():
            token_bytes[i] = bytes(symbols[c] for c in token)
        for token, i in special.items():
            token_bytes[i] = token
        self._special = re.compile(b"|".join(map(re.escape, sorted(special, key=len, reverse=True))) or b"(?!)")
        self._byte_ids = np.array([ids[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])], np.int64)
        self._spelling = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._lengths = np.array([len(t) for t in token_bytes])
        self._spelled = np.cumsum(self._lengths) - self._lengths

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._n = len(token_bytes)
        keys = np.array([ids[a] * self._n + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks = keys[order], order
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)

        a, b = np.divmod(np.arange(1 << 16), 256)
        self._byte_pair_ranks = self._ranks(self._byte_ids[a], self._byte_ids[b])
        self.joined = np.zeros((256, 256), bool)  # byte pairs that some token holds
        for token in token_bytes:
            raw = np.frombuffer(token, np.uint8)
            self.joined[raw[:-1], raw[1:]] = True

        # known words: ascending hashes, and where their ids stand in the pool
        words = np.frombuffer(b"".join(special), np.uint8)
        sizes = np.array([len(t) for t in special], np.int64)
        hashes = hash_ranges(words, np.cumsum(sizes) - sizes, np.cumsum(sizes))
        order = np.argsort(hashes)
        self._fixed = (hashes[order], order, np.ones(len(order), np.int64), np.array([*special.values()], np.uint32))
        self._known, self._at, self._size, self._pool = self._fixed

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._n + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], _NEVER)

    def _merge(self, data: np.ndarray, fragment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all fragments side by side, each by its own lowest-ranked pair, until none is left.

        ``fragment`` numbers the fragment of each byte in ascending order.
        """
        done = []
        tokens = self._byte_ids[data]
        ranks = np.full(len(tokens), _NEVER)  # of a token with the next one
        pairs = self._byte_pair_ranks[data[:-1].astype(np.int64) << 8 | data[1:]]
        ranks[:-1] = np.where(fragment[1:] == fragment[:-1], pairs, _NEVER)
        while len(tokens):
            first = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]])
            sizes = np.diff(np.r_[first, len(tokens)])
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            active = lowest != _NEVER
            if not active.all():
                done.append((tokens[~active], fragment[~active]))
                tokens, fragment, ranks, lowest = tokens[active], fragment[active], ranks[active], lowest[active]
                if not len(tokens):
                    break
            chosen = ranks == lowest
            # in a run of equal tokens every second pair is taken, from the left
            at = np.flatnonzero(chosen)
            runs = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.r_[runs, len(at)]))) % 2 == 0]
            tokens[at] = self._merged[ranks[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            stale = np.zeros(len(tokens), bool)
            stale[at] = True
            stale[np.maximum(at - 1, 0)] = True
            stale[np.maximum(at - 2, 0)] |= ~keep[np.maximum(at - 1, 0)]  # the token before was merged too
            tokens, fragment, ranks, stale = tokens[keep], fragment[keep], ranks[keep], np.flatnonzero(stale[keep])
            ranks[stale] = _NEVER
            stale = stale[stale + 1 < len(tokens)]
            stale = stale[fragment[stale] == fragment[stale + 1]]
            ranks[stale] = self._ranks(tokens[stale], tokens[stale + 1])
        tokens = np.concatenate([t for t, _ in done]) if done else tokens
        fragment = np.concatenate([f for _, f in done]) if done else fragment
        order = np.argsort(fragment, kind="stable")
        return tokens[order], fragment[order]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new words, given in the order of their hashes, and keep their ids."""
        sizes = ends - starts
        data = data[_gather(starts, sizes)]
        bounds = np.cumsum(sizes)
        cuts = np.zeros(len(data), bool)
        cuts[1:] = ~self.joined[data[:-1], data[1:]]
        cuts[bounds[:-1]] = True
        fragment = np.cumsum(cuts)
        tokens, merged = self._merge(data, fragment)
        ends = np.searchsorted(merged, fragment[bounds - 1], "right")
        sizes = np.diff(np.r_[0, ends])
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._at = np.insert(self._at, at, len(self._pool) + ends - sizes)
        self._size = np.insert(self._size, at, sizes)
        self._pool = np.concatenate([self._pool, tokens.astype(np.uint32)])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self._known, hashes)
        return at, self._known[np.minimum(at, len(self._known) - 1)] == hashes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the offsets of each text's ids among them."""
        data, offsets = text_bytes(column)
        special = [m.span() for m in self._special.finditer(data)]
        starts = word_starts(data, np.unique(np.r_[offsets[:-1], np.array(special, np.int64).ravel()]))
        for a, b in special:
            starts = starts[(starts <= a) | (starts >= b)]
        ends = np.r_[starts[1:], len(data)][: len(starts)]
        hashes, example, word = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > _MOST_KNOWN:
            self._known, self._at, self._size, self._pool = self._fixed
        at, known = self._find(hashes)
        if not known.all():
            new = np.flatnonzero(~known)
            self._learn(data, starts[example[new]], ends[example[new]], hashes[new])
            at = self._find(hashes)[0]
        at = at[word]
        sizes = self._size[at]
        return self._pool[_gather(self._at[at], sizes)], np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of id sequences; bytes that are no valid UTF-8 become replacement characters."""
        sizes = self._lengths[ids]
        data = self._spelling[_gather(self._spelled[ids], sizes)]
        texts = binary_array(data, np.r_[0, np.cumsum(sizes)][offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of the byte ranges between ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> ByteBpe:
    """One codec per Python worker, so that its known words serve all batches."""
    return ByteBpe(vocabulary)


def encode_texts(docs: DataFrame, text: str = "text", vocabulary: str | None = None, decode: bool = False) -> DataFrame:
    """Token ids of every text.

    Returns ``row`` (a struct of the other columns), ``ids`` (little-endian unsigned 32-bit integers)
    and, with ``decode``, ``decoded``, the text read back from these ids.  Special tokens written out
    in a text become their own ids, and none are added.  A null text counts as empty and gives no
    ids.  Texts are encoded whole, whatever their length; repeated rows give equal results.
    """
    vocabulary = vocabulary or read_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = bpe.encode(part["text"])
                columns = [part["row"], binary_array(ids.astype("<u4"), offsets * 4)]
                yield pa.RecordBatch.from_arrays(columns + [bpe.decode(ids, offsets)] * decode, names=names)

    rows = text_rows(docs, text)
    fields = [rows.schema["row"], T.StructField("ids", T.BinaryType())] + [T.StructField("decoded", T.StringType())] * decode
    names = [f.name for f in fields]
    return rows.mapInArrow(encode, T.StructType(fields))
