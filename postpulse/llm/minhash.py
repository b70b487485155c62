"""MinHash signatures of word shingles by min-max hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from postpulse.llm.word_hashes import hash_words, mix

N_PERMUTATIONS, BAND_VALUES = 48, 4
_MULTIPLIERS = mix(np.arange(1, N_PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(1001, 1001 + N_PERMUTATIONS, dtype=np.uint64))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text, and the bounds of each text's set.

    Words are read with A-Z in lower case.  A text with fewer words than ``width`` has its whole word
    sequence as its only shingle, and one without words has none.
    """
    words = hash_words(column, lower=True)
    counts = words.counts()
    own = np.repeat(np.arange(len(counts)), counts)
    starts, hashes = words.windows(width)
    docs = own[starts]
    for short in range(1, width):
        if (counts == short).any():
            starts, found = words.windows(short)
            whole = counts[own[starts]] == short
            docs, hashes = np.r_[docs, own[starts[whole]]], np.r_[hashes, found[whole]]
    order = np.argsort(hashes)
    order = order[np.argsort(docs[order], kind="stable")]
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(docs[new], np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set that is not empty, a 128-bit digest of its elements and its band keys.

    Every permutation gives two signature values, its minimum and its maximum over the set.
    """
    first = bounds[:-1][np.diff(bounds) > 0]
    digest = np.stack([np.add.reduceat(mix(hashes ^ s), first) for s in _SALTS[:2]], axis=1)
    values = np.empty((len(first), 2 * N_PERMUTATIONS), np.uint64)
    for i, (multiplier, salt) in enumerate(zip(_MULTIPLIERS, _SALTS)):
        permuted = (hashes ^ salt) * multiplier
        values[:, 2 * i] = np.minimum.reduceat(permuted, first)
        values[:, 2 * i + 1] = np.maximum.reduceat(permuted, first)
    bands = values.reshape(len(first), 2 * N_PERMUTATIONS // BAND_VALUES, BAND_VALUES)
    keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys ^ bands[:, :, i]) + np.uint64(i)
    return digest, keys
