"""Shingle sets of texts as 64-bit hashes, for whole batches at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.arrays import offsets

BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 15


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    values = values.astype(np.uint64)
    for factor in (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)):
        values ^= values >> np.uint64(33)
        values *= factor
    values ^= values >> np.uint64(33)
    return values


def windows(symbols: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` consecutive symbols within each text; a shorter text has one of all its symbols."""
    count, lengths = len(symbols), np.diff(bounds)
    padded, hashes = np.concatenate([symbols, np.zeros(size, np.uint64)]), np.empty(count, np.uint64)
    for lo in range(0, count, CHUNK):  # each chunk stays in the processor's cache
        hi = min(lo + CHUNK, count)
        part, width = padded[lo : hi + size], 1
        while 2 * width <= size:  # two neighbouring runs make one of twice the width
            part = part[:-width] * np.uint64(pow(int(BASE), width, 1 << 64)) + part[width:]
            width *= 2
        part = part[: hi - lo]
        for i in range(width, size):
            part = part * BASE + padded[lo + i : hi + i]
        hashes[lo:hi] = mix(part)
    inside = np.ones(count, bool)
    for i in range(1, size):
        inside[bounds[1:][lengths >= i] - i] = False
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    start, whole = bounds[short], np.zeros(len(short), np.uint64)
    for i in range(size):
        whole = whole * BASE + np.where(i < lengths[short], padded[start + i], np.uint64(0))
    inside[start], hashes[start] = True, mix(whole)
    return hashes[inside], offsets(np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1)))


def sequence_digests(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit digest for each text's sequence of symbols."""
    place = (np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(symbols ^ mix(place + np.uint64(1))), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def word_shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, their bounds, and a digest of its whole sequence of words.

    Words are runs of letters and digits in lower case.  A text without any, such as
    an empty one, counts as one word of its own, so only equal texts of this kind are alike.
    """
    texts = pc.fill_null(texts, "")
    parts = pc.split_pattern_regex(pc.utf8_trim(pc.utf8_lower(texts), " "), r"[^\pL\pN\pM]+")
    coded = parts.flatten().dictionary_encode()
    names = coded.dictionary.to_pandas().to_numpy(object)
    codes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    bounds, symbols = offsets(lengths), codes[coded.indices.to_numpy(zero_copy_only=False)]
    blank = pc.equal(parts.flatten(), "").to_numpy(zero_copy_only=False)
    words = np.concatenate([[0], np.cumsum(~blank)])
    bare = np.flatnonzero(words[bounds[1:]] == words[bounds[:-1]])
    kept = ~blank
    kept[bounds[bare]] = True
    symbols = symbols.copy()
    if len(bare):
        symbols[bounds[bare]] = pd.util.hash_array(texts.take(pa.array(bare)).to_pandas().to_numpy(object), categorize=False) ^ BASE
    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return *windows(symbols[kept], bounds, size), sequence_digests(symbols[kept], bounds)


def character_shingles(texts: pa.Array, size: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` characters, their bounds, and a digest of the text; an empty text has none."""
    plain = pc.fill_null(texts, "").to_pylist()
    symbols = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    bounds = offsets(np.fromiter(map(len, plain), np.int64, len(plain)))
    digests = pd.util.hash_array(np.array(plain, object), categorize=False) if plain else np.zeros(0, np.uint64)
    return *windows(symbols, bounds, size), digests.view(np.int64)
