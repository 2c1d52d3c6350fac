"""Byte-level BPE on numpy matrices: encoding by a file of ranks, and decoding.

Distinct pieces of a batch are put into padded matrices by length.  Each round
merges the leftmost pair of lowest rank in every row at once, closes the gap and
looks up only the two pairs next to each merge, until no row has a pair left.  A
piece too long for that, such as a megabyte without a space, is a matrix of its own.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import offsets, sums, take_runs, text_slices
from riskpanel.llm.tokens import WordEncoder

# The published split pattern of the vocabulary.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PIECE)
NONE = np.int64(1 << 40)
MATRIX_BYTES = 256
MATRIX_CELLS = 1 << 20


class PairTable:
    """Maps two neighbouring tokens to the token they merge into, by open addressing in numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left << 32 | right
        self.bits = int(2 * len(keys) + 2).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int64)
        self.probes, todo = 0, np.arange(len(keys))
        while len(todo):
            slots = self._slots(keys[todo], self.probes)
            free = self.keys[slots] < 0
            slots, first = np.unique(slots[free], return_index=True)
            placed = todo[free][first]
            self.keys[slots], self.merged[slots] = keys[placed], merged[placed]
            todo = np.setdiff1d(todo, placed, assume_unique=True)
            self.probes += 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged token of each pair, or ``NONE``; a negative token is padding and merges with nothing."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left << 32 | right)
        found = np.full(keys.shape, NONE)
        todo = np.flatnonzero(keys >= 0)
        for probe in range(self.probes):
            slots = self._slots(keys[todo], probe)
            there = self.keys[slots]
            hit = there == keys[todo]
            found[todo[hit]] = self.merged[slots[hit]]
            todo = todo[~hit & (there >= 0)]
            if not len(todo):
                break
        return found


class BytePairs:
    """A byte-level BPE vocabulary: lines of a base64 token and its rank, which is also its id."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.pairs = PairTable(left, right, merged)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # A merge into one of these can open a pair of lower rank, which then comes before its other occurrences.
        self.opens_lower = np.zeros(max(ranks.values()) + 1, bool)
        for part in (left, right):
            self.opens_lower[part[merged < part]] = True
        tokens = [b""] * len(self.opens_lower)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.encoder = WordEncoder(self.words)
        self.starts, self.bytes = offsets(self.lengths), np.frombuffer(b"".join(tokens), np.uint8)

    def merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merges each row of a matrix of tokens, padded with -1 on the right, as far as it goes."""
        done = np.full_like(tokens, -1)
        rows, columns = np.arange(len(tokens)), np.arange(tokens.shape[1])
        ranks = np.full(tokens.shape, NONE)
        ranks[:, :-1] = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1)
        while len(tokens):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(tokens)), at]
            over = best == NONE
            if over.any():
                done[rows[over], : tokens.shape[1]] = tokens[over]
                rows, tokens, ranks, at, best = (x[~over] for x in (rows, tokens, ranks, at, best))
                if not len(tokens):
                    break
            each = np.arange(len(tokens))
            # Close the gap: what stands right of the merged pair moves one place to the left.
            source = columns[: tokens.shape[1] - 1] + (columns[: tokens.shape[1] - 1] > at[:, None])
            tokens, ranks = np.take_along_axis(tokens, source, 1), np.take_along_axis(ranks, source, 1)
            tokens[each, at] = best
            after = np.where(at + 1 < tokens.shape[1], tokens[each, np.minimum(at + 1, tokens.shape[1] - 1)], -1)
            before = np.where(at > 0, tokens[each, np.maximum(at - 1, 0)], -1)
            ranks[each, at] = self.pairs.find(best, after)
            ranks[each[at > 0], at[at > 0] - 1] = self.pairs.find(before, best)[at > 0]
        return done

    def merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merges one long row of tokens, laid out as a matrix of blocks whose lowest ranks are kept.

        A round touches only the blocks that hold the lowest rank.  All pairs of that rank merge in it, from the
        left, up to the first merge that opens a pair of lower rank, which then comes first.
        """
        width = isqrt(len(tokens)) + 1
        size = width * (len(tokens) // width + 1)
        tokens = np.concatenate([tokens, np.full(size - len(tokens), -1)])
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[-1] = before[0] = size - 1  # always padding
        ranks = np.full(size, NONE)
        ranks[:-1] = self.pairs.find(tokens[:-1], tokens[1:])
        blocks = ranks.reshape(-1, width)
        lowest = blocks.min(axis=1)
        reach = 1
        while (best := lowest.min()) != NONE:
            rows = np.flatnonzero(lowest == best)
            if self.opens_lower[best]:
                rows = rows[:reach]
            row, column = np.nonzero(blocks[rows] == best)
            at = rows[row] * width + column
            # Of pairs that overlap, as in "aaaa", every second one merges.
            number = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.append(True, after[at[:-1]] != at[1:]), number, 0))
            at = at[(number - run) % 2 == 0]
            if self.opens_lower[best]:
                merged, left = np.full(len(at), best), tokens[before[at]]
                left[1:][after[after[at[:-1]]] == at[1:]] = best
                opened = np.minimum(self.pairs.find(left, merged), self.pairs.find(merged, tokens[after[after[at]]])) < best
                reach = 1 if opened.any() else 2 * reach
                at = at[: opened.argmax() + 1] if opened.any() else at
            gone = after[at]
            tokens[at], tokens[gone], ranks[gone] = best, -1, NONE
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([at, before[at]])
            ranks[touched] = self.pairs.find(tokens[touched], tokens[after[touched]])
            changed = np.unique(np.concatenate([touched, gone]) // width)
            lowest[changed] = blocks[changed].min(axis=1)
        return tokens[tokens >= 0]

    def pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts, flat = offsets(sizes), self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        order = np.argsort(sizes, kind="stable")
        found, counts, lo = [], np.zeros(len(pieces), np.int64), 0
        while lo < len(order):
            width = int(sizes[order[lo]])
            if width > MATRIX_BYTES:
                ids = self.merge_long(flat[starts[order[lo]] : starts[order[lo]] + width])
                counts[order[lo]] = len(ids)
                found.append(ids)
                lo += 1
                continue
            width = min(MATRIX_BYTES, max(width + width // 4, 4))
            hi = min(int(np.searchsorted(sizes[order], width, "right")), lo + MATRIX_CELLS // width)
            rows = order[lo:hi]
            columns = np.arange(width)
            inside = columns < sizes[rows, None]
            matrix = np.where(inside, flat[np.minimum(starts[rows, None] + columns, len(flat) - 1)], -1)
            merged = self.merge_rows(matrix)
            counts[rows] = (merged >= 0).sum(axis=1)
            found.append(merged[merged >= 0])
            lo = hi
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        begin = np.empty(len(pieces), np.int64)
        begin[order] = offsets(counts[order])[:-1]
        return take_runs(flat, begin, counts).astype(np.uint32), counts

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has; every match of the split pattern merges by itself."""
        number: dict[str, int] = {}
        split = [[number.setdefault(p, len(number)) for p in SPLIT.findall(w)] for w in words]
        ids, counts = self.pieces([p.encode() for p in number])
        parts = np.fromiter(map(len, split), np.int64, len(split))
        flat = np.fromiter((p for w in split for p in w), np.int64, int(parts.sum()))
        return take_runs(ids, offsets(counts)[flat], counts[flat]), sums(counts[flat], offsets(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the bounds of each text in them; null has none."""
        return self.encoder.ids(texts)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return take_runs(self.bytes, self.starts[ids], self.lengths[ids])


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One vocabulary for each worker process and file."""
    return BytePairs(path)


def encode_round_trip(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes each row's whole text and decodes the ids again.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes), one
    row for each row of ``docs``.  Null counts as the empty text, which has no
    ids.  No text is cut, and no row depends on another, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(ranks)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, bounds = vocabulary.encode(rows.column("text"))
                decoded = vocabulary.decode(ids).data
                ends = offsets(sums(vocabulary.lengths[ids], bounds))
                raw = ids.astype("<u4").data.cast("B")
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("key"),
                        pa.array(np.diff(bounds)),
                        pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
                        pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                    ],
                    [key, "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
