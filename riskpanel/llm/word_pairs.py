"""Which word follows which: all pairs of neighbouring words of a corpus, dealt over a grid.

Words are dealt into groups by hash and numbered within them.  A cell of the grid has the pairs of one group of first words and one
group of second words, so that neither a frequent word nor a frequent pair makes a cell large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import offsets, pack, unpack
from riskpanel.llm.word_places import corpus_slices, word_places
from riskpanel.session import materialize

CELL_TOKENS = 2 << 20


@dataclass
class Grid:
    """How words are dealt: into ``groups`` of at most ``width`` words, of which ``words`` occur in training, ``tokens`` times."""

    groups: int
    width: int = 1
    words: int = 0
    tokens: int = 0


def kept_by(df: DataFrame, key: str) -> DataFrame:
    """Keeps rows on the disks of the executors, dealt by ``key``, so that later groupings by it don't move them again."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).persist(StorageLevel.DISK_ONLY)


def join_words(words: pa.Array) -> bytes:
    return pack(np.frombuffer(b"\n".join(words.cast(pa.large_binary()).to_pylist()), np.uint8))


def split_words(data: bytes) -> pa.Array:
    return pc.split_pattern(pa.array([unpack(data, np.uint8).tobytes()], pa.large_binary()), b"\n").flatten()


def word_groups(words: pa.Array, groups: int) -> np.ndarray:
    return np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words)) % groups


def coded_slices(docs: DataFrame) -> DataFrame:
    """Slices of the rows ``key``, ``text`` and ``training``: their distinct words, and the number of the word at each place."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(corpus_slices(batches)):
            words, places, lengths = word_places(part.column("text"))
            training = pc.fill_null(part.column("training"), False).to_numpy(zero_copy_only=False)
            counts = np.bincount(places[np.repeat(training, lengths)], minlength=len(words))
            keys = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("key"))
            packed = [pack(training), pack(lengths.astype(np.int64)), pack(places.astype(np.int32)), pack(counts), join_words(words)]
            number = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(places)]), keys, *(pa.array([p], pa.binary()) for p in packed)], names)

    names = ["slice", "n_tokens", "keys", "training", "lengths", "places", "counts", "words"]
    kind = docs.schema["key"].dataType.simpleString()
    return kept_by(docs.select("key", "text", "training").mapInArrow(code, f"slice long, n_tokens long, keys array<{kind}>, " + ", ".join(f"{n} binary" for n in names[3:])), "slice")


def number_words(slices: DataFrame) -> tuple[DataFrame, Grid]:
    """Numbers the distinct words of all slices, and counts each in training.

    Returns for each group and slice the ``numbers`` and ``counts`` of the slice's words, in their order there, and for each group
    one row without a slice that has the counts of all its words.
    """
    groups = max(1, ceil(sqrt((slices.agg(F.sum("n_tokens")).first()[0] or 0) / CELL_TOKENS)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = split_words(row["words"]), unpack(row["counts"])
                group = word_groups(words, groups)
                members = [(g, np.flatnonzero(group == g)) for g in range(groups)]
                yield pa.RecordBatch.from_pylist([{"group": g, "slice": row["slice"], "words": join_words(words.take(pa.array(m))), "counts": pack(counts[m])} for g, m in members if len(m)], dealt)

    def number(key: tuple, rows: pa.Table) -> pa.Table:
        lists = [split_words(w) for w in rows["words"].to_pylist()]
        coded = pa.concat_arrays(lists).dictionary_encode()
        numbers, bounds = coded.indices.to_numpy().astype(np.int64), offsets(np.array([len(words) for words in lists]))
        totals = np.bincount(numbers, np.concatenate([unpack(c) for c in rows["counts"].to_pylist()]), len(coded.dictionary)).astype(np.int64)
        group = key[0].as_py()
        found = [{"group": group, "slice": s, "numbers": pack(numbers[lo:hi]), "counts": pack(totals[numbers[lo:hi]])} for s, lo, hi in zip(rows["slice"].to_pylist(), bounds, bounds[1:])]
        own = {"group": group, "counts": pack(totals), "width": len(totals), "words": int((totals > 0).sum()), "tokens": int(totals.sum())}
        return pa.Table.from_pylist([own, *found], numbered)

    dealt = pa.schema([("group", pa.int32()), ("slice", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
    numbered = pa.schema([("group", pa.int32()), ("slice", pa.int64()), ("numbers", pa.binary()), ("counts", pa.binary()), *((n, pa.int64()) for n in ("width", "words", "tokens"))])
    sent = slices.select("slice", "words", "counts").mapInArrow(deal, "group int, slice long, words binary, counts binary")
    # Written once, as words could be numbered otherwise when a lost part is computed again.
    numbers = materialize(sent.groupBy("group").applyInArrow(number, "group int, slice long, numbers binary, counts binary, width long, words long, tokens long"), "word-numbers")
    width, words, tokens = numbers.agg(F.max("width"), F.sum("words"), F.sum("tokens")).first()
    return numbers, Grid(groups, width or 1, words or 0, tokens or 0)


@dataclass
class SlicePairs:
    """The pairs of one slice: distinct ones, ordered by cell, and which of them ends at each place."""

    pairs: np.ndarray
    at: np.ndarray
    counts: np.ndarray  # of the word at each place, in training

    @classmethod
    def of(cls, row: dict, numbers: list[dict], grid: Grid) -> SlicePairs:
        group = word_groups(split_words(row["words"]), grid.groups)
        number, counts = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for part in numbers:
            members = group == part["group"]
            number[members], counts[members] = unpack(part["numbers"]), unpack(part["counts"])
        places = unpack(row["places"], np.int32)
        before = np.roll(places, 1)  # the last place of a slice is an end, which the first word of a text follows
        cells = group[before] * grid.groups + group[places]
        pairs, at = np.unique((cells * grid.width + number[before]) * grid.width + number[places], return_inverse=True)
        return cls(pairs, at, counts[places])


def paired_words(slices: DataFrame, numbers: DataFrame, grid: Grid) -> DataFrame:
    """Distinct pairs of each slice and cell, and how often each occurs in training, 0 for pairs of other texts."""

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for row in left.to_pylist():
            own = SlicePairs.of(row, right.to_pylist(), grid)
            n = np.bincount(own.at, np.repeat(unpack(row["training"], np.bool_), unpack(row["lengths"])), len(own.pairs)).astype(np.int32)
            cells = own.pairs // grid.width**2
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            for lo, hi in zip(starts, [*starts[1:], len(cells)]):
                steps = np.diff(own.pairs[lo:hi] - cells[lo] * grid.width**2, prepend=0)
                found.append({"cell": int(cells[lo]), "slice": row["slice"], "steps": pack(steps), "n": pack(n[lo:hi])})
        return pa.Table.from_pylist(found, pa.schema([("cell", pa.int64()), ("slice", pa.int64()), ("steps", pa.binary()), ("n", pa.binary())]))

    own = slices.drop("keys").groupBy("slice")
    return kept_by(own.cogroup(numbers.where("slice is not null").select("slice", "group", "numbers", "counts").groupBy("slice")).applyInArrow(pair, "cell long, slice long, steps binary, n binary"), "cell")


def cell_pairs(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a cell and how often they occur in training; which pair each of the slices' pairs is, and the slices' bounds."""
    lists = [np.cumsum(unpack(s)) for s in cell["steps"].to_pylist()]
    pairs, at = np.unique(np.concatenate(lists), return_inverse=True)
    n = np.bincount(at, np.concatenate([unpack(n, np.int32) for n in cell["n"].to_pylist()]), len(pairs)).astype(np.int64)
    return pairs, n, at, offsets(np.array([len(part) for part in lists]))
