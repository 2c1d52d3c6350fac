"""Packs tokenised documents into fixed-length training sequences of even attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import text_slices
from riskpanel.llm.tokens import with_end, word_encoder

PACK_TOKENS = 1 << 21
PIECE_FIELDS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def attention_cost(tokens: int, length: int) -> float:
    """Work of one document piece: linear layers, plus attention among its own tokens; a full sequence of one piece costs 2."""
    return tokens / length * (1 + tokens / length)


def capacities(tokens: int, length: int) -> list[int]:
    """Sequence sizes that add up to ``tokens``: full ones, then powers of two for the rest, so that none needs padding."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def balanced_pack(sizes: list[int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Assigns documents of these sizes to sequences: (document, start in it, length, sequence, offset there).

    Documents go in descending size, each to the sequence of lowest cost that has
    room.  One that doesn't fit is cut there and its rest is dealt out in turn.
    Ties go to the earlier document and the lower sequence number.
    """
    rooms = capacities(sum(sizes), length)
    used = [0] * len(rooms)
    # A short sequence starts with the cost of what it lacks, or it would get the largest documents.
    open_ones = [(attention_cost(length - room, length), s) for s, room in enumerate(rooms)]
    heapq.heapify(open_ones)
    waiting = [(-size, doc, 0) for doc, size in enumerate(sizes) if size]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        size, doc, start = heapq.heappop(waiting)
        cost, s = heapq.heappop(open_ones)
        taken = min(-size, rooms[s] - used[s])
        pieces.append((doc, start, taken, s, used[s]))
        used[s] += taken
        if used[s] < rooms[s]:
            heapq.heappush(open_ones, (cost + attention_cost(taken, length), s))
        if taken < -size:
            heapq.heappush(waiting, (size + taken, doc, start + taken))
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenises whole texts and packs them into sequences of at most ``length`` tokens.

    Each document is its ids and then ``end_id``, so an empty or null text is that
    one id.  Returns one row for each piece of a document: ``key``, ``start`` (its
    document's ids before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and ``ids`` (little-endian unsigned 32-bit).  Each
    id lies in exactly one piece and sequences have no gaps.  Every task packs the
    documents it reads, some two million tokens at a time, so nothing is shuffled
    and memory is bounded; the remainder of each such batch goes into sequences
    whose sizes are powers of two, so there is no padding.  An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = word_encoder(tokenizer), TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            keys = pa.concat_arrays([k for k, _, _ in held])
            ids = np.concatenate([i for _, i, _ in held])
            sizes = np.concatenate([np.diff(b) for _, _, b in held])
            begin = np.cumsum(sizes) - sizes
            doc, start, taken, sequence, offset = np.array(balanced_pack(sizes.tolist(), length), np.int64).T
            raw = ids.astype("<u4").tobytes()
            at = 4 * (begin[doc] + start)
            columns = [start, taken, sizes[doc], sequence + next_id, offset]
            next_id += int(sequence.max()) + 1
            held.clear()
            bodies = pa.array([raw[a : a + n] for a, n in zip(at.tolist(), (4 * taken).tolist())], pa.binary())
            return pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), *map(pa.array, columns), bodies], [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for rows in text_slices(batch, "text"):
                held.append((rows.column("key"), *with_end(*encoder.ids(rows.column("text")), end_id)))
                if sum(len(ids) for _, ids, _ in held) >= PACK_TOKENS:
                    yield packed()
        if held:
            yield packed()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack, f"`{key}` {kind}, {PIECE_FIELDS}")
