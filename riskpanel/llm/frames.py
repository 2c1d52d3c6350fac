"""Small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def free_name(base: str, *frames: DataFrame) -> str:
    """``base`` with as many underscores before it as it takes to differ from every column of the frames."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 2_000) -> Iterator[pa.Table]:
    """Regroups sorted batches into tables of about ``rows`` rows that never split a group of equal ``keys``.

    Holds one group and the batch at hand at a time, so groups must be of bounded size.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
        start = batch.num_rows - 1
        while start and [batch.column(k)[start - 1].as_py() for k in keys] == last:
            start -= 1
        before = held and [held[-1].column(k)[held[-1].num_rows - 1].as_py() for k in keys] == last
        if sum(b.num_rows for b in held) + start >= rows and (start or not before):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
