"""MinHash signatures, their bands, and links between rows that share a band."""

from __future__ import annotations

from math import ceil, log

import numpy as np

from riskpanel.llm.shingles import mix

CHUNK = 1 << 16
# In a bucket, a row this like a leader by their sketches needs no pairs of its own.
SAME = 0.95


def band_count(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes by which a pair at the ``threshold`` meets at least once with chance ``recall``."""
    return ceil(log(1 - recall) / log(1 - threshold**rows))


def signatures(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each band (texts x bands), and a sketch of one byte for each hash function (texts x bands * rows)."""
    draw = np.random.default_rng(20240229)
    factors = draw.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    least = np.full((bands * rows, len(bounds) - 1), np.uint32(0xFFFFFFFF))
    short, filled = (hashes >> np.uint64(32)).astype(np.uint32), np.flatnonzero(np.diff(bounds))
    # A few texts at a time, so that each pass over their hashes stays in the processor's cache.
    cuts = np.flatnonzero(np.diff(bounds[filled] // CHUNK, prepend=-1))
    for lo, hi in zip(cuts, [*cuts[1:], len(filled)]):
        own = filled[lo:hi]
        start, values = bounds[own] - bounds[own[0]], short[bounds[own[0]] : bounds[own[-1] + 1]]
        for i, (factor, shift) in enumerate(zip(factors, shifts)):
            least[i, own] = np.minimum.reduceat(values * factor + shift, start)
    keys = np.zeros((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        for row in least[band * rows : (band + 1) * rows]:
            keys[:, band] = mix(keys[:, band] ^ (row + np.uint64((band << 40) + 1)))
    return keys.view(np.int64), np.ascontiguousarray(mix(least).astype(np.uint8).T)


def bucket_links(keys: np.ndarray, sketches: np.ndarray, near: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between rows of equal ``keys`` (in ascending order) that join all whose sketches are near each other.

    Rows of a bucket are compared with its leaders only: a row becomes one unless it
    is almost the same as an earlier one.  Two rows that are alike are then both near
    the leader that stands for one of them, since Jaccard distances obey the triangle
    inequality.  Returns the rows linked, two arrays, and the leaders.
    """
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
    sizes = np.diff(starts, append=len(keys))
    leads = np.zeros(len(keys), bool)
    leads[starts] = True
    pairs = starts[sizes == 2]
    alike = (sketches[pairs] == sketches[pairs + 1]).mean(axis=1) if len(pairs) else np.zeros(0)
    leads[pairs[alike < SAME] + 1] = True
    ones, others = [pairs[alike >= near] + 1], [pairs[alike >= near]]
    group = np.arange(len(keys))
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        bucket = slice(start, start + size)
        waiting = np.arange(start, start + size)
        while len(waiting):
            leader, waiting = waiting[0], waiting[1:]
            leads[leader] = True
            alike = (sketches[waiting] == sketches[leader]).mean(axis=1)
            close = waiting[alike >= near]
            joined, first = np.unique(group[close], return_index=True)
            new = joined != group[leader]  # one link for each group that the leader joins to its own
            ones.append(close[first[new]])
            others.append(np.full(new.sum(), leader))
            group[bucket] = np.where(np.isin(group[bucket], joined[new]), group[leader], group[bucket])
            waiting = waiting[alike < SAME]
    return np.concatenate(ones), np.concatenate(others), np.flatnonzero(leads)
