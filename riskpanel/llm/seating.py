"""Tables of a Chinese restaurant with discount, drawn for many dishes at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

EXACT = 64


@lru_cache(maxsize=8)
def log_seatings(discount: float) -> np.ndarray:
    """Logarithm of the summed weight of all ways to seat ``n`` customers of one dish at ``t`` tables, by ``[n, t]``."""
    table = np.full((EXACT + 1, EXACT + 2), -np.inf)
    table[1, 1] = 0
    for n in range(1, EXACT):
        joined = np.log(np.maximum(n - discount * np.arange(1, n + 1), 1e-300)) + table[n, 1 : n + 1]
        table[n + 1, 1 : n + 1] = joined
        table[n + 1, 1 : n + 2] = np.logaddexp(table[n + 1, 1 : n + 2], table[n, 0 : n + 1])
    return table


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """How many tables the customers of each dish take when they are all seated anew, everyone else staying.

    ``opening`` is the weight of opening a table against that of joining one, which is its customers less the
    ``discount``.  Up to 64 customers the number comes from its exact distribution over all seatings.  Of more, the
    further ones come in blocks of a sixteenth of those seated, which draw from the same odds.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    weights, first = log_seatings(round(discount, 3)), np.minimum(customers, EXACT)
    order = np.argsort(first, kind="stable")
    starts = np.searchsorted(first[order], np.arange(2, EXACT + 2))
    for n, lo, hi in zip(range(2, EXACT + 1), starts, starts[1:]):
        if lo < hi:
            rows, choices = order[lo:hi], np.arange(1, n + 1)
            logs = weights[n, 1 : n + 1] + np.log(opening[rows])[:, None] * choices
            odds = np.exp(logs - logs.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[rows] = 1 + (odds < rng.random(len(rows))[:, None] * odds[:, -1:]).sum(axis=1)
    rows, seated = np.flatnonzero(customers > EXACT), EXACT
    while len(rows):
        block = np.minimum(seated // 16, customers[rows] - seated)
        tables[rows] += rng.binomial(block, opening[rows] / (opening[rows] + seated - discount * tables[rows]))
        seated += seated // 16
        rows = rows[customers[rows] > seated]
    return tables
