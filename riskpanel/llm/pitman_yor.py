"""A hierarchical Pitman-Yor language model of a corpus, seated by Gibbs sampling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import offsets, pack, sums, unpack
from riskpanel.llm.seating import draw_tables
from riskpanel.llm.word_pairs import Grid, SlicePairs, cell_pairs, coded_slices, number_words, paired_words
from riskpanel.session import materialize

STRENGTH = 1.0


@dataclass
class Seating:
    """Totals of all restaurants after a sweep: one for each word, where those that follow it are seated, and the root that they share."""

    totals: DataFrame  # of each group of words: tables in the words' own restaurants, and the words' customers and tables in the root
    customers: int  # in the root
    tables: int
    discount: float
    top_discount: float

    def top(self, customers: np.ndarray, tables: np.ndarray, words: int) -> np.ndarray:
        """Probability of words in the root, which draws on all words and one unknown alike."""
        return (customers - self.top_discount * tables + self.opening(words)) / (STRENGTH + self.customers)

    def opening(self, words: int) -> float:
        return (STRENGTH + self.top_discount * self.tables) / (words + 1)


def share(once: int, twice: int) -> float:
    """The usual estimate of a discount, from what occurs once and twice."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))


def met(totals: DataFrame, grid: Grid, turn: int) -> DataFrame:
    """Sends the totals of each group of words to the cells that it shares with every group, as first and as second words."""
    others = F.sequence(F.lit(0), F.lit(grid.groups - 1))
    first = totals.select(F.explode(F.transform(others, lambda g: F.col("group") * grid.groups + g)).alias("cell"), F.col("own").alias("a"), F.lit(None).cast("binary").alias("b"))
    second = totals.select(F.explode(F.transform(others, lambda g: g * grid.groups + F.col("group"))).alias("cell"), F.col("customers").alias("a"), F.col("tables").alias("b"))
    return first.unionByName(second).select(F.col("cell").cast("long").alias("cell"), F.lit(turn).alias("turn"), "a", "b")


def cell_totals(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By turn: tables in the restaurants of a cell's first words, and customers and tables of its second words in the root."""
    found: dict[int, list] = {}
    for row in rows.to_pylist():
        parts = found.setdefault(row["turn"], [None] * 3)
        if row["b"] is None:
            parts[0] = unpack(row["a"])
        else:
            parts[1:] = unpack(row["a"]), unpack(row["b"])
    return {turn: tuple(parts) for turn, parts in found.items()}


def draw_cell(n: np.ndarray, pairs: np.ndarray, totals: tuple, before: Seating, grid: Grid, place: list[int]) -> np.ndarray:
    """Seats all customers of a cell anew, given the totals before; the same place gives the same tables again."""
    own, customers, tables = totals
    opening = (STRENGTH + before.discount * own)[pairs // grid.width] * before.top(customers, tables, grid.words)[pairs % grid.width]
    return draw_tables(n, opening, before.discount, np.random.default_rng(place))


def sweep(cells: DataFrame, before: Seating | None, grid: Grid, turn: int, seed: int) -> Seating:
    """Seats all customers anew, given the totals of the sweep before; without one, each word has one table wherever it occurs.

    All cells are seated at once.  Each table of a word's restaurant is a customer of the root, whose tables are drawn after those.
    """
    settings = before and Seating(None, before.customers, before.tables, before.discount, before.top_discount)

    def seat(key: tuple, cell: pa.Table, totals: pa.Table | None = None) -> pa.Table:
        number = key[0].as_py()
        pairs, n, _, _ = cell_pairs(cell)
        tables = np.minimum(n, 1) if totals is None else draw_cell(n, pairs, cell_totals(totals)[turn - 1], settings, grid, [seed, turn, number])
        once, twice = int((n == 1).sum()), int((n == 2).sum())
        ends = [np.bincount(side, tables, grid.width).astype(np.int64) for side in (pairs // grid.width, pairs % grid.width)]
        return pa.Table.from_pylist([
            {"group": number // grid.groups, "first": True, "tables": pack(ends[0]), "once": once, "twice": twice},
            {"group": number % grid.groups, "first": False, "tables": pack(ends[1]), "once": 0, "twice": 0},
        ], seated)

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        group, totals = key[0].as_py(), np.zeros((2, grid.width), np.int64)
        for first, tables in zip(rows["first"].to_pylist(), rows["tables"].to_pylist()):
            totals[0 if first else 1] += unpack(tables)
        own, customers = totals
        if settings is None:
            tables = np.minimum(customers, 1)
        else:
            tables = draw_tables(customers, np.full(grid.width, settings.opening(grid.words)), settings.top_discount, np.random.default_rng([seed, turn, group, 1]))
        row = {"group": group, "own": pack(own), "customers": pack(customers), "tables": pack(tables), "n_customers": int(customers.sum()), "n_tables": int(tables.sum())}
        row |= {"once": sum(rows["once"].to_pylist()), "twice": sum(rows["twice"].to_pylist())}
        return pa.Table.from_pylist([row | {"top_once": int((customers == 1).sum()), "top_twice": int((customers == 2).sum())}], added)

    seated = pa.schema([("group", pa.int32()), ("first", pa.bool_()), ("tables", pa.binary()), ("once", pa.int64()), ("twice", pa.int64())])
    counts = ["n_customers", "n_tables", "once", "twice", "top_once", "top_twice"]
    added = pa.schema([("group", pa.int32()), *((n, pa.binary()) for n in ("own", "customers", "tables")), *((n, pa.int64()) for n in counts)])
    dealt, kind = cells.groupBy("cell"), "group int, first boolean, tables binary, once long, twice long"
    if before is None:
        found = dealt.applyInArrow(lambda key, cell: seat(key, cell), kind)
    else:
        found = dealt.cogroup(met(before.totals, grid, turn - 1).groupBy("cell")).applyInArrow(lambda key, cell, totals: seat(key, cell, totals) if len(cell) else seated.empty_table(), kind)
    totals = materialize(found.groupBy("group").applyInArrow(add, "group int, own binary, customers binary, tables binary, " + ", ".join(f"{n} long" for n in counts)), "seated")
    customers, tables, once, twice, top_once, top_twice = (n or 0 for n in totals.agg(*(F.sum(n) for n in counts)).first())
    return Seating(totals, customers, tables, before.discount if before else share(once, twice), before.top_discount if before else share(top_once, top_twice))


def pair_scores(cells: DataFrame, numbers: DataFrame, states: dict[int, Seating], grid: Grid, seed: int) -> DataFrame:
    """Logarithm of the probability of every pair's second word after its first, for each slice and cell in the order of its pairs.

    Probabilities are averaged over all states but the first, from which the second was drawn.
    """
    settings = {turn: Seating(None, s.customers, s.tables, s.discount, s.top_discount) for turn, s in states.items()}
    start = min(states)

    def score(key: tuple, cell: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(cell):
            return scored.empty_table()
        number, totals = key[0].as_py(), cell_totals(rows)
        pairs, n, at, bounds = cell_pairs(cell)
        first, second, chance = pairs // grid.width, pairs % grid.width, np.zeros(len(pairs))
        for turn in range(start + 1, start + len(settings)):
            state, (own, customers, top_tables) = settings[turn], totals[turn]
            tables = draw_cell(n, pairs, totals[turn - 1], settings[turn - 1], grid, [seed, turn, number])
            chance += n - state.discount * tables + (STRENGTH + state.discount * own[first]) * state.top(customers, top_tables, grid.words)[second]
        followed = np.zeros(grid.width, np.int64)
        counts = totals[-1][0]
        followed[: len(counts)] = counts  # each time a word occurs, one word or end follows it
        logs = np.log10(chance / ((len(settings) - 1) * (STRENGTH + followed[first]))).astype(np.float32)[at]
        return pa.Table.from_pylist([{"slice": s, "cell": number, "logs": pack(logs[lo:hi])} for s, lo, hi in zip(cell["slice"].to_pylist(), bounds, bounds[1:])], scored)

    scored = pa.schema([("slice", pa.int64()), ("cell", pa.int64()), ("logs", pa.binary())])
    none = F.lit(None).cast("binary")
    sent = met(numbers.where("slice is null").select("group", F.col("counts").alias("own"), none.alias("customers"), none.alias("tables")), grid, -1).where("a is not null")
    for turn, state in states.items():
        sent = sent.unionByName(met(state.totals, grid, turn))
    return cells.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(score, "slice long, cell long, logs binary")


def text_scores(slices: DataFrame, numbers: DataFrame, scores: DataFrame, grid: Grid) -> DataFrame:
    """Adds up the logarithms of every text's word probabilities."""
    kind = slices.schema["keys"].dataType.elementType.simpleString()

    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        tables = []
        for row, keys in zip(left.drop_columns("keys").to_pylist(), left["keys"].combine_chunks()):
            parts = right.to_pylist()
            own = SlicePairs.of(row, [p for p in parts if p["logs"] is None], grid)
            logs = np.concatenate([unpack(p["logs"], np.float32) for p in sorted((p for p in parts if p["logs"] is not None), key=lambda p: p["cell"])])
            lengths = unpack(row["lengths"])
            text = np.repeat(np.arange(len(lengths)), lengths)
            base = np.log10((own.counts + 1) / (grid.tokens + grid.words + 1))
            values = [np.bincount(text, v, len(lengths)) for v in (base, logs[own.at].astype(np.float64))]
            tables.append(pa.Table.from_arrays([keys.values, pa.array(lengths), pa.array(sums(own.counts > 0, offsets(lengths))), *map(pa.array, values)], ["key", *SUMS]))
        return pa.concat_tables(tables)

    answers = numbers.where("slice is not null").select("slice", "group", "numbers", "counts").unionByName(scores, allowMissingColumns=True)
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(add, f"key {kind}, n_tokens long, n_known long, base_score double, score double")


SUMS = ["n_tokens", "n_known", "base_score", "score"]


def language_model_scores(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", burn_in: int = 2, samples: int = 3, seed: int = 42) -> DataFrame:
    """Scores whole texts under a language model of the rows for which ``training`` holds.

    Tokens are the words of a text, with A to Z in lower case, and one end.  Each word is a context with a restaurant of its own, in
    which the tokens that follow it are seated; the first word of a text follows an end.  The tables of all contexts are customers of
    the one root restaurant.  Gibbs sweeps seat everyone anew: ``burn_in`` to settle the totals, then ``samples``, over which
    predictions are averaged.

    Returns for each row: ``key``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability by the tokens' frequencies plus one) and ``score`` (that of the model).  Null texts are empty.  Without any
    training text every token is unknown, with a probability of 1.
    """
    slices = coded_slices(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), training.alias("training")))
    numbers, grid = number_words(slices)
    cells = paired_words(slices, numbers, grid)
    states = {0: sweep(cells, None, grid, 0, seed)}
    for turn in range(1, burn_in + samples + 1):
        states[turn] = sweep(cells, states[turn - 1], grid, turn, seed)
    last = {turn: state for turn, state in states.items() if turn >= burn_in}
    found = materialize(text_scores(slices, numbers, pair_scores(cells, numbers, last, grid, seed), grid), "text-scores")
    cells.unpersist()
    slices.unpersist()
    return found.select(F.col("key").alias(key), *SUMS[:2], F.lit(grid.tokens).cast("long").alias("train_tokens"), *SUMS[2:])
