"""Main text of web pages, by what a host repeats across its pages.

The blocks of many pages of a host are laid end to end as one stream of words.
A suffix array of the stream brings equal runs together, so runs that recur on
several pages (menus, notices, footers) are found whatever their markup.  Runs of
hosts too large for one stream are counted over all streams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import offsets, sums
from riskpanel.llm.html_blocks import MAIN, OPEN, WRAPPED, page_blocks

SLICE_CHARS = 8 << 20
RUN_WORDS = 8
RUN_PAGES = 3
ANCHOR_WORDS = 4
KEYS = "slice long, bucket long, keys binary"


@dataclass
class WordStream:
    """The blocks of many pages, and their words end to end."""

    texts: list[str]
    places: np.ndarray  # where in its page each block stands
    pages: np.ndarray  # of each block
    bounds: np.ndarray  # of each block's words
    words: np.ndarray  # numbers; the same word on two hosts is two words, so that runs only match within a host
    word_pages: np.ndarray
    hashes: np.ndarray  # of each word and its host, the same in every stream


def read_pages(htmls: list[str], hosts: list[str]) -> WordStream:
    blocks = [(text, place, page) for page, html in enumerate(htmls) for text, place in page_blocks(html)]
    texts = [b[0] for b in blocks]
    places, pages = (np.array([b[i] for b in blocks], np.int64) for i in (1, 2))
    words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    bounds = offsets(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    coded = words.flatten().dictionary_encode()
    numbers, word_pages = coded.indices.to_numpy(zero_copy_only=False), np.repeat(pages, np.diff(bounds))
    names, host = np.unique(np.array(hosts, object), return_inverse=True)
    host_hashes, word_hashes = (pd.util.hash_array(np.array(v, object), categorize=False) for v in (names, coded.dictionary.to_pylist()))
    hashes = word_hashes[numbers] + host_hashes[host[word_pages]] * np.uint64(3)
    return WordStream(texts, places, pages, bounds, numbers + host[word_pages] * np.int64(len(coded.dictionary)), word_pages, hashes)


def order_suffixes(words: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffix at each place by its first ``depth`` words (a power of two); equal runs have equal ranks.

    Prefix doubling: ranks by one word, then two, four and so on, each from two ranks of the step before.
    """
    ranks = np.unique(words, return_inverse=True)[1].astype(np.int64)
    width = 1
    while width < depth:
        after = np.zeros(len(ranks), np.int64)
        after[: len(ranks) - width] = ranks[width:] + 1
        ranks = np.unique(ranks << 32 | after, return_inverse=True)[1].astype(np.int64)
        width *= 2
    return ranks


def repeated_places(words: np.ndarray, pages: np.ndarray, depth: int = RUN_WORDS, least: int = RUN_PAGES) -> np.ndarray:
    """Which places of a stream lie in a run of ``depth`` words that recurs on ``least`` pages or more.

    ``pages`` numbers the page of each place in ascending order.  Longer runs are covered by the runs in them.
    """
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= depth:
        ranks = order_suffixes(words, depth)
        whole = np.flatnonzero(pages[: len(pages) - depth + 1] == pages[depth - 1 :])  # runs don't cross pages
        order = whole[np.argsort(ranks[whole], kind="stable")]
        rank, page = ranks[order], pages[order]
        new_page = np.ones(len(order), bool)
        new_page[1:] = (rank[1:] != rank[:-1]) | (page[1:] != page[:-1])
        on_pages = np.bincount(rank, new_page, minlength=len(words))
        starts = order[on_pages[rank] >= least]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + depth, -1)
    return np.cumsum(covered)[:-1] > 0


def pick_blocks(places: np.ndarray, pages: np.ndarray, sizes: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which blocks are main text.

    In a page that marks its main text, those within the mark, repeated or not: an
    article that others copy or quote is still whole.  In any other page, those
    that aren't mostly repeated (``repeated`` of their ``sizes`` words).  If such a page
    has an article within a form or a wrapper named like a sidebar, and that has more words than
    these blocks, it is the main text.  Blocks in menus, footers and the like never are.
    """
    count = pages.max() + 1 if len(pages) else 0
    marked = np.zeros(count, bool)
    marked[pages[places == MAIN]] = True
    free = (places == OPEN) & (2 * repeated <= sizes)
    wrapped = np.bincount(pages, sizes * (places == WRAPPED), count) > np.bincount(pages, sizes * free, count)
    return np.where(marked[pages], places == MAIN, np.where(wrapped[pages], places == WRAPPED, free))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on; the last places have none."""
    count = max(len(hashes) - width + 1, 0)
    found = np.zeros(count, np.uint64)
    for i in range(width if count else 0):
        found = (found ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


def run_anchors(hashes: np.ndarray) -> np.ndarray:
    """For the run from each place on, the least hash of the shorter runs within it.

    Neighbouring runs mostly share it, and equal runs always do, so a run can only recur where its anchor does.
    """
    short, count = run_hashes(hashes, ANCHOR_WORDS), max(len(hashes) - RUN_WORDS + 1, 0)
    return np.minimum.reduce([short[i : i + count] for i in range(RUN_WORDS - ANCHOR_WORDS + 1)])


def whole_runs(stream: WordStream) -> np.ndarray:
    """Which runs lie within one page."""
    return stream.word_pages[: max(len(stream.words) - RUN_WORDS + 1, 0)] == stream.word_pages[RUN_WORDS - 1 :]


def page_keys(keys: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """The keys in order, each once for every page that has it; ``RUN_PAGES`` times are enough to tell that it recurs."""
    order = np.lexsort((pages, keys))
    keys, pages = keys[order], pages[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (pages[1:] != pages[:-1])
    keys = keys[new]
    return keys[np.arange(len(keys)) - np.searchsorted(keys, keys) < RUN_PAGES]


@dataclass
class KeyFormat:
    """How keys travel: dealt to ``1 << bits`` buckets by their first bits, with as many of their last ones as ``kind`` holds."""

    bits: int
    kind: type

    def cut(self, keys: np.ndarray) -> np.ndarray:
        """The part of each key that travels."""
        shift = np.uint64(64 - self.bits)
        return keys >> shift << shift | keys.astype(self.kind)

    def pack(self, number: int, keys: np.ndarray) -> pa.Table:
        """Rows of a slice's sorted keys, one for each bucket."""
        buckets, starts = np.unique(keys >> np.uint64(64 - self.bits), return_index=True)
        rows = [part.tobytes() for part in np.split(keys.astype(self.kind), starts[1:])][: len(buckets)]
        return pa.table({"slice": pa.array([number] * len(buckets), pa.int64()), "bucket": buckets.astype(np.int64), "keys": pa.array(rows, pa.binary())})

    def unpack(self, rows: pa.Table) -> np.ndarray:
        parts = [np.frombuffer(k, self.kind) | np.uint64(b << 64 - self.bits) for b, k in zip(rows["bucket"].to_pylist(), rows["keys"].to_pylist())]
        return np.concatenate([np.zeros(0, np.uint64), *parts])

    def recurring(self, sent: DataFrame) -> DataFrame:
        """For each slice, those of its keys that ``RUN_PAGES`` pages or more have over all slices."""

        def count(rows: pa.Table) -> pa.Table:
            parts = [np.frombuffer(k, self.kind) for k in rows["keys"].to_pylist()]
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            keys = keys[n >= RUN_PAGES]
            return rows.set_column(2, "keys", pa.array([np.intersect1d(part, keys).tobytes() for part in parts], pa.binary())).filter(pc.binary_length(pc.field("keys")) > 0)

        return sent.groupBy("bucket").applyInArrow(count, KEYS)


def recurring_runs(dealt: DataFrame, bits: int) -> tuple[DataFrame, KeyFormat]:
    """The runs that recur on hosts whose pages are spread over slices, for each slice that has them.

    Anchors are counted first, by a part of their hash: they are fewer than runs and leave out most text that doesn't recur.
    The other runs are then counted by whole hashes.
    """
    short, long = KeyFormat(bits, np.uint32), KeyFormat(bits, np.uint64)

    def spread_pages(pages: pa.Table) -> WordStream:
        pages = pages.filter(pages["spread"])
        return read_pages(pages["html"].to_pylist(), pages["host"].to_pylist())

    def anchors(pages: pa.Table) -> pa.Table:
        stream = spread_pages(pages)
        whole = np.flatnonzero(whole_runs(stream))
        return short.pack(pages["slice"][0].as_py(), page_keys(run_anchors(stream.hashes)[whole], stream.word_pages[whole]))

    def runs(pages: pa.Table, found: pa.Table) -> pa.Table:
        if not found.num_rows:
            return long.pack(0, np.zeros(0, np.uint64))
        stream = spread_pages(pages)
        likely = np.flatnonzero(whole_runs(stream) & np.isin(short.cut(run_anchors(stream.hashes)), short.unpack(found)))
        return long.pack(pages["slice"][0].as_py(), page_keys(run_hashes(stream.hashes, RUN_WORDS)[likely], stream.word_pages[likely]))

    found = short.recurring(dealt.groupBy("slice").applyInArrow(anchors, KEYS))
    return long.recurring(dealt.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(runs, KEYS)), long


def main_texts(htmls: list[str], hosts: list[str], recurring: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Main text of each page, and how many of its words lie in runs that recur on its host, here or by the hashes in ``recurring``."""
    stream = read_pages(htmls, hosts)
    covered = repeated_places(stream.words, stream.word_pages)
    if len(recurring):
        starts = np.flatnonzero(whole_runs(stream) & np.isin(run_hashes(stream.hashes, RUN_WORDS), recurring))
        for i in range(RUN_WORDS):
            covered[starts + i] = True
    repeated = sums(covered, stream.bounds)
    kept = np.flatnonzero(pick_blocks(stream.places, stream.pages, np.diff(stream.bounds), repeated))
    found: list[list[str]] = [[] for _ in htmls]
    for i in kept.tolist():
        found[stream.pages[i]].append(stream.texts[i])
    return ["\n".join(own) for own in found], np.bincount(stream.pages[kept], repeated[kept], len(htmls)).astype(np.int64)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Extracts the main text of each page from its whole html.

    Returns one row for each row of ``pages``: ``key``, ``url``, ``text`` (blocks
    joined by line breaks, empty if none), ``n_chars`` and ``n_repeated``, the number
    of the text's words in runs that recur on the host.  Null or empty html gives an
    empty text, and pages without a url count as one host.

    Pages meet in slices of about ``slice_chars`` characters.  A host of up to that size lies in
    one slice; the pages of a larger one are spread, and its runs are counted over all slices.
    """
    name = F.lower(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"), F.coalesce(name, F.lit("")).alias("host"))
    sizes = rows.groupBy("host").agg(F.sum(F.length("html")).alias("size"))
    total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    slices = (total or 0) // slice_chars + 1
    # Each of these hosts fills a slice or more, so they are few enough for a broadcast.
    large = sizes.where(F.col("size") > slice_chars).select("host", F.lit(True).alias("large"))
    spread = F.coalesce("large", F.lit(False))
    number = F.pmod(F.when(spread, F.xxhash64("key", "url", "html")).otherwise(F.xxhash64("host")), F.lit(slices))
    dealt = rows.join(F.broadcast(large), "host", "left").select(number.alias("slice"), "key", "url", "html", "host", spread.alias("spread"))

    def extract(part: pa.Table, recurring: np.ndarray) -> pa.Table:
        texts, repeated = main_texts(part["html"].to_pylist(), part["host"].to_pylist(), recurring)
        columns = [part["key"], part["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64()), pa.array(repeated)]
        return pa.Table.from_arrays(columns, [key, url, "text", "n_chars", "n_repeated"])

    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (key, url)]
    schema = ", ".join([*kinds, "text string, n_chars long, n_repeated long"])
    if (largest or 0) <= slice_chars:
        return dealt.groupBy("slice").applyInArrow(lambda part: extract(part, np.zeros(0, np.uint64)), schema)
    runs, form = recurring_runs(dealt, max(slices.bit_length(), 4))
    return dealt.groupBy("slice").cogroup(runs.groupBy("slice")).applyInArrow(lambda part, found: extract(part, form.unpack(found)), schema)
