"""Merkle fingerprints of documents and their neighbours, in DataFrame functions only.

The lines of a text are its paragraphs.  A leaf is the digest of a short run of
characters of one paragraph, a paragraph's digest covers its leaves, a section's a
few paragraphs, and the root all sections.  Equal roots test equality; where roots
differ, the sections, paragraphs and leaves that differ show where the edit lies.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_CHARS = 32
SECTION_PARAGRAPHS = 8
PART_BYTES = 64 << 20


def merkle_tree(text: Column) -> Column:
    """Paragraphs of a text, each as the array of its leaves' digests; null counts as empty, which is one empty paragraph."""
    runs = lambda paragraph: F.regexp_extract_all(paragraph, F.lit(rf"(?s).{{1,{LEAF_CHARS}}}"), F.lit(0))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.transform(runs(p), lambda run: F.xxhash64(run)))


def section_digests(tree: Column) -> Column:
    """Digests of the tree's sections in order; compare two texts' arrays to find the sections that differ."""
    paragraphs = F.transform(tree, lambda leaves: F.xxhash64(leaves, F.size(leaves)))
    starts = F.sequence(F.lit(1), F.size(tree), F.lit(SECTION_PARAGRAPHS))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(paragraphs, i, SECTION_PARAGRAPHS)))


def merkle_root(tree: Column) -> Column:
    """Lowercase hex of 64 digits that stands for the whole text."""
    return F.sha2(F.concat_ws(",", F.size(tree).cast("string"), F.transform(section_digests(tree), lambda d: d.cast("string"))), 256)


def likeness(tree: Column, other: Column) -> Column:
    """Share of leaves that two trees have in common, from 0 to 1; two empty texts are alike."""
    ours, theirs = F.array_distinct(F.flatten(tree)), F.array_distinct(F.flatten(other))
    total = F.size(ours) + F.size(theirs)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(ours, theirs)) / total)


def part_count(docs: DataFrame, least: int, text: str = "text") -> int:
    """How many parts of some 64 MB the texts fill, and ``least`` or more."""
    return max(least, (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES + 1)


def key_parts(docs: DataFrame, key: str, parts: int) -> list[int]:
    """Ascending values of ``key``, the largest included, that cut the rows into about ``parts`` parts of equal size."""
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], F.lit(20 * parts)).alias("cuts"), F.max(key).alias("top")).first()
    return sorted({*(cuts.cuts or []), cuts.top} - {None}) or [0]


def part_of(key: Column, bounds: list[int]) -> Column:
    """Number of bounds below ``key``, counted in two steps so that even many parts take few comparisons."""
    step = isqrt(len(bounds)) + 1
    chunks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    below = lambda values: F.size(F.filter(values, lambda b: b < key))
    chunk = below(F.lit([c[-1] for c in chunks]))
    return chunk * step + F.coalesce(below(F.get(F.array(*map(F.lit, chunks)), chunk)), F.lit(0))


def fingerprint_edits(docs: DataFrame, parts: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints each whole text, and the text that an edit of its second half makes of it.

    The edit replaces the last half (rounded down) of the text's code points by the
    first as many, or all, of the next document's, in descending order of the
    integer ``key``; after the last comes the first.  Returns ``key``, ``n_chars``,
    ``edited_sha256``, the roots ``fingerprint`` and ``edited_fingerprint``, and
    ``near_edited`` and ``near_next``, the likeness to the edited text and to the
    next document.  Null counts as the empty text.  Rows of equal key follow each
    other in order of their text; rows without a key come last.

    The key's range is cut into ``parts`` parts of equal row counts, each ordered by
    itself.  A part's top row also goes to the part above, to follow its last row,
    and that of the highest part to the lowest, so texts are shuffled only once.
    """
    bounds = key_parts(docs, key, parts)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), part_of(F.col(key), bounds).alias("home"))
    is_top = F.col("key").isin(bounds)
    both = F.array(F.struct(F.col("home").alias("part"), F.lit(0).alias("guest")), F.struct(((F.col("home") + 1) % len(bounds)).alias("part"), F.lit(1).alias("guest")))
    placed = rows.select("key", "text", F.inline(F.when(is_top, both).otherwise(F.slice(both, 1, 1))))
    placed = placed.repartition(len(bounds), "part")  # as many tasks as parts, so that they don't grow with the table

    order = Window.partitionBy("part").orderBy("guest", F.col("key").desc_nulls_last(), "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substr("next_text", F.lit(1), half))
    trees = (
        placed.withColumn("next_text", F.lead("text").over(order))
        .withColumns({"tree": merkle_tree(F.col("text")), "n_chars": F.length("text").cast("long")})
        .withColumn("next_tree", F.lead("tree").over(order))
        .where("guest = 0")
        .withColumn("edited", edited)
        .withColumn("edited_tree", merkle_tree(F.col("edited")))
    )
    return trees.select(
        F.col("key").alias(key),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle_root(F.col("tree")).alias("fingerprint"),
        merkle_root(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )
