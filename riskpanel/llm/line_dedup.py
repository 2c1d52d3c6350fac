"""Keeps one of each group of lines that are alike across all documents."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.frames import free_name
from riskpanel.llm.near_texts import near_texts
from riskpanel.llm.shingles import character_shingles
from riskpanel.session import materialize

# White space within a line other than a space.
ODD_SPACES = "\t\x0b\f\r\u00a0"


def plain(text: Column) -> Column:
    """What is compared of a text's lines, but for spaces at their ends: lower case and single spaces."""
    spaced = reduce(or_, (F.contains(text, F.lit(space)) for space in ["  ", *ODD_SPACES]))
    return F.lower(F.when(spaced, F.regexp_replace(text, f"[ {ODD_SPACES}]+", " ")).otherwise(text))


def dedup_lines(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes lines whose like stands in an earlier document or earlier in the same one.

    Lines are alike if their sets of 8-character shingles, in lower case and with single
    spaces, have a Jaccard similarity of ``threshold`` or more; of all lines connected so,
    the one of the smallest ``key`` and line number stays.  A line of up to 8 characters is one
    shingle, so it is like equal ones only.  Blank lines always stay.

    Returns ``docs`` with ``text`` cleaned and ``n_removed``, the number of lines taken
    out.  A document may end up empty but stays a row.  Null texts and rows without a key
    stay as they are.  Rows that repeat a key are documents of their own, in the order of
    their texts' hashes; of rows that repeat the text too, one keeps its lines.
    """
    # Key and text hash name a row's text whatever order the rows are read in.
    digest = F.xxhash64(text)
    lines = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), digest.alias("digest"), F.posexplode(F.split(plain(F.col(text)), "\n")).alias("place", "line"))
    lines = lines.select(F.struct("doc", "digest", "place").alias("id"), F.trim("line").alias("text")).where("text != ''")
    lines = materialize(lines, "lines")
    found = near_texts(lines, character_shingles, threshold, recall).where("n_links > 0").select("id", "component")
    groups = found.groupBy("component").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    removed = found.join(groups, "component").where("id > first").groupBy("id.doc", "id.digest").agg(F.collect_set("id.place").alias("places"))
    removed = materialize(removed, "removed-lines")

    own, mark, gone, parts, copy = (free_name(c, docs) for c in ("doc", "digest", "places", "parts", "copy"))
    rows = docs.drop("n_removed").withColumn(mark, digest)
    rows = rows.withColumn(copy, F.row_number().over(Window.partitionBy(key, mark).orderBy(F.lit(0))))
    again = F.col(key).isNotNull() & (F.col(copy) > 1)
    removed = removed.select(F.col("doc").alias(own), F.col("digest").alias("_" + mark), F.col("places").alias(gone))
    rows = rows.join(removed, (F.col(key) == F.col(own)) & (F.col(mark) == F.col("_" + mark)), "left")
    # A column of its own, as an expression within transform() would split the text anew for each line.
    rows = rows.withColumn(parts, F.when(F.col(gone).isNotNull() | again, F.split(F.col(text), "\n")))
    places = F.sequence(F.lit(0), F.size(parts) - 1)
    rows = rows.withColumn(gone, F.when(again, F.filter(places, lambda i: F.trim(plain(F.get(parts, i))) != "")).otherwise(F.col(gone)))
    cleaned = F.array_join(F.transform(F.array_except(places, F.col(gone)), lambda i: F.get(parts, i)), "\n")
    rows = rows.withColumns({text: F.when(F.col(gone).isNull(), F.col(text)).otherwise(cleaned), "n_removed": F.coalesce(F.size(gone), F.lit(0))})
    return rows.drop(own, mark, "_" + mark, gone, parts, copy)
