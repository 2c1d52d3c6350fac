"""Similarity join of documents on their word n-grams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.near_texts import near_texts
from riskpanel.llm.shingles import word_shingles


def ngram_join(docs: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Joins documents whose sets of ``words``-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row for each row of ``docs``: ``key``, ``class_id`` (smallest key
    reachable by links, itself included) and ``n_links`` (other rows linked directly).
    Case and punctuation don't count.  A text of fewer words is one n-gram; texts
    without words, null and empty ones included, link only with equal ones.  Rows that
    repeat a key are documents of their own in the counts.  Pairs at the threshold are
    found with chance ``recall``, more similar ones with a higher one.
    """
    # The text's hash tells rows apart that repeat a key with another text.
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")).alias("id"), F.col(text).alias("text"))
    found = near_texts(rows, partial(word_shingles, size=words), threshold, recall)
    classes = found.groupBy("component").agg(F.min("id.key").alias("class_id"))
    return found.join(classes, "component").select(F.col("id.key").alias(key), "class_id", "n_links")
