"""Groups the spellings of a word under its most frequent form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.near_words import near_words
from riskpanel.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column | str, least: int = 1) -> Column:
    """All maximal runs of at least ``least`` Latin letters in a text, as an array."""
    return F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))


def plain_letters(word: Column | str) -> Column:
    """The word with A to Z in lower case; other letters stay."""
    return F.translate(word, UPPER, LOWER)


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from word to word to its end: every turn doubles the steps taken.  Returns ``word`` and ``root``."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(further, "root", "left"), "forms")
        if moved.where("next is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, least: int = 7, times: int = 2, ratio: int = 10) -> DataFrame:
    """Finds for each word the far more frequent one that it is probably a variant of.

    ``words`` has one row in ``word`` for each occurrence.  Words of at least ``least`` characters that occur ``times`` times
    or more count.  Two are near if one inserted, deleted or replaced character turns one into the other.  A
    word's ``form`` is its most frequent near word (the first in code-point order of equally frequent ones) if that
    occurs at least ``ratio`` times as often, else null.

    Returns for each distinct word: ``word``, ``form``, ``root`` (the last word reached by following forms, itself
    without a form), ``n`` (occurrences), ``n_near`` and ``form_n``.  Null words are left out; an empty table gives no rows.
    """
    counted = words.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)
    counted = materialize(counted, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    chosen = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    found = counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen.getField("near").alias("form"), (-chosen.getField("less")).alias("form_n"))
    found = materialize(found, "spellings")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
