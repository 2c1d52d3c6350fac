"""A text-quality classifier: boosted trees over statistics of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrays import string_bytes, sums, text_slices
from riskpanel.llm.boosted_trees import Trees, fit_trees
from riskpanel.llm.frames import free_name

TRAINING_ROWS = 20_000
# Each byte of a slice takes some forty in arrays.
SLICE_BYTES = 1 << 20


def byte_classes() -> dict[str, np.ndarray]:
    """Which byte values belong to each class of characters."""
    members = {
        "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "wide": range(128, 256), "blank": b" \t\r", "line": b"\n",
        "stop": b".", "comma": b",;:", "shout": b"!?", "quote": b"'\"()-", "bar": b"|", "mark": b"*#$%&@^~`_=+<>[]{}\\/",
    }
    return {name: np.isin(np.arange(256), list(values)) for name, values in members.items()}


def repeated_words(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of the starts whose word, with the blank after it, has the same weighted byte sum as the word before."""
    if not len(starts):
        return starts
    lengths = np.diff(starts, append=len(flat))
    weights = np.arange(starts[0], len(flat)) - np.repeat(starts, lengths) + 1
    codes = np.add.reduceat(flat[starts[0] :] * weights, starts - starts[0])
    return starts[1:][codes[1:] == codes[:-1]]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of features for each text: shares of character classes, word and line lengths, repetition."""
    flat, bounds = string_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    classes = byte_classes()
    of = {name: member[flat] for name, member in classes.items()}
    count = {name: sums(is_in, bounds) for name, is_in in of.items()}
    space = of["blank"] | of["line"]
    first = np.zeros(len(flat), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    after_space = first.copy()
    after_space[1:] |= space[:-1]
    word_start = after_space & ~space
    words = np.maximum(sums(word_start, bounds), 1)
    letter = of["upper"] | of["lower"] | of["wide"]
    same = np.zeros(len(flat), bool)
    same[1:] = flat[1:] == flat[:-1]
    upper_pair = np.zeros(len(flat), bool)
    upper_pair[1:] = of["upper"][1:] & of["upper"][:-1]
    again = np.zeros(len(flat), bool)
    again[repeated_words(flat, np.flatnonzero(word_start))] = True
    features = [np.log1p(np.diff(bounds)), size / words, words / (count["line"] + 1)]
    features += [n / size for n in count.values()]
    features += [count["stop"] / words, count["shout"] / words, count["mark"] / words, count["bar"] / words]
    features += [sums(word_start & of["upper"], bounds) / words, sums(word_start & ~letter, bounds) / words]
    features += [sums(again & ~first, bounds) / words]
    features += [sums(same & ~first, bounds) / size, sums(upper_pair & ~first, bounds) / size]
    return np.stack(features, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text") -> Trees:
    """Fits the classifier on documents whose ``label`` is 0 or 1.

    Of more than ``rows`` labelled documents, an even sample by hash of ``key`` of
    about that many is used; only their statistics reach the driver.  Rows with a
    null key or label teach nothing.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                values = text_statistics(part.column("text"))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("label"), lists], ["key", "label", "values"])

    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    # The sample's size is bounded, so it can go to every task instead of the texts being shuffled.
    found = texts.join(F.broadcast(sample), "key").mapInArrow(measure, f"key {kind}, label int, values array<double>").toPandas()
    found = found.sort_values("key", kind="stable")
    return fit_trees(np.array(found["values"].tolist()), found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Trees, score: str = "score", text: str = "text") -> DataFrame:
    """Adds the column ``score``: how likely each row's whole text is of class 1, from 0 to 1.

    Only the text matters.  Null and empty texts get the score of an empty text.  A
    column that already has the name is replaced.
    """
    body = free_name("body", docs)
    kept = docs.drop(score).withColumn(body, F.coalesce(F.col(text), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, body, SLICE_BYTES):
                scores = pa.array(model.probability(text_statistics(rows.column(body))))
                names = [n for n in rows.schema.names if n != body]
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), scores], [*names, score])

    schema = docs.drop(score).schema.add(score, "double")
    return kept.mapInArrow(run, schema)
