"""Which words stand where: slices of a corpus as numbers of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.arrays import text_slices

SPACE = " \t\n\v\f\r"
SLICE_BYTES, SLICE_ROWS = 16 << 20, 1 << 16


def corpus_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about 16 MB of text and 65,536 rows; a longer text is a slice of its own."""
    for batch in batches:
        for lo in range(0, batch.num_rows, SLICE_ROWS):
            yield from text_slices(batch.slice(lo, SLICE_ROWS), "text", SLICE_BYTES)


def word_places(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of the word at each place in the texts, and how many places each text has.

    Words are runs without white space, with A to Z in lower case.  Each text ends with the empty word, so the word before a
    place is that of the place before it, and the first word of a text follows an end.
    """
    plain = pc.ascii_trim(pc.ascii_lower(pc.fill_null(texts, "")), SPACE)
    parts = pc.split_pattern_regex(pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(plain, "", " ")), r"[\x20\x09-\x0D]+")
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), pc.list_value_length(parts).to_numpy(zero_copy_only=False)
