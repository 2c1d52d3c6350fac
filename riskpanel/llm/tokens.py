"""Exact tokenizer output for batches of texts, paying for each distinct word once.

A tokenizer whose pre-tokenizer starts a new piece at a space before a word
gives a text the ids of its space-separated words, one after the other.  So a
batch is split at spaces, each distinct word is encoded by the library once, and
the ids are laid out again by word number.  A text in which a space touches
other white space is kept whole, because there a run of white space forms pieces
of its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.arrays import offsets, sums, take_runs

SPACE = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"
SPACE_RUN = f"{SPACE} (?:{SPACE}|$)"
KNOWN_WORDS = 1_000_000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words with their leading space, the word number at each place, and the bounds of each text's places."""
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, SPACE_RUN)
    kept = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    bounds = offsets(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    coded = parts.flatten().dictionary_encode()
    size = len(coded.dictionary)
    places = coded.indices.to_numpy(zero_copy_only=False) + np.int64(size)
    places[bounds[:-1]] -= size  # the first word of a text has no space before it
    used = np.zeros(2 * size, bool)
    used[places] = True
    places = (np.cumsum(used) - 1)[places]
    first, later = (coded.dictionary.filter(pa.array(half)) for half in (used[:size], used[size:]))
    places[bounds[kept]] = len(first) + len(later) + np.arange(len(kept))
    words = [first, pc.binary_join_element_wise("", later, " "), texts.take(pa.array(kept))]
    return pa.concat_arrays(words), places, bounds


class WordEncoder:
    """Encodes texts word by word, with a bounded memory of the words encoded before.

    ``encode`` gives the ids of a list of words end to end, and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.flat, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Number of each word in the memory, after encoding those that it lacks."""
        if len(self.known) > KNOWN_WORDS or len(self.flat) > 8 * KNOWN_WORDS:
            self.forget()
        found = pc.index_in(words, self.known)
        new = words.filter(pc.is_null(found))
        ids, lengths = self.encode(new.to_pylist())
        numbers = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        numbers[numbers < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.flat = np.concatenate([self.flat, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        return numbers

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text, without added special tokens."""
        words, places, bounds = split_words(texts)
        numbers = self.look_up(words)
        return sums(np.diff(self.bounds)[numbers][places], bounds)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the bounds of each text in them, without added special tokens."""
        words, places, bounds = split_words(texts)
        numbers = self.look_up(words)[places]
        lengths = self.bounds[numbers + 1] - self.bounds[numbers]
        return take_runs(self.flat, self.bounds[numbers], lengths), offsets(sums(lengths, bounds))


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and bounds with ``end_id`` after each text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer file of the ``tokenizers`` library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    return WordEncoder(encode)
