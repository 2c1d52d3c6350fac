"""Pairs of words one edit apart, by composing a vocabulary's acceptor with a one-edit transducer and itself."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.frames import whole_groups
from riskpanel.session import materialize

GROUP_WORDS = 10_000
State = tuple[dict[str, int], bool]


def minimal_acceptor(words: list[str]) -> tuple[list[State], int]:
    """States (arcs by character, whether a word may end) of the smallest automaton that accepts the sorted, distinct ``words``, and its start."""
    states, known = [], {}
    path: list[list] = [[{}, False]]  # states along the last word, which later words may still change

    def close(length: int, last: str) -> None:
        while len(path) > length + 1:
            arcs, final = path.pop()
            shape = (final, *arcs.items())
            if shape not in known:
                known[shape] = len(states)
                states.append((arcs, final))
            path[-1][0][last[len(path) - 1]] = known[shape]

    last = ""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(common, last)
        path.extend([{}, False] for _ in word[common:])
        path[-1][1] = True
        last = word
    close(0, last)
    states.append(tuple(path[0]))
    return states, len(states) - 1


def composed_pairs(words: list[str]) -> set[tuple[str, str]]:
    """Pairs of the sorted, distinct ``words`` that differ by one inserted or replaced character, each once.

    Walks the composition of the acceptor, a transducer that makes exactly one edit, and the
    acceptor again.  Before the edit both acceptors are in one state; after it they read the same characters.
    """
    states, start = minimal_acceptor(words)
    found = set()
    walk: list[tuple] = [(start, start, False, None)]
    while walk:
        one, other, edited, path = walk.pop()
        arcs, final = states[one]
        if edited:
            more, ends = states[other]
            if final and ends:
                steps, back = [], path
                while back:
                    back, a, b = back
                    steps.append((a, b))
                steps.reverse()
                found.add(("".join(a for a, _ in steps), "".join(b for _, b in steps)))
            for letter in arcs.keys() & more.keys() if len(arcs) > 1 else arcs:
                if letter in more:
                    walk.append((arcs[letter], more[letter], True, (path, letter, letter)))
            continue
        choices = list(arcs.items())
        for i, (letter, after) in enumerate(choices):
            walk.append((after, after, False, (path, letter, letter)))
            walk.append((one, after, True, (path, "", letter)))
            for replaced, instead in choices[:i]:
                walk.append((instead, after, True, (path, replaced, letter)))
    return found


def shared_state(word: Column, left: Column, right: Column) -> Column:
    """Names the words that have the first ``left`` and the last ``right`` characters in common."""
    return F.xxhash64("base", left, right, F.left(word, left), F.right(word, right))


def start_groups(words: DataFrame) -> DataFrame:
    """Deals words into groups by the states their halves lead to, so that each pair one edit apart shares a group.

    Of two such words, the edit lies behind the first half of the shorter one or before its second half, so they share
    the other half.  Groups of over 10,000 words are split again by the halves of what they don't share yet, until no
    more than one character is left, which the alphabet bounds.
    """
    base, half = F.explode(F.array(F.length("word") - 1, F.length("word"))), F.floor(F.col("base") / 2).cast("int")
    zero = F.lit(0)
    rest = words.withColumn("base", base).withColumns({"left": zero, "right": zero, "half": half})
    ready = None
    while True:
        free = F.col("base") - F.col("left") - F.col("right")
        sides = F.array(F.struct((F.col("left") + F.col("half")).alias("left"), "right"), F.struct("left", (F.col("right") + free - F.col("half")).alias("right")))
        dealt = rest.withColumn("side", F.explode(sides)).select("word", "n", "base", "side.*")
        dealt = dealt.withColumn("state", shared_state(F.col("word"), F.col("left"), F.col("right")))
        sizes = dealt.groupBy("state").agg(F.count("*").alias("size")).where("size > 1")
        dealt = materialize(dealt.join(sizes, "state"), "word-groups")
        small = (F.col("size") <= GROUP_WORDS) | (free <= 1)
        done = dealt.where(small).select("state", "word", "n")
        ready = done if ready is None else ready.unionByName(done)
        large = dealt.where(~small)
        if large.isEmpty():
            return ready
        rest = large.select("word", "n", "base", "left", "right").withColumn("half", F.floor(free / 2).cast("int"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, unique, and ``n``) that differ by exactly one inserted, deleted or replaced character.

    Returns ``word``, ``near`` and ``near_n``, in both directions, each pair once.
    """

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["state"]):
            members: dict[int, dict[str, int]] = {}
            for state, word, n in zip(*(table[c].to_pylist() for c in ("state", "word", "n"))):
                members.setdefault(state, {})[word] = n
            rows = []
            for group in members.values():
                for one, other in composed_pairs(sorted(group)):
                    rows += [(one, other, group[other]), (other, one, group[one])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "near", "near_n"])

    groups = start_groups(words).repartition("state").sortWithinPartitions("state")
    return groups.mapInArrow(compose, "word string, near string, near_n long").distinct()
