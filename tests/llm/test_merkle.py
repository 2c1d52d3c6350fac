from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskpanel.llm.merkle import fingerprint_edits, merkle_tree, part_count, section_digests

DOCS = "doc_id long, text string, part int, tree string"


@pytest.mark.parametrize("parts", [1, 4, 40])
def test_edits_take_the_next_document_in_descending_order(spark, odd_texts, parts):
    rows = [(i * i - 5, t) for i, t in enumerate(odd_texts)]
    found = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame([(i, t, 1, "") for i, t in rows], DOCS), parts).collect()}
    rows = [(i, t or "") for i, t in reversed(rows)]
    assert len(found) == len(rows)
    by_text = {}
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited)
        assert found[i].near_next == 1 if text == after else 0 <= found[i].near_next < 1
        assert by_text.setdefault(text, found[i].fingerprint) == found[i].fingerprint
    assert len(set(by_text.values())) == len(by_text)


def test_likeness_follows_the_share_that_is_left(spark):
    texts = [" ".join(str((1000 * n + i) ** 2) for i in range(400)) for n in (3, 5, 7)]
    for r in fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect():
        assert 0.4 < r.near_edited < 0.6 and r.near_next < 0.1


def test_only_the_edited_section_differs(spark):
    lines = [f"line {i} of a text made up for this test" for i in range(40)]
    texts = ["\n".join(lines), "\n".join([*lines[:20], "another line", *lines[21:]])]
    one, two = (r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(section_digests(merkle_tree(F.col("text")))).collect())
    assert [i for i, (a, b) in enumerate(zip(one, two)) if a != b] == [2]


def test_odd_tables(spark):
    assert fingerprint_edits(spark.createDataFrame([], DOCS), 8).count() == 0
    alone = fingerprint_edits(spark.createDataFrame([(7, "abcd", 0, None)], DOCS), 8).first()
    assert alone.edited_sha256 == sha256(b"abab").hexdigest()
    ends = [(2**63 - 1, "last", 0, None), (-(2**63), "first", 0, None)]
    assert {r.edited_sha256 for r in fingerprint_edits(spark.createDataFrame(ends, DOCS), 8).collect()} == {sha256(t).hexdigest() for t in (b"lafi", b"firla")}
    assert part_count(spark.createDataFrame([], DOCS), 3) == part_count(spark.createDataFrame(ends, DOCS), 3) == 3
    assert fingerprint_edits(spark.createDataFrame([(7, "a", 0, None), (7, "a", 0, None), (None, "b", 0, None)], DOCS), 8).count() == 3
