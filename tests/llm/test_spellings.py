import random

from riskpanel.llm.near_words import near_words
from riskpanel.llm.spellings import group_spellings, letter_runs, plain_letters


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(900)} | {"", "a" * 3_000, "a" * 3_001, "é" * 3_000}
    table = spark.createDataFrame([(w, len(w)) for w in sorted(words)], "word string, n long")
    found = [tuple(r) for r in near_words(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, len(b)) for a in words for b in words if one_edit(a, b)}


def test_large_groups_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr("riskpanel.llm.near_words.GROUP_WORDS", 5)
    words = [f"pre{a}{b}{c}fix" for a in "abcde" for b in "abcd" for c in "ab"]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    assert {tuple(r)[:2] for r in found.collect()} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_ties_and_roots(spark):
    # Made-up counts: a chain of ever more frequent forms, a tie, and a near word that isn't frequent enough.
    counts = {"letters": 400, "lettres": 3, "letter": 9, "lettersx": 40, "letterxx": 1, "lettersxy": 4, "bananas": 20, "bananaz": 20, "bananat": 2, "unusual": 2, "once too": 1}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3
    found = {r.word: tuple(r)[1:] for r in group_spellings(spark.createDataFrame(rows, "word string")).collect()}
    assert found == {
        "letters": (None, "letters", 400, 1, None), "lettres": (None, "lettres", 3, 0, None), "lettersx": ("letters", "letters", 40, 2, 400),
        "lettersxy": ("lettersx", "letters", 4, 1, 40), "bananas": (None, "bananas", 20, 2, None), "bananaz": (None, "bananaz", 20, 2, None),
        "bananat": ("bananas", "bananas", 2, 2, 20), "unusual": (None, "unusual", 2, 0, None),
    }
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Été3ÀB_xy zz",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(letter_runs("text", 2)).collect()] == [["Été", "ÀB", "xy", "zz"], None, []]
    assert rows.select(plain_letters("text")).first()[0] == "Été3Àb_xy zz"
