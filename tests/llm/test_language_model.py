import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskpanel.llm import word_pairs
from riskpanel.llm.pitman_yor import language_model_scores
from riskpanel.llm.seating import draw_tables


def seatings(customers, opening, discount):
    """Chance of each number of tables, from the weights of all seatings of the customers."""
    weights = Counter()

    def sit(left, tables, weight):
        if not left:
            weights[len(tables)] += weight
            return
        sit(left - 1, (*tables, 1), weight * opening)
        for i, n in enumerate(tables):
            sit(left - 1, (*tables[:i], n + 1, *tables[i + 1 :]), weight * (n - discount))

    sit(customers - 1, (1,), opening)
    return {t: w / sum(weights.values()) for t, w in weights.items()}


def test_tables_follow_the_weights_of_all_seatings():
    rng, draws = np.random.default_rng(0), 40_000
    for customers, opening, discount in [(1, 0.3, 0.5), (2, 0.7, 0.4), (5, 1.3, 0.6), (6, 0.02, 0.1)]:
        drawn = Counter(draw_tables(np.full(draws, customers), np.full(draws, opening), discount, rng).tolist())
        want = seatings(customers, opening, discount)
        assert all(abs(drawn[t] / draws - want[t]) < 0.015 for t in want)


def test_many_customers_take_about_as_many_tables_as_seating_them_singly():
    rng = np.random.default_rng(1)
    drawn = draw_tables(np.full(2_000, 3_000), np.full(2_000, 4.0), 0.0, rng)
    want = sum(4 / (4 + j) for j in range(3_000))
    assert abs(drawn.mean() - want) < 0.5


def test_scores_of_odd_texts_and_plain_counts(spark):
    texts = ["a b a", "A  b\tc\n", None, "", " \n ", "b a", "a b a", "new words", "x " * 5_000, "日本 a"]
    train = [True, True, True, False, False, False, True, False, True, True]
    docs = spark.createDataFrame([(i % 9, t, k, 1.0) for i, (t, k) in enumerate(zip(texts, train))], "doc_id long, text string, train boolean, n_known double")
    found = sorted(map(tuple, language_model_scores(docs, F.col("train")).collect()))
    words = [(t or "").lower().split() + [""] for t in texts]
    counts = Counter(w for ws, k in zip(words, train) if k for w in ws)
    total = sum(counts.values())
    base = [sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws) for ws in words]
    want = sorted((i % 9, len(ws), sum(w in counts for w in ws), total, b) for i, (ws, b) in enumerate(zip(words, base)))
    assert [f[:4] for f in found] == [w[:4] for w in want]
    assert all(abs(f[4] - w[4]) < 1e-6 and f[5] < 0 for f, w in zip(found, want))
    assert language_model_scores(docs.limit(0), F.col("train")).collect() == []
    unknown = language_model_scores(docs.where("not train"), F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in unknown} == {(0, 0, 0.0)}


def test_probabilities_of_all_words_add_up_to_one(spark):
    trained = [("crab slab crab grab",), ("tab crab",), ("slab slab drab tab",)] * 5
    words = ["crab", "slab", "grab", "tab", "drab", "unseen-ab"]
    asked = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    docs = spark.createDataFrame([("", t, True) for (t,) in trained] + [(t, t, False) for t in asked], "key string, text string, train boolean")
    scores = language_model_scores(docs.withColumn("asked", F.when(~F.col("train"), F.col("key"))), F.col("train"), key="asked", burn_in=1, samples=2, seed=7)
    chance = {r.asked: 10**r.score for r in scores.collect() if r.asked is not None}
    # A text of one word has the chance first[w] * end[w], and one of two first[v] * after[v, w] * end[w]. What follows a word adds up to one.
    after = np.array([[chance[f"{v} {w}"] / chance[w] for w in words] for v in words])
    alone = np.array([chance[w] for w in words])
    first = np.linalg.solve(np.eye(len(words)) - after, alone)
    assert (first > 0).all()
    assert abs(first.sum() + chance[""] - 1) < 1e-6


def test_words_with_equal_endings_are_followed_by_their_own_words(spark):
    docs = spark.createDataFrame([("", "crab swims", True), ("", "slab falls", True)] * 30 + [(t, t, False) for t in ("crab swims", "crab falls", "slab swims", "slab falls")], "key string, text string, train boolean")
    score = {r.key: r.score for r in language_model_scores(docs, F.col("train"), key="key").collect()}
    assert score["crab swims"] > score["crab falls"] + 1
    assert score["slab falls"] > score["slab swims"] + 1


def test_scores_hardly_depend_on_how_words_are_dealt(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} W{i % 3} x{i}", i % 4 > 0) for i in range(200)], "doc_id long, text string, train boolean")
    whole = sorted(map(tuple, language_model_scores(docs, F.col("train")).collect()))
    monkeypatch.setattr(word_pairs, "CELL_TOKENS", 50)
    dealt = sorted(map(tuple, language_model_scores(docs, F.col("train")).collect()))
    assert [w[:4] for w in whole] == [d[:4] for d in dealt]
    assert max(abs(w[4] - d[4]) for w, d in zip(whole, dealt)) < 1e-9
    assert max(abs(w[5] - d[5]) for w, d in zip(whole, dealt)) < 0.5
