import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskpanel.llm.components import connected_components
from riskpanel.llm.line_dedup import dedup_lines
from riskpanel.llm.near_blocks import BLOCK_ROWS, probably_in
from riskpanel.llm.near_texts import text_links
from riskpanel.llm.ngram_join import ngram_join
from riskpanel.llm.shingles import character_shingles, word_shingles
from riskpanel.llm.vector_dedup import near_vectors, pass_count


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_paths_stars_and_rings(spark):
    draw = np.random.default_rng(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4), (4, 5), (5, 3)]
    links += [tuple(map(int, draw.integers(300, 500, 2))) for _ in range(120)]
    found = connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    assert {r.id: r.component for r in found} == components({i for link in links for i in link}, links)
    assert len(found) == len({r.id for r in found})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_join_matches_a_comparison_of_all_pairs(spark, data_dir, odd_texts):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    rows = docs.union(extra).collect()
    sets = {}
    for r in rows:
        words = [w for w in re.split(r"[\W_]+", (r.text or "").lower()) if w]
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {r.text or ""}
    links = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    classes = components(sets, links)
    found = ngram_join(docs.union(extra).selectExpr("*", "1 as id", "'' as component")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (classes[i], sum(i in link for link in links)) for i in sets}


def test_a_group_larger_than_a_block_keeps_all_its_links(spark):
    size = BLOCK_ROWS + 300
    shared = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, f"{shared} end{i}") for i in range(size)] + [(size, shared)] * 2, "doc_id long, text string")
    found = ngram_join(docs).collect()
    assert len(found) == size + 2
    assert {(r.class_id, r.n_links) for r in found} == {(0, size + 1)}


def test_odd_document_tables(spark):
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    found = ngram_join(spark.createDataFrame([(1, "same text"), (1, "same text"), (2, None), (3, "Same, TEXT!")], "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 1, 2), (2, 2, 0), (3, 1, 2)]


def test_lines_alike_stay_once(spark):
    one = "this line was made up for the test and is long enough to count as one, even if a letter more or less stands in it"
    other = "an entirely different sentence that nothing else in here resembles at all"
    rows = [(1, f"{one}\nshort\n{other}"), (2, f"intro\n{one.upper()}!\nshort"), (3, one.replace("count", "counts")), (4, None), (5, ""), (None, one), (6, f"{other}\n\n{other}")]
    docs = spark.createDataFrame([(*r, "a", 3) for r in rows], "doc_id long, text string, places string, id int")
    found = dedup_lines(docs)
    assert found.columns == ["doc_id", "text", "places", "id", "n_removed"]
    assert {r.doc_id: (r.text, r.n_removed) for r in found.collect()} == {
        1: (rows[0][1], 0), 2: ("intro", 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: (one, 0), 6: ("", 2),
    }
    assert dedup_lines(docs.limit(0)).count() == 0


def test_short_lines_stay_once(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\nab\n\nabc"), (2, "own\nall rights reserved.\n\nab")], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(docs).collect()} == {1: ("All rights reserved.\nab\n\nabc", 0), 2: ("own\n", 2)}


def test_white_space_within_lines_does_not_count(spark):
    line = "a line of short words that was made up to be set with odd gaps in it"
    docs = spark.createDataFrame([(1, line), (2, line.replace(" ", "  ")), (3, line.replace(" ", "\t") + "\r"), (4, line.replace(" ", " \u00a0"))], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(docs).collect()} == {1: (line, 0), 2: ("", 1), 3: ("", 1), 4: ("", 1)}


def test_rows_that_repeat_a_key_are_documents_of_their_own(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(12)) for w in ("one", "other", "third"))
    docs = spark.createDataFrame([(1, f"{one}\n\n{other}")] * 3 + [(2, f"{third}\n{one}"), (2, "quite another text")], "doc_id long, text string")
    found = sorted((r.doc_id, r.text, r.n_removed) for r in dedup_lines(docs).collect())
    assert found == [(1, "", 2), (1, "", 2), (1, f"{one}\n\n{other}", 0), (2, "quite another text", 0), (2, third, 1)]
    docs = spark.createDataFrame([(5, one), (5, other), (6, f"{one} more"), (7, f"{other} more")], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join(docs).collect())) == [(5, 5, 1), (5, 5, 1), (6, 5, 1), (7, 5, 1)]
    vectors = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0])]
    found = near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_shingles_are_those_of_each_text():
    texts = ["a b c d e f", "", "a b", "A, b! c d e"]
    hashes, bounds, digests = word_shingles(pa.array(texts))
    assert np.diff(bounds).tolist() == [2, 1, 1, 1] and hashes[bounds[0]] == hashes[bounds[3]] and len(set(digests)) == 4
    hashes, bounds, _ = character_shingles(pa.array(["0123456789", "x", None, "12345678"]))
    assert np.diff(bounds).tolist() == [3, 1, 0, 1] and hashes[1] == hashes[4]


@pytest.mark.parametrize("rows", [1500])
def test_vectors_match_a_comparison_of_all_pairs(spark, rows):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((rows // 5, 32))
    points = centres[draw.integers(0, len(centres), rows)] + 0.2 * draw.standard_normal((rows, 32))
    points[:200] = points[0] + 0.05 * draw.standard_normal((200, 32))
    points[300] = points[301] * 1e-30
    data = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None] * 16, [1.0] * 31, [float("inf")] * 32]
    data += [(rows + i, v, 0) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, content int")).collect()}
    assert len(found) == len(data)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    alike = units @ units.T >= 0.95
    np.fill_diagonal(alike, False)
    links = np.argwhere(np.triu(alike)).tolist()
    want = components(range(len(data)), links)
    assert sum(r.n_links for r in found.values()) >= 0.99 * alike.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(alike.sum(axis=1)))
    assert sum(found[i].component_id == c for i, c in want.items()) >= 0.99 * len(data)
    assert all(found[rows + i].n_links == 0 and found[rows + i].kept for i in range(len(odd)))


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.1]), (3, [3.0, -1.0, 0.0]), (4, [1.0, 2.0, 3.0, 0.0]), (5, [2.0, 4.0, 6.0, 0.0]), (6, [1.0]), (7, [5.0]), (8, [1.0, 2.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6), 8: (0, 8)}


def test_pairs_within_a_crowd_are_found(spark):
    draw = np.random.default_rng(6)
    points = draw.standard_normal((12_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[:4_000] = 0.9**0.5 * points[-1] + 0.1**0.5 * points[:4_000]  # a third lies around one centre, at cosine 0.9 to each other
    base = points[:6_000:5]
    away = draw.standard_normal(base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) / (base * base).sum(axis=1, keepdims=True) * base
    near = 0.955 * base / np.linalg.norm(base, axis=1, keepdims=True) + (1 - 0.955**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
    table = pa.table({"vec_id": np.arange(13_200), "embedding": pa.array(list(np.concatenate([points, near])))})
    found = {r.vec_id: r.component_id for r in near_vectors(spark.createDataFrame(table)).collect()}
    assert len(found) == 13_200
    assert np.mean([found[5 * i] == found[12_000 + i] for i in range(1_200)]) >= 0.98


def test_passes_grow_with_the_table():
    assert pass_count(10, 0.95, 0.99) == 1 < pass_count(10_000, 0.95, 0.99) < pass_count(10**9, 0.95, 0.99) < 100


def test_filter_passes_all_chosen_rows_and_few_others(spark):
    rows = spark.range(-30_000, 30_000).select(F.struct("id").alias("key"))
    chosen = rows.where("key.id % 7 = 0")
    found = {r.key.id for r in probably_in(rows, chosen, "key").collect()}
    assert {r.key.id for r in chosen.collect()} <= found and len(found) < 8_700
    assert probably_in(rows, chosen.limit(0), "key").isEmpty()


def test_small_groups_are_cut_into_shingles_together():
    lines, calls = [f"line {i // 3} of a page {'that goes on and on' if i % 3 < 2 else 'with other words'}" for i in range(900)], []

    def shingles(texts):
        calls.append(len(texts))
        return character_shingles(texts)

    links = text_links(pa.array(lines), shingles, 0.8)
    sets = [{line[i : i + 8] for i in range(len(line) - 7)} for line in lines]
    for lo in range(0, 900, 3):
        linked = links(lo, lo + 3)
        assert all(linked[a, b] == (len(sets[lo + a] & sets[lo + b]) >= 0.8 * len(sets[lo + a] | sets[lo + b])) for a, b in combinations(range(3), 2))
    assert calls == [900]
