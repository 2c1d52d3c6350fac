import hashlib
import random

from riskpanel.llm.prefix_trie import prefix_trie
from riskpanel.llm.tree_totals import subtree_totals

TURNS = "conv_id long, turn long, role string, text string, depth long"


def plain_trie(conversations):
    """The same trie, built by walking every conversation."""
    members = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(k[:-1] == m for k in members if k)]
        saved = sum((len(members[m]) - 1) * len((m[-1][1] if m else "").split()) for m in below)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), sum(k[:-1] == node for k in members if k), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_matches_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr("riskpanel.llm.prefix_trie.BLOCK", 4)  # so that short conversations span blocks too
    rng = random.Random(3)
    # Made-up chat turns: few distinct ones, so that openings are shared.
    conversations = {c: [(rng.choice("ab"), rng.choice(["hi there", "", "x"])) for _ in range(rng.randint(1, 9))] for c in range(-3, 60)}
    conversations |= {100: conversations[1], 101: conversations[1] + [("a", "more words here")], 102: []}
    rows = [(c, None if i == 0 else i * 3, role or None, text or None, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "a", "lost", 7)], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)
    assert prefix_trie(turns.limit(0)).collect() == []


def test_repeated_turns_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "a", "x y", 0)] * 3 + [(2, 0, "a", "x y", 0)], TURNS)
    assert {(r.depth, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect()} == {(0, 2, 2), (1, 2, 2), (2, 1, 0), (3, 1, 0)}


def test_subtree_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(1)
    parents = {0: None} | {i: i - 1 for i in range(1, 300)} | {i: 150 for i in range(300, 600)} | {i: rng.randrange(i) for i in range(600, 900)} | {1000: None}
    depth, children = {}, dict.fromkeys(parents, 0)
    for node, parent in parents.items():
        depth[node] = 0 if parent is None else depth[parent] + 1
        if parent is not None:
            children[parent] += 1
    want = {n: [1, n] for n in parents}
    for node in sorted(parents, reverse=True):
        if parents[node] is not None:
            want[parents[node]] = [a + b for a, b in zip(want[parents[node]], want[node])]
    rows = [(n, p, depth[n], children[n], 1, n) for n, p in parents.items()]
    found = subtree_totals(spark.createDataFrame(rows, "id long, parent long, depth long, children long, one long, two long"), ["one", "two"])
    assert {r.id: [r.one, r.two] for r in found.collect()} == want
