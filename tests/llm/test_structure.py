"""Conversation trie, periodic runs and document trees against plain Python versions, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from creaseline.llm import periodic_runs
from creaseline.llm.conversation_trie import prefix_trie
from creaseline.llm.document_trees import edit_start, likeness, with_fingerprints
from creaseline.llm.periodic_runs import with_runs

TURNS = "conv_id long, turn int, role string, text string, key string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n])
                  for n, m in members.items())


@pytest.mark.parametrize("seed", range(4))
def test_trie_of_random_conversations(spark, seed):
    """Made-up turns from few texts, so that prefixes meet and part within and between blocks."""
    rng = random.Random(seed)
    openings = [[("user", rng.choice("abé")) for _ in range(rng.randrange(12))] for _ in range(3)]
    conversations = {i: (rng.choice(openings) + [("user", rng.choice("ab")) for _ in range(rng.randrange(6))])[:rng.randrange(16)]
                     for i in range(60)}
    rows = [(c, t, r, x, "other column") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rng.shuffle(rows)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())
    assert got == plain_trie(conversations)
    last = {r.conv_id: (r.top, r.depth) for r in ends.collect()}
    assert last == {c: (min(d for d, o in conversations.items() if o[:len(t)] == t), len(t)) for c, t in conversations.items()}


def test_trie_of_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, role and text stay apart, and repeated rows are turns."""
    rows = [(1, None, None, None, None), (1, 5, "ab", "c", None), (2, 0, "", "", None), (2, 1, "a", "bc", None),
            (3, None, "", None, None), (3, 5, "ab", "c", None), (3, 5, "ab", "c", None)]
    nodes, _ = prefix_trie(spark.createDataFrame(rows, TURNS))
    empty, first, second = ("", ""), ("ab", "c"), ("a", "bc")
    expected = plain_trie({1: [empty, first], 2: [empty, second], 3: [empty, first, first]})
    assert sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect()) == expected


def test_trie_without_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and ends.count() == 0


def test_lyndon_lengths():
    """The longest Lyndon word ends before the next smaller suffix."""
    rng = random.Random(5)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(30))]
        expected = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert periodic_runs.lyndon_lengths(np.array(s, np.int64)).tolist() == expected


def plain_runs(words: list[str], min_length: int) -> list[tuple]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = (start, end - start + period, period)
            inside = any(s <= start and s + n >= start + run[1] and period % p == 0 for s, n, p in found)
            if run[1] >= max(min_length, 3 * period) and not inside:
                found.append(run)
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_texts(spark):
    rng, texts = random.Random(3), [None, "", "  \n", "a " * 300, "x", "Ünï " * 9]
    for _ in range(150):
        words = [rng.choice(["a", "b", "cé", "d"]) for _ in range(rng.randrange(60))]
        if words:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words = words[:start] + [(words[start:start + period])[i % len(words[start:start + period])] for i in range(rng.randrange(50))] + words
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows = [(t, i, "old", i % 3) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "text string, `row` long, runs string, `odd.name` long")
    got = with_runs(docs, min_length=8).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r.row] or "").encode().split()
        expected = plain_runs(words, 8)
        assert [tuple(x) for x in r.runs] == expected and r["odd.name"] == r.row % 3
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert with_runs(docs.limit(0)).count() == 0


def test_runs_of_a_long_text(spark):
    """A period of thousands of words, and 400,000 equal ones."""
    words = [str(i) for i in range(30_000)]
    docs = spark.createDataFrame([(" ".join(words * 3 + ["end"]),), ("same " * 400_000,)], "text string")
    assert [[tuple(x) for x in r.runs] for r in with_runs(docs).collect()] == [[(0, 90_000, 30_000)], [(0, 400_000, 1)]]


def compare(spark, pairs):
    frame = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, a string, b string")
    both = with_fingerprints(with_fingerprints(frame, "a", "tree_a", "marks_a"), "b", "tree_b", "marks_b")
    rows = both.select("id", "tree_a.digest", "tree_b.digest", likeness(both.marks_a, both.marks_b),
                       edit_start(both.tree_a, both.tree_b)).collect()
    return [tuple(r)[1:] for r in sorted(rows)]


def test_trees_tell_texts_apart(spark):
    """Different texts have different roots, also where the same pieces stand in other places."""
    texts = ["", "a", "a\n", "\na", "a\n\n", "a\n\nb", "a\nb\n", "b\n\na", "a\r\n\r\nb", "a\n\n\nb", "A", "a b", "b a", " a"]
    found = compare(spark, [(a, b) for a in texts for b in texts])
    for (a, b), (left, right, near, start) in zip([(a, b) for a in texts for b in texts], found):
        assert (left == right) == (a == b) == (near == 1.0) == (start is None)
        assert 0 <= near <= 1


def test_trees_locate_edits(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choice("abcdef ,.é") for _ in range(rng.randrange(60))) + "\n" for _ in range(80)]
    lines[20] = lines[21] = lines[50] = "\n"
    pairs, starts = [], []
    for at in (0, 7, 22, 79):
        pairs.append(("".join(lines), "".join(lines[:at] + ["new words\n"] + lines[at + 1:])))
        starts.append(sum(map(len, lines[:at])))
    found = compare(spark, pairs + [("".join(lines), "other text")])
    assert [r[3] for r in found] == starts + [0]
    assert all(r[2] > 0.9 for r in found[:4]) and found[4][2] < 0.1


def test_trees_of_null_and_repeated_texts(spark):
    docs = spark.createDataFrame([(None, "x"), ("", "x"), ("one, two", "x"), ("one, two", "x")], "text string, tree string")
    trees = [r.tree.digest for r in with_fingerprints(docs).collect()]
    assert len(set(trees)) == 2 and trees[0] == trees[1] and trees[2] == trees[3]
    assert trees[0] == hashlib.sha256(hashlib.sha256(hashlib.sha256(b"").hexdigest().encode()).hexdigest().encode()).hexdigest()
    assert with_fingerprints(docs.limit(0)).count() == 0
