"""Whitening and the conversation trie against plain versions. The conversations here are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm.prefix_trie import prefix_trie
from salesmart.llm.whitening import eigen_components, fit_whitening, whiten


def matrices():
    rng = np.random.default_rng(1)
    turned, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    yield from (np.zeros((3, 3)), np.eye(5), np.ones((6, 6)), np.array([[4.0]]), np.diag([1.0, 2, 3]))
    for values in (np.logspace(0, -18, 40), [5] * 10 + [1] * 30, [5, 4, 3] + [0] * 37, 1 + np.arange(40) * 1e-9):
        yield turned @ np.diag(np.array(values, dtype=float)) @ turned.T


def test_components_of_symmetric_matrices():
    for a in matrices():
        a = (a + a.T) / 2
        values, axes = eigen_components(a)
        scale = max(np.linalg.norm(a), 1)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-14 * scale, rtol=0)
        assert np.abs(axes.T @ axes - np.eye(len(a))).max() < 1e-13
        assert np.abs(a @ axes - axes * values).max() < 1e-13 * scale


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((200, 5)) @ rng.standard_normal((5, 5)) + 1000).tolist()
    vectors = [[*v, 7.0, v[0]] for v in vectors]  # one constant and one repeated entry: no variance of their own
    odd = [None, [None] * 7, [float("nan")] + [0.0] * 6, [float("inf")] + [0.0] * 6, *vectors[:1] * 500]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, v int")
    fitted = fit_whitening(rows, components=16)
    assert fitted.count == 200 and len(fitted.values) == 5 and fitted.identity_error < 1e-9
    got = {r["vec_id"]: r["whitened"] for r in whiten(rows, fitted).collect()}
    assert set(got) == {*range(200), *range(204, 704)} and got[0] == got[204]
    assert np.allclose(np.cov([got[i] for i in range(200)], rowvar=False, bias=True), np.eye(5), atol=1e-9)
    assert len(fit_whitening(rows, components=2).values) == 2
    for none in (rows.where("false"), rows.where("vec_id = 200")):
        assert fit_whitening(none) is None and whiten(none, None).count() == 0


def plain_trie(conversations):
    """Nodes by listing every prefix of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])

    def below(node):
        parts = [below(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n))
                   for n, m in [*members.items()])


@pytest.mark.parametrize("container_size", [None, 1, 3, 50, 10_000])
def test_trie_equals_a_list_of_all_prefixes(spark, container_size):
    rng = random.Random(3)
    said = [("user", "hi"), ("system", "hi"), ("user", ""), ("1:user", "x"), ("", "user:x"), ("user", "é😀" * 20)]
    conversations = {c: tuple(rng.choice(said[:rng.choice([1, 2, 6])]) for _ in range(rng.randrange(9))) for c in range(-20, 200)}
    conversations |= {c: tuple(said[:5]) for c in range(300, 400)} | {500: tuple(said[:1] * 300)}
    rows = [(c, i or None, r or None, t or None, 1, b"") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", 1, b"")],
                                  "conv_id long, turn int, role string, text string, depth int, node binary")
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie(turns, conversations=listed, container_size=container_size)
    found = nodes.collect()
    assert Counter(tuple(r)[2:] for r in found) == plain_trie(conversations)
    depth = {bytes(r["node"]): r["depth"] for r in found}
    assert {r["conv_id"]: depth[bytes(r["node"])] for r in ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_trie_without_conversations_has_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert [part.count() for part in prefix_trie(none)] == [0, 0]
