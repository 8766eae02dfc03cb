"""The conversation trie against a plain one; all turns are made up."""

import random
import re

import pytest
from corpora import prose

from parcelcap.llm import prefix_trie as T

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def turns_of(seed, conversations, most):
    """Conversations with few different turns, so that many start alike; some are copies."""
    draw, rows = random.Random(seed), []
    for conversation in range(conversations):
        length = draw.choice([1, 2, most]) if conversation % 9 else most
        for turn in range(length):
            text = prose(draw.randrange(3) if conversation % 4 else 1, 3 + turn % 2)
            rows.append((conversation * 7, turn, ["user", "assistant", None][turn % 3], text if turn % 5 else None, "x"))
    return rows


def plain(rows, silent=()):
    """(depth, smallest member, its parent's, members, children, leaves, saved, ends) of every node."""
    held = {c: [] for c in silent if c is not None}
    for c, turn, role, text, _ in rows:
        if c is not None:
            held.setdefault(c, []).append((turn is not None, turn, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in held.items()}
    members = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    children, sums = {}, {node: [0, 0] for node in members}
    for node in members:
        children.setdefault(node[:-1], []).append(node) if node else None
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            sums[node[:depth]][0] += node not in children
            sums[node[:depth]][1] += (len(convs) - 1) * words
    return sorted(
        (len(node), min(convs), min(members[node[:-1]]) if node else -1, len(convs), len(children.get(node, [])), *sums[node],
         ",".join(str(c) for c in sorted(convs) if paths[c] == node))
        for node, convs in members.items()
    )


def shown(nodes, ends):
    listed = {}
    for node, ids in ends.collect():
        listed.setdefault(bytes(node), []).extend(ids)
    return sorted(
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
         ",".join(map(str, sorted(listed.get(bytes(r.node), [])))))
        for r in nodes.collect()
    )


@pytest.mark.parametrize("bits, band", [(8, 256), (3, 2)])
def test_equals_a_plain_trie(spark, monkeypatch, bits, band):
    monkeypatch.setattr(T, "SHARD_BITS", bits)
    monkeypatch.setattr(T, "BAND", band)
    rows = turns_of(5, 120, 9)
    # Repeated rows, a null turn number, ties in it, and turns without a conversation.
    rows += [rows[4], (7, None, "user", "first of all", "x"), (14, 1, "user", "tied", "x"), (14, 1, "system", "tied", "x"), (None, 1, "user", "lost", "x")]
    silent = [(c,) for c in (7, 5000, 5001, -3, None)]
    turns, more = spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(silent, "conv_id long")
    assert shown(*T.prefix_trie(turns, more)) == plain(rows, [c for c, in silent])


def test_digest_of_ends_that_span_shards(spark):
    import hashlib

    rows = [(c, 1, "user", "same", "x") for c in range(900)]
    nodes, ends = T.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert ends.count() == 4
    assert [r.ends_sha256 for r in T.end_digests(ends).collect()] == [hashlib.sha256(",".join(map(str, range(900))).encode()).hexdigest()]
    assert nodes.count() == 2


def test_empty_table(spark):
    nodes, ends = T.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == T.end_digests(ends).count() == 0
