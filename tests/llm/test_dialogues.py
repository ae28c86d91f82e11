"""The prefix tree of conversations against a plain version.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from shelfwise.llm import dialogues

TURNS = "conv_id long, turn int, role string, text string, turns string"


def rebuilt(rows: list[tuple]) -> dict[int, list[tuple]]:
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    h = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[:h[c]] + turns[h[c]:] for c, turns in own.items()}


def plainly(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    found = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        found.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own),
                   sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                   sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return found


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 7), (3, 40)])
def test_tree_equals_plain_version(spark, seed, partitions):
    rng = random.Random(seed)
    texts = ["Hi", "héllo", "", None, "why?", "ok " * 50]
    rows = [(None, 0, "user", "x", ""), (500, None, None, None, "")]
    for conv in [*range(40), *range(100, 130), *range(300, 340)]:
        for turn in range(rng.choice((1, 2, 3, 8))):
            rows.append((conv, turn, rng.choice(("user", None)), rng.choice(texts[:2 + seed]), ""))
    # A dialogue that grows by a turn each time, and many copies of one.
    rows += [(600 + i, t, "user", f"t{t}", "") for i in range(30) for t in range(i)]
    rows += [(1000 + i, t, "user", "same", "") for i in range(60) for t in range(2)]
    frame = spark.createDataFrame(rows, TURNS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tree = dialogues.prefix_tree(dialogues.with_shared_openings(dialogues.turn_ids(frame)))
        found = [tuple(r[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
                 for r in tree.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = plainly(rebuilt(rows))
    assert len(found) == len(expected) and set(found) == expected


def test_no_conversations(spark):
    assert dialogues.prefix_tree(dialogues.turn_ids(spark.createDataFrame([], TURNS))).count() == 0


def test_node_layouts_grow():
    root = dialogues.Node(b"")
    keys = [bytes([a, 0, b]) for a in range(256) for b in range(3)]
    random.Random(1).shuffle(keys)
    sizes = set()
    for i, key in enumerate(keys):
        dialogues.insert(root, key, i)
        dialogues.insert(root, key[:1], -i)
        sizes.add(root.size)
    assert sizes == {4, 16, 48, 256} and len(root.branches()) == 256
    assert all(root.get(k[0]).get(0).get(k[2]).ends == [i] for i, k in enumerate(keys))
    assert sorted(len(n.ends) for n in root.branches()) == [3] * 256
