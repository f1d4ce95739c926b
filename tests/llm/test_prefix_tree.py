"""The tree of shared beginnings against one built with plain dictionaries. All turns are made up for the tests."""

import random
from hashlib import sha256

import pytest

from glossa.llm import prefix_tree as tree

SCHEMA = "conv_id long, position int, role string, text string, depth string"


def expected(rows):
    talks = {}
    for conv, position, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, [])
            if position is not None:
                talks[conv].append((position, role or "", text or ""))
    talks = {c: tuple((r, t) for _, r, t in sorted(x)) for c, x in talks.items()}
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == node)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                 sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("split", [1, 3, 1000])
def test_tree_equals_dictionaries(spark, monkeypatch, split):
    monkeypatch.setattr(tree, "LEAST_SPLIT", split)
    pick = random.Random(5)
    rows = [(c, None, None, None, "x") for c in range(40)]
    rows += [(c, p, pick.choice(["user", None]), pick.choice(["hello", "é", "", None]), "x") for c in range(36) for p in range(pick.randrange(6))]
    rows += [(c, p, "user", f"the same long talk {p}", "x") for c in (100, 9, 77) for p in range(30)]
    rows += [(50, 1, "user", "twice", "x")] * 2 + [(None, 1, "user", "nobody's", "x")]
    found = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == expected(rows)


def test_empty_table_and_single_empty_conversation(spark):
    assert tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = tree.prefix_tree(spark.createDataFrame([(3, None, None, None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 1, 0, 1, 0, sha256(b"3").hexdigest())]


def test_queue_returns_messages_in_order_after_spills():
    pick, queue, out = random.Random(1), tree.SpillingQueue(limit=7), []
    messages = [(pick.randrange(50), i) for i in range(200)]
    for i, m in enumerate(messages):
        queue.push(m)
        if i % 3 == 2:
            assert queue.first() == min(set(messages[: i + 1]) - set(out))
            out.append(queue.pop())
    while queue:
        out.append(queue.pop())
    assert queue.spilled > 3 and sorted(out) == sorted(messages)
