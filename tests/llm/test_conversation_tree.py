import hashlib
import random

import pytest

from enrollkit.llm.conversation_tree import conversation_tree, ordered_turns
from enrollkit.llm.radix_tree import Node, insert


def expected(conversations: dict) -> dict:
    """Every beginning of every conversation, figured out one by one."""
    members, ends = {(): set()}, {}
    for conv, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(conv)
    out = {}
    for node, convs in members.items():
        subtree = [x for x in members if x[: len(node)] == node]
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(x) == len(node) + 1 for x in subtree),
            sum(not any(y[: len(x)] == x and len(y) > len(x) for y in subtree) for x in subtree),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x),
            hashlib.sha256(ids.encode()).hexdigest(),
        )
    return out


def found(df) -> dict:
    rows = df.collect()
    out = {
        (r.conv_id, r.depth): (
            r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256,
        )
        for r in rows
    }
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tree_equals_a_plain_count(spark, seed):
    # Made-up turns; many conversations are equal or begin alike, so parts share nodes.
    rng = random.Random(seed)
    pool = [("user", t) for t in ("hi", "", "é😀", "go on")] + [("assistant", "hi"), ("", "hi")]
    conversations = {i: [rng.choice(pool[: 1 + i % 6]) for _ in range(rng.randrange(1, 6))] for i in range(300)}
    conversations |= {i: [pool[0]] * 40 for i in range(300, 420)}
    conversations |= {i: [pool[0]] * (i - 420) for i in range(421, 450)}
    rows = [(c, n, *turn) for c, turns in conversations.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert found(conversation_tree(ordered_turns(df))) == expected(conversations)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None, 0), (1, 2, "user", "b", 0), (2, None, "", "", 0), (2, 1, "user", "b", 0),
        (2, 1, "user", "a", 0), (None, 1, "user", "a", 0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    turns = ordered_turns(df)
    assert found(conversation_tree(turns)) == expected(
        {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "b")]}
    )
    without = spark.createDataFrame([(7, []), (3, [])], turns.schema)
    assert found(conversation_tree(turns.union(without)))[1, 0][1:3] == (4, 1)
    assert found(conversation_tree(without)) == expected({7: [], 3: []})
    assert conversation_tree(turns.where("false")).count() == 0


def test_tree_keeps_every_key_in_all_layouts():
    rng = random.Random(4)
    keys = [bytes(rng.randrange(n) for _ in range(rng.randrange(5))) for n in (2, 17, 60, 256) for _ in range(900)]
    root = Node(b"")
    for n, key in enumerate(keys):
        insert(root, key, n)
    stored, todo = [], [(root, b"")]
    while todo:
        node, begun = todo.pop()
        begun += node.path
        stored += [(n, begun) for n in node.values]
        assert node is root or node.values or len(list(node.children)) > 1
        todo += [(child, begun) for child in node.children]
    assert sorted(stored) == list(enumerate(keys))
