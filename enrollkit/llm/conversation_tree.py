"""Which beginnings conversations share, as a tree of turns.

Each node is a distinct sequence of first turns; its members are the conversations that
begin with it. Computed once per node instead of once per conversation, shared turns
save ``saved_tokens`` characters.

Turns get ids of a fixed width, so a conversation is a byte string and its beginnings are
the prefixes that end between two ids. Conversations are dealt out in the order of these
strings, many to a part, and every part becomes one adaptive radix tree. Only
nodes on the border of two parts are known to both, and their figures add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrollkit.llm.radix_tree import Node, insert
from enrollkit.llm.staging import staged

#: Bytes of a turn id: the start of a SHA-256 digest, so different turns never share one.
WIDTH = 16
#: Conversations per part, on average.
PART_SIZE = 20_000
#: Tasks over which the children of one node are spread when they look up its first member.
SPREAD = 32

_TURNS = "array<struct<id:binary,chars:int>>"
_NODE = (
    "part int, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string"
)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` per conversation of ``conversations (conv_id, turn, role, text)``.

    ``turns`` holds the id and the number of characters of each turn, by ``turn`` (null
    first), then role and text. A null role or text is empty. Rows without ``conv_id``
    belong to no conversation. All turn ids of one conversation must fit in memory.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turn = F.struct(
        F.row_number().over(order).alias("place"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 2 * WIDTH)).alias("id"),
        F.length("text").alias("chars"),
    )
    return (
        rows.select("conv_id", turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["chars"])).cast(_TURNS).alias("turns"))
    )


def _joined(ids: list[bytes] | None) -> bytes | None:
    return None if ids is None else b"".join(ids)


def _part_nodes(part: pa.Table) -> pa.Table:
    """The nodes of one part; figures of nodes shared with a neighbour are this part's share."""
    rows = part.select(["edge", "conv_id", "ids", "chars"]).to_pylist()
    # Conversations just before and after this part: their beginnings are nodes elsewhere too.
    before = next((_joined(r["ids"]) for r in rows if r["edge"] < 0), None)
    after = next((_joined(r["ids"]) for r in rows if r["edge"] > 0), None)
    root = Node(b"")
    for row in rows:
        if row["edge"] == 0:
            insert(root, _joined(row["ids"]), (row["conv_id"], row["chars"]))

    found: list[dict] = []

    def emit(parent: int, turn: bytes, depth: int, chars: int) -> int:
        up = found[parent] if depth else None
        at = (depth - 1) * WIDTH
        known_before = before is not None and (not up or up["before"] and before[at : at + WIDTH] == turn)
        known_after = after is not None and (not up or up["after"] and after[at : at + WIDTH] == turn)
        digest = None
        if known_before or known_after:
            digest = up["digest"].copy() if up else hashlib.sha256()
            digest.update(turn)
        found.append(
            {"up": parent, "depth": depth, "chars": chars, "before": known_before, "after": known_after,
             "digest": digest, "parent": False, "ends": [], "least": [], "convs": 0, "children": 0, "leaves": 0, "saved": 0}
        )
        return len(found) - 1

    # A branching point may lie inside a turn id, and a path may hold many turns: nodes are
    # the places between ids only.
    todo = [(root, emit(-1, b"", 0, 0), b"", 0)]
    while todo:
        node, last, begun, depth = todo.pop()
        path = begun + node.path
        if len(path) >= WIDTH:
            below = node
            while not below.values:
                below = next(iter(below.children))
            chars = below.values[0][1]
            for at in range(0, len(path) - WIDTH + 1, WIDTH):
                last = emit(last, path[at : at + WIDTH], depth + 1, chars[depth])
                depth += 1
        found[last]["ends"] += [conv for conv, _ in node.values]
        begun = path[len(path) // WIDTH * WIDTH :]
        todo += [(child, last, begun, depth) for child in node.children]

    for x in reversed(found):
        x["convs"] += len(x["ends"])
        x["ends"].sort()
        x["least"] = min(x["least"] + x["ends"][:1])
        # A node counts as new in the first part that knows it, and can only be seen to have
        # no children in the last one.
        new = not x["before"]
        x["leaves"] += not x["parent"] and not x["after"]
        x["saved"] += (x["convs"] - new) * x["chars"]
        if x["depth"]:
            up = found[x["up"]]
            up["parent"] = True
            up["convs"] += x["convs"]
            up["children"] += new
            up["leaves"] += x["leaves"]
            up["saved"] += x["saved"]
            up["least"].append(x["least"])

    part_no = part.column("part")[0].as_py()
    out = []
    for x in found:
        up = found[x["up"]] if x["depth"] else None
        ends = ",".join(map(str, x["ends"]))
        shared = x["digest"] is not None
        out.append(
            {
                "part": part_no,
                "node": x["digest"].digest() if shared else None,
                "parent": up["digest"].digest() if up and up["digest"] is not None else None,
                "depth": x["depth"],
                "conv_id": x["least"],
                "parent_conv_id": up["least"] if up and up["digest"] is None else None,
                "n_convs": x["convs"],
                "n_children": x["children"],
                "n_leaves": x["leaves"],
                "saved_tokens": x["saved"],
                "ends_sha256": None if shared else hashlib.sha256(ends.encode()).hexdigest(),
                "ends": ends if shared else None,
            }
        )
    return pa.Table.from_pylist(out, schema=_ARROW_NODE)


_ARROW_NODE = pa.schema(
    [("part", pa.int32()), ("node", pa.binary()), ("parent", pa.binary())]
    + [
        (x, pa.int64())
        for x in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ]
    + [("ends_sha256", pa.string()), ("ends", pa.string())]
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(node, ends_sha256)`` from rows in the order of node and part, one row in memory at a time."""
    node, digest, begun = None, hashlib.sha256(), False

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for key, ends in zip(batch.column("node"), batch.column("ends")):
            if key.as_py() != node:
                if node is not None:
                    yield row()
                node, digest, begun = key.as_py(), hashlib.sha256(), False
            text = ends.as_py()
            if text:
                digest.update((b"," if begun else b"") + text.encode())
                begun = True
    if node is not None:
        yield row()


def conversation_tree(turns: DataFrame) -> DataFrame:
    """The tree of beginnings of conversations ``(conv_id, turns)``; see :func:`ordered_turns`.

    One row per distinct sequence of first turns, the empty one (the root) included:

    * ``conv_id``: its smallest member, ``depth``: its number of turns, and
      ``parent_conv_id``: the smallest member of the node one turn shorter (root: null);
    * ``n_convs``: members, ``n_children``: nodes one turn longer, ``n_leaves``: nodes
      without children in its subtree, itself included;
    * ``saved_tokens``: over its subtree, members beyond the first times the characters of
      the node's last text;
    * ``ends_sha256``: digest of the members that end there, as ascending ids joined by commas.

    A conversation without turns is a member of the root. Each ``conv_id`` should come once. An
    empty table has no tree. Other columns are ignored.
    """
    spark = turns.sparkSession
    keyed = turns.select(
        "conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").alias("chars")
    )
    keyed = staged(keyed, "conversations")
    parts = max(spark.sparkContext.defaultParallelism, -(-keyed.count() // PART_SIZE))
    # Copies of one conversation can fill several parts, so their ids decide too.
    dealt = keyed.repartitionByRange(parts, "ids", "conv_id").withColumn("part", F.spark_partition_id())
    dealt = staged(dealt, "conversation_parts")

    # One row per part, so a single task can put them in order.
    borders = dealt.groupBy("part").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    order = Window.orderBy("part")
    borders = borders.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    no_chars, no_id = F.lit(None).cast("array<int>").alias("chars"), F.lit(None).cast("long").alias("conv_id")
    edges = [
        borders.where(F.col(c).isNotNull()).select("part", F.lit(edge).alias("edge"), no_id, F.col(c).alias("ids"), no_chars)
        for c, edge in (("before", -1), ("after", 1))
    ]
    members = dealt.select("part", F.lit(0).alias("edge"), "conv_id", "ids", "chars")
    nodes = members.union(edges[0]).union(edges[1]).groupBy("part").applyInArrow(_part_nodes, _NODE)
    nodes = staged(nodes, "conversation_nodes")

    shared = nodes.where("node is not null")
    digests = (
        shared.select("node", "part", "ends")
        .repartition("node")
        .sortWithinPartitions("node", "part")
        .mapInArrow(_digests, "node binary, ends_sha256 string")
    )
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = shared.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in sums],
    )
    merged = staged(merged.join(digests, "node"), "border_nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    inner = nodes.where("node is null")
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = inner.where("parent is not null").select(merged.drop("node").columns).union(
        merged.where("depth > 0").drop("node")
    )
    # Nearly all nodes can hang on one parent, so they look it up in several tasks.
    parents = merged.select(
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"),
    )
    below = below.withColumn("share", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(SPREAD)).cast("int"))
    below = below.join(parents, ["parent", "share"])
    return inner.where("parent is null").select(columns).union(below.select(columns)).union(root.select(columns))
