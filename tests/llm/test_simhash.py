import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from enrollkit.llm import simhash
from enrollkit.llm.components import connected_components
from enrollkit.llm.covering_code import anchors, midpoints
from enrollkit.llm.simhash import near_links, simhash_groups
from enrollkit.sources.tables import read_table
from tests.llm.texts import assorted, documents_of
from tests.llm.test_near_duplicates import A_TO_Z, WORD


def fingerprint(text):
    words = WORD.findall((text or "").translate(A_TO_Z))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points: dict) -> dict:
    """The least key connected with each key, by comparing all pairs."""
    least = {}
    for start in sorted(points):
        todo = [start] if start not in least else []
        while todo:
            at = todo.pop()
            if at not in least:
                least[at] = start
                todo += [x for x in points if x not in least and (points[x] ^ points[at]).bit_count() <= 4]
    return least


def check(df, texts: dict) -> None:
    points = {i: fingerprint(t) for i, t in texts.items()}
    least = groups(points)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in df.collect()}
    assert found == {i: (f"{points[i]:016x}", least[i]) for i in texts}


def test_groups_equal_those_of_all_pairs(spark):
    texts = assorted(3)
    check(simhash_groups(documents_of(spark, texts)), dict(enumerate(texts)))


def test_groups_of_stored_documents(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    check(simhash_groups(documents), {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()})


def flipped(rng, point, n):
    return point ^ sum(1 << b for b in rng.sample(range(64), n))


def test_near_points_share_an_anchor():
    rng = random.Random(5)
    a = [rng.getrandbits(64) for _ in range(3000)] + [0, 2**64 - 1] * 500
    b = [flipped(rng, x, rng.randrange(5)) for x in a]
    for places, most in ((anchors, 230), (midpoints, 2081)):
        at = [{} for _ in range(2)]
        for side, points in zip(at, (a[:4000], b[:4000])):
            for which, place in zip(*(x.tolist() for x in places(np.array(points[::20], dtype=np.uint64)))):
                side.setdefault(which, set()).add(place)
        assert all(at[0][i] & at[1][i] for i in at[0])
        assert max(map(len, at[0].values())) <= most


@pytest.mark.parametrize("most_compared, all_links", [(4096, 32), (4096, 2), (3, 2)])
def test_groups_of_any_size_are_connected(spark, monkeypatch, most_compared, all_links):
    """Small limits stand for groups too large to be compared in one task."""
    rng = random.Random(6)
    points = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(170):
        points.append(flipped(rng, rng.choice(points), rng.choice([1, 2, 4, 5])))
    points = np.unique(np.array(points, dtype=np.uint64))
    which, places = anchors(points)
    order = np.lexsort((points[which], places.view(np.int64)))
    rows = np.stack([places[order], points[which][order]]).view(np.int64)
    monkeypatch.setattr(simhash, "MOST_COMPARED", most_compared)
    monkeypatch.setattr(simhash, "ALL_LINKS", all_links)
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, i : i + 1000]], ["place", "print"])
               for i in range(0, rows.shape[1], 1000)]
    links = {(x["a"], x["b"]) for out in simhash._compared(iter(batches)) for x in out.to_pylist()}
    crowded = np.array(sorted({a for a, b in links if a == b}), dtype=np.int64).view(np.uint64)
    assert bool(len(crowded)) == (most_compared == 3)
    if len(crowded):
        at = {}
        which, places = midpoints(crowded)
        for i, place in zip(which.tolist(), places.tolist()):
            at.setdefault(place, []).append(int(crowded[i]))
        links |= {(x[0], y) for x in at.values() for y in x[1:]}
    linked = {}
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 4
        linked.setdefault(a, set()).add(b)
        linked.setdefault(b, set()).add(a)
    expected = groups({int(p): int(p) for p in points})
    found = {}
    for start in sorted(expected):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += linked.get(at, ())
    assert found == expected


def test_links_of_stored_prints(spark):
    prints = spark.createDataFrame([(0,), (0b1111,), (0b11111111,), (-1,)], "print long")
    assert {frozenset(r) for r in near_links(prints).collect()} == {frozenset((0, 15)), frozenset((15, 255))}


def test_a_group_too_large_for_one_task_stays_connected(spark):
    rng = random.Random(7)
    points = {0} | {flipped(rng, 0, 3) for _ in range(6000)}
    signed = [(p - 2**64 if p >> 63 else p,) for p in points]
    components = connected_components(near_links(spark.createDataFrame(signed, "print long")))
    assert {r[0] for r in components.select("node").collect()} == {p for p, in signed}
    assert components.select("component").distinct().count() == 1


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", 1), (3, "A b c  d e f", 2), (3, "a b c d e f", 2), (2, None, 1), (1, " ", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, share int")
    mark = f"{fingerprint('a b c d e f'):016x}"
    out = sorted(map(tuple, simhash_groups(df).collect()), key=str)
    assert out == [(1, "0" * 16, 1), (2, "0" * 16, 1), (3, mark, 3), (3, mark, 3), (None, mark, 3)]
    assert simhash_groups(df.where("false")).count() == 0
