"""Near-duplicate documents by SimHash fingerprints.

Texts that share most of their runs of four words get 64-bit fingerprints that differ in few bits.
Fingerprints are dealt out to the anchor points around them (see
:mod:`enrollkit.llm.covering_code`), so each is compared only with those at the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from enrollkit.llm.components import connected_components
from enrollkit.llm.covering_code import MOST_BITS, anchors, midpoints
from enrollkit.llm.staging import staged

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints of one anchor that a task compares directly; larger groups meet at their midpoints.
MOST_COMPARED = 4096
#: Groups up to this size report all their links, larger ones only as many as connect them.
ALL_LINKS = 32
#: Tasks over which the copies of one text are spread when they look up their group.
SPREAD = 16

# A-Z in lower case, all white space as spaces.
_FOLDED = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLOCK = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text; zero without words."""
    data = (text or "").encode().translate(_FOLDED).strip(b" ")
    if not data:
        return 0
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    width = min(SHINGLE_WORDS, len(spaces) + 1)
    starts = np.concatenate([[0], spaces + 1])[: len(spaces) + 2 - width]
    ends = np.concatenate([spaces, [len(data)]])[width - 1 :]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _BLOCK):
        runs = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(data[a:b], SEED) for a, b in runs], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def _spread(places: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int):
    """Every fingerprint once for each of its ``places``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("print").to_numpy().view(np.uint64)
            for at in range(0, len(points), size):
                part = points[at : at + size]
                which, place = places(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place.view(np.int64)), pa.array(part[which].view(np.int64))], ["place", "print"]
                )

    return spread


def _near(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def _connecting(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``points``, fewer than there are points."""
    rest = points
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            point = reached.pop()
            near = _near(rest, point)
            if near.any():
                yield np.full(near.sum(), point), rest[near]
                reached += list(rest[near])
                rest = rest[~near]


def _links(places: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of equal places, and large groups as links with themselves."""
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    sizes = np.diff(np.append(starts, len(places)))
    for start, size in zip(starts[sizes > ALL_LINKS].tolist(), sizes[sizes > ALL_LINKS].tolist()):
        group = points[start : start + size]
        if size > MOST_COMPARED:
            yield group, group
        else:
            yield from _connecting(group)
    # Small groups all at once: every row with the next one, the one after it, and so on.
    left = np.repeat(sizes, sizes)
    left -= np.arange(len(places)) - np.repeat(starts, sizes)
    left[np.repeat(sizes, sizes) > ALL_LINKS] = 0
    for step in range(1, ALL_LINKS):
        at = np.flatnonzero(left > step)
        if not len(at):
            break
        at = at[_near(points[at], points[at + step])]
        yield points[at], points[at + step]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` from rows in the order of their place; a fingerprint of a large group comes as ``(a, a)``."""

    def rows(places: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = list(_links(places, points)) if len(places) else []
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    places = points = np.zeros(0, dtype=np.int64)
    large = None
    for batch in batches:
        places = np.concatenate([places, batch.column("place").to_numpy()])
        points = np.concatenate([points, batch.column("print").to_numpy()])
        # The last group may go on in the next batch; a large one need not be kept whole.
        last = int(np.searchsorted(places, places[-1])) if len(places) else 0
        if large is not None:
            going_on = int(np.searchsorted(places, large, side="right"))
            yield pa.RecordBatch.from_arrays([pa.array(points[:going_on])] * 2, ["a", "b"])
            places, points, last = places[going_on:], points[going_on:], max(last - going_on, 0)
            large = large if not len(places) else None
        yield from rows(places[:last], points[:last])
        places, points = places[last:], points[last:]
        if len(places) > MOST_COMPARED:
            large = places[0]
            yield from rows(places, points)
            places = points = places[:0]
    yield from rows(places, points)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``(print)`` at most four bits apart.

    Fingerprints that are linked directly may be connected over others instead.
    """
    places = prints.mapInArrow(_spread(anchors, 4096), "place long, print long")
    links = places.repartition("place").sortWithinPartitions("place").mapInArrow(_compared, "a long, b long")
    links = staged(links.distinct(), "near_prints")
    crowded = links.where("a = b").select(F.col("a").alias("print"))
    # At most 2,081 fingerprints are within two bits of a midpoint, and all of them are linked.
    middle = Window.partitionBy("place").orderBy("print")
    chains = crowded.mapInArrow(_spread(midpoints, 256), "place long, print long").select(
        F.col("print").alias("a"), F.lag("print").over(middle).alias("b")
    )
    return links.where("a <> b").union(chains.where("b is not null").distinct())


def simhash_groups(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``documents (doc_id, text)``.

    ``fingerprint`` is in hexadecimal. Documents are linked when at most four of its 64 bits differ;
    ``component_id`` is the least ``doc_id`` reachable over links. Text is compared in words between
    ASCII white space, with A-Z lower-cased; a text of under four words is one run.

    Null and wordless texts have fingerprint zero and are linked like any other. A row without
    ``doc_id`` links others, but has a component only if one with ``doc_id`` is in it. An empty table gives
    an empty result; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = staged(texts.mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    prints = staged(marked.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    links = near_links(prints.select("print"))
    groups = prints.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left")
    groups = groups.withColumn("component", F.coalesce("component", "print"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share")
    placed = groups.join(least, "component").select("print", "component_id", shares)
    share = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)), F.lit(0)).cast("int")
    return (
        marked.withColumn("share", share)
        .join(placed, ["print", "share"])
        .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
    )
