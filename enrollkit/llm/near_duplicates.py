"""Near-duplicate documents by SetSketch registers.

A document is the set of its runs of five words. Its sketch holds, for each of 128
hash functions, the least hash value of the set on an exponentially spaced scale.
Such registers merge by taking the larger one, and two sets share a register about
as often as they share elements, so documents that agree in a whole band of
registers are candidates. The registers of a candidate pair give a
maximum-likelihood estimate of its similarity, and pairs that may reach the
threshold are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.llm.components import connected_components
from enrollkit.llm.staging import staged
from enrollkit.llm.words import SPACED_LOWER, run_hashes, slices, word_hashes

SHINGLE_WORDS = 5
#: Registers per band and number of bands. At similarity 0.75 a pair is missed with
#: probability (1 - 0.75 ** 4) ** 32 = 5e-6.
BAND_REGISTERS = 4
BANDS = 32
#: Ratio of successive register scale steps, rate of the exponential values, largest register.
SCALE, RATE, LARGEST = 1.001, 20.0, 65535
#: Candidates whose estimated similarity is lower than the threshold by more than this
#: are dropped unconfirmed: over five standard deviations of an estimate from 128 registers.
ESTIMATE_MARGIN = 0.2
#: Bands are compared pair by pair when they have at most this many members, or at least this many
#: shingles for each pair; the others by how members differ from the hub.
PAIRWISE_MEMBERS, PAIR_SHINGLES = 16, 32

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * BAND_REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * BAND_REGISTERS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = word_hashes(texts, SPACED_LOWER)
    runs = run_hashes(words.hashes, SHINGLE_WORDS)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(runs[start : end - SHINGLE_WORDS + 1])
        else:
            yield run_hashes(words.hashes[start:end], end - start) if end > start else runs[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(values), 1024):
        hashed = np.multiply.outer(values[at : at + 1024], _FACTORS)
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(1 - np.log(exponential) / np.log(SCALE), 0, LARGEST).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(part.column("text")):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(registers(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )


def sketches(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)`` per document.

    ``set_key`` is equal for equal sets; each of ``bands`` packs four 16-bit registers
    (null for an empty set).
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketched sets of known sizes.

    The likelihood depends only on how many registers are larger on the left, larger
    on the right and equal; it is searched on a grid of 1/200.
    """
    above = (left > right).sum(axis=1)[:, None]
    below = (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - above - below
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 201)[None, :]
    j = grid * np.minimum(u / v, v / u)

    def larger(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    p, q = larger(u - v * j), larger(v - u * j)
    fit = above * np.log(p) + below * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-12, 1))
    return np.take_along_axis(j, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _estimate(threshold: float):
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sides = [
                    part.column(x).flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(part.num_rows, -1)
                    for x in ("bands_a", "bands_b")
                ]
                sizes = [part.column(x).to_numpy(zero_copy_only=False) for x in ("n_a", "n_b")]
                likeness = estimated_similarity(*sides, *sizes)
                out = pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(likeness)], ["a", "b", "likeness"]
                )
                yield out.filter(pa.array(likeness >= threshold))

    return estimate


def _likely(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose registers allow for the threshold, with the estimate."""
    for side in "ab":
        pairs = pairs.join(
            sketched.select(
                F.col("doc_id").alias(side),
                F.col("bands").alias(f"bands_{side}"),
                F.col("n_shingles").alias(f"n_{side}"),
            ),
            side,
        )
    return pairs.mapInArrow(_estimate(threshold - ESTIMATE_MARGIN), "a long, b long, likeness double")


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                linked = []
                for text_b, x in zip(part.column("text_b"), shingle_sets(part.column("text_a"))):
                    y = next(shingle_sets(pa.array([text_b.as_py()], pa.string())))
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(_confirm(percent), "a long, b long")


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a"):
            sizes, hub_sizes, differences, hub_text = [], [], [], None
            for text_b, x in zip(part.column("text_b").to_pylist(), shingle_sets(part.column("text_a"))):
                if text_b != hub_text:
                    hub_text, hub = text_b, next(shingle_sets(pa.array([text_b], pa.string())))
                sizes.append(len(x))
                hub_sizes.append(len(hub))
                differences.append(np.setxor1d(x, hub, assume_unique=True).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("a"),
                    part.column("b"),
                    pa.array(sizes, pa.int64()),
                    pa.array(hub_sizes, pa.int64()),
                    pa.array(differences, pa.list_(pa.int64())),
                ],
                ["doc_id", "hub", "n", "n_hub", "differences"],
            )


def _across_large_groups(members: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links with hubs, and all other pairs that may link two components, among ``members (hub, doc_id, component)``.

    Let D(x) be the shingles that only one of x and the hub has. Sets x and y are linked when they
    differ in at most g * (|x| + |y|) shingles, so D(x) and D(y) must share at least
    (|D(x)| + |D(y)| - g * (|x| + |y|)) / 2. That is above 0 unless both are linked with the hub.
    With the shingles of every D in one order, rarest first, such a pair meets in the first few of
    both: all but the last of those that x shares at least with any set it may be linked with.
    """
    g = (100 - percent) / (100 + percent)
    pairs = members.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    apart = staged(
        pairs.mapInArrow(_differ, "doc_id long, hub long, n long, n_hub long, differences array<long>")
        .withColumn("d", F.size("differences"))
        .withColumn("near", F.col("d") * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("n_hub"))),
        "differences",
    )
    links = apart.where("near").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))

    # Only shingles found in several components can link them. The others come first in the order.
    same = Window.partitionBy("hub", "shingle")
    ordered = (
        apart.join(members, ["hub", "doc_id"])
        .select("hub", "doc_id", "component", F.explode("differences").alias("shingle"))
        .select(
            "hub",
            "doc_id",
            "shingle",
            F.count("*").over(same).alias("n_docs"),
            (F.min("component").over(same) < F.max("component").over(same)).alias("across"),
        )
        .where("across")
        .groupBy("hub", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n_docs", "shingle"))).alias("shared"))
    )
    main = members.groupBy("hub", "component").count().groupBy("hub").agg(F.max_by("component", "count").alias("main"))

    # D(y) has at least |D(x)| - g * (|x| + |y|) shingles and at least |y| - |hub|. The larger bound is
    # lowest at this size of y, or at the largest that a linked set can have.
    size = F.least(F.col("n") * 100 / percent, (F.col("d") + F.col("n_hub") - g * F.col("n")) / (1 + g))
    least = F.col("d") - g * (F.col("n") + size)
    # If x is linked with the hub, y is not, and D(y) has more than g * (|y| + |hub|).
    least = F.when(F.col("near"), F.greatest(least, (F.col("d") + g * (F.col("n_hub") - F.col("n"))) / 2)).otherwise(least)
    looked_up = (
        apart.drop("differences")
        .join(ordered, ["hub", "doc_id"])
        .join(members, ["hub", "doc_id"])
        .join(main, "hub")
        .withColumn("own", F.col("d") - F.size("shared"))
        .withColumn("first", F.floor(F.col("d") - least + 1 + 1e-6).cast("int"))
        .where("first > own")
        .select(
            "hub", "doc_id", "component", "main", "n", "d", "near", "own",
            F.posexplode(F.slice("shared", F.lit(1), F.col("first") - F.col("own"))).alias("at", "entry"),
        )
        .select(
            "hub", "doc_id", "component", "main", "n", "d", "near",
            F.col("entry.shingle").alias("shingle"),
            (F.col("d") - F.col("own") - F.col("at")).alias("left"),
        )
    )
    looked_up = staged(looked_up, "differences")
    x, y = looked_up.where("component != main").alias("x"), looked_up.alias("y")
    meet = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("hub", "shingle")]
    needed = (F.col("x.d") + F.col("y.d") - g * (F.col("x.n") + F.col("y.n"))) / 2 - 1e-6
    meet += [
        F.col("x.component") != F.col("y.component"),
        ~(F.col("x.near") & F.col("y.near")),
        F.least("x.left", "y.left") >= needed,
    ]
    across = x.join(y, reduce(and_, meet)).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    )
    return links, across


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per row of ``documents (doc_id, text)``.

    Documents are linked when the shingles they share are at least ``percent`` percent of
    all their shingles; ``component_id`` is the least ``doc_id`` reachable over links and
    ``kept`` marks that document. Text is compared in words between ASCII white space,
    with A-Z lower-cased; a text of under five words is one shingle.

    Equal sets are one node of the graph. Inside a band, members are first compared with
    one hub only, which joins a large group of copies at linear cost. Where a band still has
    several components, documents of different ones are compared pair by pair as long as these
    pairs are few beside the shingles. Otherwise those pairs are compared that differ from the
    hub in enough of the same shingles, as all linked ones do, so no link that matters to the
    components is left out.

    Null or wordless text has an empty set and is linked with nothing. Rows with the same
    ``doc_id`` count as one document. A row without ``doc_id`` is kept, without a component.
    An empty table gives an empty result; other columns are ignored.
    """
    threshold = percent / 100
    sketched = staged(sketches(documents), "sketches")
    filled = sketched.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = filled.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "class_id")
    nodes = filled.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    nodes = staged(nodes.dropDuplicates(["doc_id"]), "nodes")

    in_band = nodes.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("band"), "doc_id", "n_shingles"
    )
    shared = (
        in_band.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    )
    in_band = staged(in_band.join(shared.select("band", "hub"), "band"), "bands")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        in_band.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    texts = staged(texts.dropDuplicates(["doc_id"]), "candidate_texts")

    with_hub = in_band.where("doc_id > hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    best = (
        _likely(with_hub, nodes, threshold)
        .groupBy("a")
        .agg(F.max_by("b", F.struct("likeness", -F.col("b"))).alias("b"))
    )
    links = staged(_confirmed(best, texts, percent), "near_links")
    found = staged(connected_components(links), "components")

    placed = in_band.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "hub", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = (
        placed.groupBy("band", "component")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
        .groupBy("band")
        .agg(
            F.max_by("component", "n").alias("main"),
            F.sum("n").alias("members"),
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
            F.sum("shingles").alias("shingles"),
        )
        .where("pairs > 0")
        .select(
            "band",
            "main",
            ((F.col("members") <= PAIRWISE_MEMBERS) | (F.col("pairs") * PAIR_SHINGLES <= F.col("shingles"))).alias("few"),
        )
    )
    placed = staged(placed.drop("n_shingles").join(mixed, "band"), "mixed_bands")
    hub_links, across_many = _across_large_groups(
        placed.where("not few and doc_id != hub").select("hub", "doc_id", "component").distinct(), texts, percent
    )
    # One side leaves out the largest component, so that a band is not searched for pairs inside it.
    x, y = placed.where("few and component != main").alias("x"), placed.where("few").alias("y")
    across = x.join(
        y, F.expr("x.band = y.band AND (y.component = x.main OR x.component < y.component AND y.component != x.main)")
    ).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    across = across.union(across_many).distinct()
    more = _confirmed(_likely(across, nodes, threshold).select("a", "b"), texts, percent)
    found = connected_components(links.union(hub_links).union(staged(more, "near_links")))

    groups = members.distinct().join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("found_id")
    )
    return (
        sketched.select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("found_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("found_id", "doc_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` without those that are in a group but not its first; see :func:`near_duplicate_groups`."""
    copies = near_duplicate_groups(documents, percent).where("not kept").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
