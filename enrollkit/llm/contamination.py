"""Benchmark passages in training documents, found with suffix arrays.

Every task sorts the word suffixes of its share of the documents and looks up each
benchmark suffix in them by binary search. Benchmarks travel to the tasks in blocks
of bounded size, so neither side has to fit into one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.staging import staged
from enrollkit.llm.words import ALPHANUMERIC_LOWER, run_hashes, slices, word_hashes

WINDOW_WORDS = 10
#: Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 16_000_000
_HEAD = 4
_AT_ONCE = 1_000_000

_STATE = "doc_id {id}, text string, n_words long, starts array<long>, ends array<long>, items array<string>"


class Suffixes(NamedTuple):
    """Distinct beginnings of benchmark suffixes.

    Each starts at ``starts`` in ``words``, matches by its first ``needed`` words, and occurs in the
    items ``items[bounds[i]:bounds[i + 1]]``, which go by ``names``.
    """

    words: np.ndarray
    starts: np.ndarray
    needed: np.ndarray
    items: np.ndarray
    bounds: np.ndarray
    names: np.ndarray


def benchmark_suffixes(names: list[str | None], texts: list[str | None], window: int) -> Suffixes:
    words = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC_LOWER)
    lengths = np.diff(words.bounds)
    needed = np.minimum(lengths, window)
    counts = np.where(lengths > 0, lengths - needed + 1, 0)
    items = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, needed = words.bounds[items] + within, needed[items]
    # An item that repeats itself, or others, adds no further beginning to look up.
    prints = np.zeros(len(starts), dtype=np.uint64)
    for size in np.unique(needed).tolist():
        at = needed == size
        prints[at] = run_hashes(words.hashes, size)[starts[at]] + np.uint64(size)
    prints, first, which = np.unique(prints, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([which, items]), axis=1)
    bounds = np.searchsorted(pairs[0], np.arange(len(prints) + 1))
    return Suffixes(words.hashes, starts[first], needed[first], pairs[1], bounds, np.array(names, dtype=object))


def _items_of(suffixes: Suffixes, which: np.ndarray) -> np.ndarray:
    """The items in which any of some beginnings occurs."""
    found = [suffixes.items[suffixes.bounds[i] : suffixes.bounds[i + 1]] for i in np.unique(which).tolist()]
    return np.unique(np.concatenate(found))


def _heads(words: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """The first four words of every suffix, 16 bits each, as one number that sorts like them."""
    short = np.concatenate([words >> np.uint64(48), np.zeros(_HEAD, dtype=np.uint64)])
    at = [short[i : i + len(words)] if starts is None else short[starts + i] for i in range(_HEAD)]
    return at[0] << np.uint64(48) | at[1] << np.uint64(32) | at[2] << np.uint64(16) | at[3]


def matches(words: np.ndarray, bounds: np.ndarray, suffixes: Suffixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``words`` and suffix numbers of all verbatim matches inside one document."""
    heads = _heads(words)
    order = np.argsort(heads)
    heads = heads[order]
    missing = np.uint64(16) * np.maximum(_HEAD - suffixes.needed, 0).astype(np.uint64)
    rest = (np.uint64(1) << missing) - np.uint64(1)
    wanted = _heads(suffixes.words, suffixes.starts) & ~rest
    first = np.searchsorted(heads, wanted)
    counts = np.searchsorted(heads, wanted | rest, side="right") - first
    total = np.cumsum(counts)
    at, done = 0, 0
    while at < len(counts):
        to = max(at + 1, int(np.searchsorted(total, done + _AT_ONCE, side="right")))
        n = counts[at:to]
        which = np.repeat(np.arange(at, to), n)
        found = order[np.repeat(first[at:to] - (total[at:to] - n - done), n) + np.arange(len(which))]
        ends = bounds[np.searchsorted(bounds, found, side="right")]
        fits = found + suffixes.needed[which] <= ends
        found, which = found[fits], which[fits]
        for i in range(int(suffixes.needed.max())):
            inside = suffixes.needed[which] > i
            same = ~inside
            same[inside] = words[found[inside] + i] == suffixes.words[suffixes.starts[which[inside]] + i]
            found, which = found[same], which[same]
        yield found, which
        at, done = to, int(total[to - 1])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])]


def _search(block, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = block.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_hashes(part.column("text"), ALPHANUMERIC_LOWER)
                spans: dict[int, tuple[list, list, list]] = {}
                if len(suffixes.starts) and len(words.hashes):
                    for found, which in matches(words.hashes, words.bounds, suffixes):
                        docs = np.searchsorted(words.bounds, found, side="right") - 1
                        order = np.argsort(docs, kind="stable")
                        docs, found, which = docs[order], found[order], which[order]
                        cuts = np.flatnonzero(np.diff(docs, prepend=-1, append=-1)) if len(docs) else []
                        for a, b in zip(cuts[:-1], cuts[1:]):
                            own = found[a:b] - words.bounds[docs[a]]
                            s, e, items = spans.setdefault(int(docs[a]), ([], [], []))
                            s.append(own)
                            e.append(own + suffixes.needed[which[a:b]])
                            items.append(_items_of(suffixes, which[a:b]))
                yield _with_spans(part, np.diff(words.bounds), spans, suffixes.names, last)

    return search


def _with_spans(part: pa.RecordBatch, n_words: np.ndarray, spans: dict, names: np.ndarray, last: bool) -> pa.RecordBatch:
    starts, ends, items = (part.column(x).to_pylist() for x in ("starts", "ends", "items"))
    for i, (s, e, found) in spans.items():
        s, e = merged(np.concatenate([starts[i], *s]).astype(np.int64), np.concatenate([ends[i], *e]).astype(np.int64))
        starts[i], ends[i] = s.tolist(), e.tolist()
        items[i] = sorted({*items[i], *(x for x in names[np.unique(np.concatenate(found))] if x is not None)})
    text = pa.nulls(part.num_rows, pa.string()) if last else part.column("text").cast(pa.string())
    longs, strings = pa.list_(pa.int64()), pa.list_(pa.string())
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id"),
            text,
            pa.array(n_words, pa.int64()),
            pa.array(starts, longs),
            pa.array(ends, longs),
            pa.array(items, strings),
        ],
        ["doc_id", "text", "n_words", "starts", "ends", "items"],
    )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, starts, ends, items)`` per row of ``documents (doc_id, text)``.

    ``starts`` and ``ends`` are the longest spans of words that lie in verbatim matches of
    ``window`` successive words of an item of ``benchmark (item_id, text)``; an item with
    fewer words must occur whole. ``items`` are the ids of the matching items as sorted
    strings. Words are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z lower-cased.

    Null or wordless text, on either side, matches nothing. A matching item without id
    marks words but is not listed. Repeated rows are each reported; an empty benchmark
    gives every document empty lists. Other columns are ignored.
    """
    spark = documents.sparkSession
    # Equal rows would all land in one block, whatever its bound.
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    benchmark = staged(benchmark, "benchmark_items")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // BLOCK_CHARS
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    kind = documents.schema["doc_id"].dataType.simpleString()
    state = documents.select(
        "doc_id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<bigint>").alias("starts"),
        F.array().cast("array<bigint>").alias("ends"),
        F.array().cast("array<string>").alias("items"),
    )
    for i in range(n_blocks):
        rows = benchmark.where(block_of == i).collect()  # about BLOCK_CHARS characters
        suffixes = benchmark_suffixes([r.item_id for r in rows], [r.text for r in rows], window)
        block = spark.sparkContext.broadcast(suffixes)
        state = state.mapInArrow(_search(block, last=i == n_blocks - 1), _STATE.format(id=kind))
    return state.drop("text")


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and of which items.

    Built on :func:`benchmark_matches`, with the same treatment of odd rows.
    ``items_sha256`` identifies the set of items; ``longest_stretch`` is the largest number of such
    words in a row, which can come from several items.
    """
    lengths = F.zip_with("starts", "ends", lambda start, end: end - start)
    found = benchmark_matches(documents, benchmark, window).withColumn("lengths", lengths)
    n_hit = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
        F.coalesce(F.array_max("lengths"), F.lit(0)).alias("longest_stretch"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; rows without ``doc_id`` stay."""
    found = benchmark_matches(documents, benchmark, window).where(F.size("starts") > 0)
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
