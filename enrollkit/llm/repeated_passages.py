"""Removal of passages that repeat an earlier place of the collection, word by word.

Every document is recompressed in a few rounds: in each, symbols are split into a left
and a right half by their hash, and every left symbol followed by a right one becomes
a pair with a name of its own. Names are hashes of what they stand for, so all tasks
name alike without exchanging tables, and equal passages get equal symbols, except near
their ends. (Equal neighbours never pair, so runs of one word need no names.)

A window of words is filed under one symbol inside it that depends on nothing outside
it. Successive windows under one symbol form a span, and only spans whose symbol occurs
elsewhere are compared: first as wholes, then the first copy of each by single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrollkit.llm.staging import staged
from enrollkit.llm.words import SPACED, mix, run_hashes, slices, word_hashes

WINDOW_WORDS = 20
#: Rounds beyond those after which every window still holds a symbol.
MORE_ROUNDS = 4
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_SPAN = "doc_id long, first int, last int, symbol long, span long"


def rounds_for(window: int) -> int:
    """Rounds after which each window still holds a symbol that depends on nothing outside it.

    Round k hides at most one symbol of up to 2 ** (k - 1) words at either end.
    """
    return max(0, int(np.log2((window + 1) / 2 + 1e-9)))


class Symbols(NamedTuple):
    """Symbols and, for each, the range of words that it depends on.

    A symbol that would be another one if the text went on has a range beyond its text.
    """

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompressed(words: np.ndarray, bounds: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """The symbols of all texts after each round, beginning with the words themselves."""
    symbols, low = words, np.arange(len(words))
    high = low + 1
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    yield Symbols(symbols, low, high)
    for k in range(rounds):
        right = (mix(symbols + np.uint64(k)) >> np.uint64(63)).astype(bool)
        same = document[1:] == document[:-1]
        pairs = np.append(~right[:-1] & right[1:] & same, False) if len(symbols) else right
        # A single left symbol depends on its successor, a single right one on its predecessor.
        ends = np.append(np.where(same, high[1:], high[:-1] + 1), high[-1:] + 1)
        starts = np.append(low[:1] - 1, np.where(same, low[:-1], low[1:] - 1))
        named = np.where(pairs, mix(symbols * _PAIR + np.roll(symbols, -1)), symbols)
        high = np.where(~right, ends, high)
        low = np.where(right, starts, low)
        keep = ~np.roll(pairs, 1)
        symbols, low, high, document = named[keep], low[keep], high[keep], document[keep]
        yield Symbols(symbols, low, high)


def _least(order: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The place of the least value of ``order`` in each range, from ranges of 1, 2, 4, ... values."""
    best, chosen, length, size = np.arange(len(order)), np.zeros(len(begin), dtype=np.int64), end - begin, 1
    while True:
        now = np.flatnonzero((length >= size) & (length < 2 * size))
        a, b = best[begin[now]], best[end[now] - size]
        chosen[now] = np.where(order[b] < order[a], b, a)
        if 2 * size > length.max():
            return chosen
        after = np.minimum(np.arange(len(best)) + size, len(best) - 1)
        best = np.where(order[best[after]] < order[best], best[after], best)
        size *= 2


def spans(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and symbol of the runs of windows that are filed under one symbol.

    A window takes its symbol from the highest round that left one inside it, since
    symbols of more words are rarer; among those, the one with the least hash.
    """
    starts = np.arange(max(0, len(words) - window + 1))
    document = np.searchsorted(bounds, starts, side="right")
    starts = starts[starts + window <= bounds[np.minimum(document, len(bounds) - 1)]]
    sure = rounds_for(window)
    rounds = list(recompressed(words, bounds, sure + MORE_ROUNDS))
    place, names = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.uint64)
    left = np.arange(len(starts))
    for k in range(sure + MORE_ROUNDS, sure - 1, -1):
        symbols = rounds[k]
        begin = np.searchsorted(symbols.low, starts[left])
        end = np.searchsorted(symbols.high, starts[left] + window, side="right")
        held = end > begin
        now, left = left[held], left[~held]
        if len(now):
            chosen = _least(mix(symbols.names), begin[held], end[held])
            place[now] = chosen * len(rounds) + k
            names[now] = mix(symbols.names[chosen] + np.uint64(k))
    new = np.flatnonzero(np.diff(place, prepend=-1) | (np.diff(starts, prepend=-2) != 1)) if len(starts) else left
    last = np.append(new[1:], len(starts)) - 1
    return starts[new], starts[last] if len(new) else starts, names[new]


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def later_copies(content: np.ndarray, document: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether the same content also starts at an earlier place, in a lower document or before it in the same one."""
    order = np.lexsort((first, document, content))
    new = np.diff(content[order], prepend=~content[order][:1]) != 0
    earliest = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = (document[order] != document[earliest]) | (first[order] != first[earliest])
    return later


def _find_spans(window: int):
    """Spans of each batch. One that is a later copy within the batch has no content, and a symbol of its own.

    It needs no comparison, so a passage that very many documents share does not bring them all into one task.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_hashes(part.column("text"), SPACED)
                first, last, symbols = spans(words.hashes, words.bounds, window)
                windows = run_hashes(words.hashes, window)
                content = mix(windows[first] * _PAIR + windows[last] + (last - first).astype(np.uint64))
                row = np.searchsorted(words.bounds, first, side="right") - 1
                base = words.bounds[row]
                columns = [(first - base).astype(np.int32), (last - base).astype(np.int32)]
                document = part.column("doc_id").to_numpy()[row]
                copied = later_copies(mix(symbols * _PAIR + content), document, first - base)
                own = mix(document.astype(np.uint64) * _PAIR + (first - base).astype(np.uint64))
                symbols = _long(np.where(copied, own, symbols))
                content = pa.array(content.view(np.int64), mask=copied)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(document), *map(pa.array, columns), symbols, content],
                    ["doc_id", "first", "last", "symbol", "span"],
                )

    return find


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = word_hashes(part.column("text"), SPACED)
                hashes = run_hashes(words.hashes, window)
                lists = part.column("spans")
                wanted = lists.flatten()
                first, last = (wanted.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                counts = last - first + 1
                each = np.repeat(np.arange(len(counts)), counts)
                at = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row[each])),
                        pa.array(at.astype(np.int32)),
                        wanted.field(2).take(pa.array(each)),
                        _long(hashes[words.bounds[row[each]] + at]),
                    ],
                    ["doc_id", "first", "symbol", "span"],
                )

    return windows


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, start, end)``: ranges of words in which every window of words starts earlier too."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    place = F.struct("doc_id", "first")
    every = documents.mapInArrow(_find_spans(window), _SPAN)
    # Spans are shuffled once: what is known of a symbol, and the first copy of each span, is found where they meet.
    symbol, copies = Window.partitionBy("symbol"), Window.partitionBy("symbol", "span").orderBy("doc_id", "first")
    varied = F.min("span").over(symbol) != F.max("span").over(symbol)
    shared = every.select("*", varied.alias("varied"), F.count("*").over(symbol).alias("n")).where("n > 1 or span is null")
    later = F.col("span").isNull() | (F.rank().over(copies) > 1)
    placed = shared.select("doc_id", "first", "last", "symbol", "varied", later.alias("later")).where("varied or later")
    placed = staged(placed, "placed_spans")

    unsure = placed.where("varied and not later").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "symbol")).alias("spans"))
    single = documents.join(unsure, "doc_id").mapInArrow(_windows(window), "doc_id long, first int, symbol long, span long")
    single = staged(single, "windows")
    copied = single.groupBy("symbol", "span").agg(F.min(place).alias("copied"), F.count("*").alias("n"))
    copied = staged(copied.where("n > 1").drop("n"), "first_windows")
    single = single.join(copied, ["symbol", "span"]).where(place > F.col("copied"))
    return (
        placed.where("later")
        .select("doc_id", F.col("first").alias("start"), (F.col("last") + window).alias("end"))
        .union(single.select("doc_id", "first", F.col("first") + window))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = word_hashes(part.column("text"), SPACED)
            sizes = np.diff(words.bounds)
            lists = part.column("ranges")
            ranges = lists.flatten()
            base = words.bounds[:-1] + np.arange(part.num_rows)  # one free place after each text
            row = np.repeat(base, lists.fill_null([]).value_lengths().to_numpy())
            depth = np.zeros(len(words.hashes) + part.num_rows + 1, dtype=np.int64)
            np.add.at(depth, row + ranges.field(0).to_numpy(), 1)
            np.add.at(depth, row + ranges.field(1).to_numpy(), -1)
            cut = np.cumsum(depth) > 0
            data, texts, removed = words.data.tobytes(), [], []
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                kept = a + np.flatnonzero(~cut[base[i] : base[i] + sizes[i]])
                texts.append(b" ".join([data[s:e] for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]))
                removed.append(b - a - len(kept))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def without_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` per row of ``documents (doc_id, text)``.

    A word is removed if it lies in ``window`` successive words of its document that also
    start at an earlier place: in a document with a smaller ``doc_id``, or earlier in the
    same one. Words stand between ASCII white space; the kept ones are joined by spaces.

    A null or empty text has no words. Rows with the same ``doc_id`` count as one
    document, rows without one are left whole, and other columns are ignored.
    """
    found = repeated_windows(documents, window).groupBy(F.col("doc_id").alias("found_id"))
    found = found.agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    joined = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        found, F.col("doc_id") == F.col("found_id"), "left"
    )
    return joined.select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
