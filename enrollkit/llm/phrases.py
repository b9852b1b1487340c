"""Phrases that occur more often than their parts would suggest, per language.

Runs of up to four words are counted by Rabin-Karp fingerprints, which prefix sums of
polynomials give for all runs of a text at once. Only the fingerprints are shuffled, with their
counts and the document of one occurrence, and longer runs only where all pairs of words in
them are frequent. The text of a frequent run is read at that occurrence and checked against
the others; where different runs share a fingerprint, all are read and counted by text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrollkit.llm.staging import staged
from enrollkit.llm.words import WordClass, mix, run_hashes, slices, word_hashes

MOST_WORDS = 4
#: Occurrences that make a run of words a candidate.
LEAST = 30
#: A phrase is left out when a longer one around it has this share of its occurrences.
PERCENT_INSIDE = 80
TOP = 2000
#: The filter of frequent fingerprints has 2 ** 27 bits (16 MB) however many there are. When
#: it fills up it lets infrequent ones pass too, which costs time but changes no result.
FILTER_SLOTS = 21
#: Bytes of text worked through at once. The arrays for its runs take some 20 times as much.
SLICE_BYTES = 1 << 19
#: Bits of the second fingerprint, which tells whether runs with equal fingerprints are equal.
CHECK_BITS = 24

_BREAKS = bytes(b in b".,;:!?\n\v\f\r" for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KIND = WordClass(bytes(b not in b".,;:!?\n\v\f\r \t" for b in range(256)), _LOWER)


class Runs:
    """All runs of words of several texts that lie within one piece of one text."""

    def __init__(self, part: pa.RecordBatch) -> None:
        self.words = word_hashes(part.column("text"), _KIND)
        text = np.repeat(np.arange(part.num_rows, dtype=np.int32), np.diff(self.words.bounds))
        breaks = np.frombuffer(self.words.data.tobytes().translate(_BREAKS), dtype=np.uint8)
        # Grows with every break between words and with every text.
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.words.starts] + text
        self.text = text
        encoded = part.column("lang").dictionary_encode()
        seeds = [
            int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in encoded.dictionary.to_pylist()
        ]
        self.seed = np.array(seeds or [0], dtype=np.uint64)[encoded.indices.to_numpy()][text]

    def fingerprints(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """One fingerprint for each run of ``n`` words in a row, and whether the run is in one piece."""
        size = len(self.piece) - n + 1
        if size <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
        return mix(run_hashes(self.words.hashes, n) + self.seed[:size]), self.piece[n - 1 :] == self.piece[:size]

    def checks(self, at: np.ndarray, n: int) -> np.ndarray:
        """A second, short fingerprint of the runs of ``n`` words that start at some words."""
        lengths = (self.words.ends - self.words.starts).astype(np.uint64)
        other = mix(self.words.hashes ^ lengths * np.uint64(0x9E3779B97F4A7C15))
        total = self.seed[at].copy()
        for i in range(n):
            total = mix(total + other[at + i])
        return (total >> np.uint64(64 - CHECK_BITS)).astype(np.int64)


def _passes(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = (prints >> np.uint64(64 - FILTER_SLOTS)).astype(np.int64)
    bit = (prints >> np.uint64(64 - FILTER_SLOTS - 6)) & np.uint64(63)
    return (bits[slot] >> bit) & np.uint64(1) == 1


def _with_doc(prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return mix(prints ^ mix(docs.view(np.uint64)))


def _counted(frequent):
    """``(print, n, doc, check)`` of words and pairs, or, given the frequent ones, of longer runs made of such pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                runs, docs = Runs(part), part.column("doc").to_numpy()
                prints, whole = runs.fingerprints(2)
                pairs = whole if frequent is None else whole & _passes(frequent.value, prints)
                for size in (1, 2) if frequent is None else range(3, MOST_WORDS + 1):
                    prints, _ = runs.fingerprints(size)
                    inside = np.ones(len(prints), dtype=bool)
                    for i in range(size - 1):
                        inside &= pairs[i : i + len(prints)]
                    at = np.flatnonzero(inside)
                    at = at[np.argsort(prints[at], kind="stable")]
                    prints = prints[at]
                    first = np.flatnonzero(np.concatenate([[len(at) > 0], prints[1:] != prints[:-1]]))
                    checks = np.add.reduceat(runs.checks(at, size), first) if len(at) else at
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints[first].view(np.int64)), pa.array(np.diff(np.append(first, len(at)))),
                         pa.array(docs[runs.text[at[first]]]), pa.array(checks % (1 << CHECK_BITS))],
                        ["print", "n", "doc", "check"],
                    )

    return count


def _texts(wanted, at_pointers: bool):
    """``(lang, size, phrase, n, doc_id, start, print, check)`` of the wanted runs, and of all words as size 0.

    Wanted are fingerprints, or fingerprints in the documents that their pointers name.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                runs, docs = Runs(part), part.column("doc").to_numpy()
                words, raw = runs.words, runs.words.data.tobytes().translate(_LOWER)
                langs, ids = part.column("lang"), part.column("doc_id")
                total = pa.table({"lang": langs, "n": np.diff(words.bounds)}).group_by("lang").aggregate([("n", "sum")])
                none = pa.nulls(total.num_rows, pa.int64())
                yield from pa.table(
                    {"lang": total["lang"], "size": pa.array([0] * total.num_rows, pa.int32()),
                     "phrase": pa.array([""] * total.num_rows, pa.string()), "n": total["n_sum"], "doc_id": none,
                     "start": none, "print": none, "check": none}
                ).to_batches()
                first_byte = np.zeros(part.num_rows, dtype=np.int64)
                lengths = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
                np.cumsum(lengths[:-1], out=first_byte[1:])
                for size in range(1, MOST_WORDS + 1):
                    prints, whole = runs.fingerprints(size)
                    sought = _with_doc(prints, docs[runs.text[: len(prints)]]) if at_pointers else prints
                    at = np.flatnonzero(whole & _passes(wanted.value, sought))
                    # The check tells apart runs that share a fingerprint.
                    checks = runs.checks(at, size)
                    _, first, n = np.unique(mix(sought[at]) ^ checks.view(np.uint64), return_index=True, return_counts=True)
                    at, checks = at[first], checks[first]
                    starts, ends = words.starts[at], words.ends[at + size - 1]
                    phrases = [b" ".join(raw[a:b].split()).decode() for a, b in zip(starts.tolist(), ends.tolist())]
                    text = runs.text[at]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(text)), pa.array(np.full(len(at), size, dtype=np.int32)),
                         pa.array(phrases, pa.string()), pa.array(n), ids.take(pa.array(text)),
                         pa.array(starts - first_byte[text]), pa.array(prints[at].view(np.int64)), pa.array(checks)],
                        ["lang", "size", "phrase", "n", "doc_id", "start", "print", "check"],
                    )

    return read


def _filter(keys: DataFrame) -> np.ndarray:
    """The filter bits of all ``key`` values."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_SLOTS)
    bit = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(key, {64 - FILTER_SLOTS - 6}) & 63 AS INT))")
    rows = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_SLOTS, dtype=np.uint64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _pointers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _with_doc(batch.column("print").to_numpy().view(np.uint64), batch.column("doc").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def frequent_runs(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``(lang, size, phrase, n, doc_id, start)`` of all runs of one to four words with ``least`` occurrences.

    ``doc_id`` and ``start`` (in bytes) tell where the run occurs, in the document with the least
    id. A row of size 0 with an empty phrase counts all words of the language.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
        F.coalesce("lang", F.lit("und")).alias("lang"),
        "text",
    )

    def counted(pairs) -> DataFrame:
        rows = texts.mapInArrow(_counted(pairs), "print long, n long, doc long, check long")
        sums = rows.groupBy("print").agg(F.sum("n").alias("n"), F.min("doc").alias("doc"), F.sum("check").alias("sum"))
        return staged(sums.where(F.col("n") >= least), "frequent_prints")

    def read(wanted: np.ndarray, at_pointers: bool) -> DataFrame:
        columns = "lang string, size int, phrase string, n long, doc_id long, start long, print long, check long"
        found = texts.mapInArrow(_texts(context.broadcast(wanted), at_pointers), columns)
        return found.groupBy("lang", "size", "phrase", "print", "check").agg(
            F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start")
        )

    short = counted(None)
    prints = short.union(counted(context.broadcast(_filter(short.select(F.col("print").alias("key"))))))
    # Each frequent run is read where its pointer leads.
    found = staged(read(_filter(prints.mapInArrow(_pointers, "key long")), True), "pointed_runs")
    columns = ["lang", "size", "phrase", "n", "doc_id", "start"]
    # All occurrences are this text when their checks add up to as many times its own.
    same = F.pmod(F.col("sum") - F.col("check") * F.pmod("n", F.lit(1 << CHECK_BITS)), F.lit(1 << CHECK_BITS)) == 0
    verified = staged(found.drop("n").join(prints, "print").where(same).select("print", *columns), "verified_runs")
    result = found.where("size = 0").select(columns).union(verified.select(columns))
    mixed = prints.join(verified, "print", "left_anti").select(F.col("print").alias("key"))
    if not mixed.isEmpty():
        # Several runs share a fingerprint, so all their occurrences are read and counted by text.
        recounted = read(_filter(mixed), False).where((F.col("n") >= least) & (F.col("size") > 0))
        mixed = mixed.withColumnRenamed("key", "print")
        result = result.union(recounted.join(mixed, "print", "left_semi").select(columns))
    return result


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``documents (doc_id, lang, text)``, best first.

    Texts are cut at ``.,;:!?`` and line breaks, and a phrase is two to four words in a row, with
    A-Z lower-cased, that occur ``least`` times or more (``a``). Cut in two, its parts occur ``l``
    and ``r`` times; ``score`` is the share of those occurrences that fall together, ``2 a / (l + r)``,
    in millionths, at the cut where it is lowest (of equal ones, the first). Phrases mostly seen
    inside one longer phrase are left out. ``n`` counts all words of the language; ``doc_id`` and
    ``start`` tell where the phrase occurs.

    Equal phrases rank by ``a``, then by their text. A null text is empty and a null ``lang`` counts as
    ``und``. Repeated rows count each time. An empty table has no phrases; other columns are ignored.
    """
    runs = staged(frequent_runs(documents, least), "frequent_runs")
    phrases = runs.where("size >= 2").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))

    def words(start: str, size: str) -> str:
        return f"array_join(slice(words, {start}, {size}), ' ')"

    cuts = phrases.select("lang", "phrase", "a", "size", "words", F.expr("explode(sequence(1, size - 1)) AS k")).select(
        "lang", "phrase", "a", "k", F.expr(f"{words('1', 'k')} AS left"), F.expr(f"{words('k + 1', 'size - k')} AS right")
    )
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # Twice the occurrences in millionths may not fit 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r) AS score")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = (
        "explode(flatten(transform(sequence(2, size - 1), s -> "
        f"transform(sequence(1, size - s + 1), i -> {words('i', 's')})))) AS phrase"
    )
    inside = phrases.where("size > 2").select("lang", "a", F.expr(inner)).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < PERCENT_INSIDE * F.col("a"), F.lit(True))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        kept.join(lowest, ["lang", "phrase"])
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "doc_id", "start")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= top)
    )
    return ranked.join(runs.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "doc_id", "start"
    )
