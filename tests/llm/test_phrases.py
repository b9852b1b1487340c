import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from enrollkit.llm import phrases
from enrollkit.llm.phrases import collocations
from enrollkit.sources.tables import read_table
from tests.llm.test_near_duplicates import A_TO_Z
from tests.llm.texts import prose


def expected(documents, least: int, top: int) -> list:
    """All phrases by counting every run of words as text."""
    runs, total = defaultdict(Counter), Counter()
    for _, lang, text in documents:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                runs[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in runs.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {
            p[i : i + n]
            for p, a in frequent.items()
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
            if 100 * a >= 80 * f[p[i : i + n]]
        }
        rows = []
        for p, a in frequent.items():
            if p not in dropped:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def found(df) -> list:
    return sorted(tuple(r)[:8] for r in df.collect())


@pytest.mark.parametrize("least, top", [(5, 40), (30, 2000)])
def test_phrases_equal_a_plain_count(spark, least, top):
    rng = random.Random(least)
    vocabulary = ["New", "york", "é", "Ünd", "the", "of", "a", "😀x", "b-c", "\x00"]
    documents = [(1, "en", None), (2, None, "a b a b " * 40), (3, "xx", ""), (4, "en", " \t.\n"), (5, "", "q r;" * 35)]
    for i in range(400):
        words = [rng.choice(vocabulary[: rng.randrange(2, 11)]) + rng.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\v", "\r\n"]) for _ in range(30)]
        documents.append((i + 10, rng.choice(["en", "de", None]), "".join(words) + rng.choice(["", "new york city hall"])))
    df = spark.createDataFrame(documents * 2, "doc_id long, lang string, text string").repartition(5)
    assert found(collocations(df, least, top)) == expected(documents * 2, least, top)


def test_runs_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    class Weak(phrases.Runs):
        """Keeps so few bits of each fingerprint that many runs share one."""

        def fingerprints(self, n):
            prints, whole = phrases.Runs.fingerprints(self, n)
            return prints >> np.uint64(55) << np.uint64(55), whole

    monkeypatch.setattr(phrases, "Runs", Weak)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(40)]
    documents = [(i, "en", " ".join(rng.choice(words) for _ in range(60)) + " a b c d") for i in range(200)]
    df = spark.createDataFrame(documents, "doc_id long, lang string, text string").repartition(3)
    assert found(collocations(df, 8, 2000)) == expected(documents, 8, 2000)


def test_phrases_of_stored_documents(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    rows = documents.select("doc_id", "lang", "text").collect()
    out = collocations(documents)
    assert found(out) == expected(rows, 30, 2000)
    texts = {r.doc_id: r.text.encode() for r in rows}
    for r in out.limit(200).collect():
        at = texts[r.doc_id][r.start :].translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
        assert b" ".join(at.split()).startswith(r.phrase.encode())


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, None, "x y " * 30, 5)], "doc_id long, lang string, text string, n int")
    assert found(collocations(df)) == expected([(None, None, "x y " * 30)], 30, 2000)
    assert collocations(df.where("false")).count() == 0


def test_counting_takes_little_more_memory_than_the_texts():
    rng = random.Random(3)
    ids, texts = pa.array(range(2000), pa.int64()), pa.array([prose(rng, 400) for _ in range(2000)])
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(["en"] * 2000), texts], ["doc_id", "doc", "lang", "text"])
    tracemalloc.start()
    try:
        for _ in phrases._counted(None)(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 5 * texts.nbytes
    finally:
        tracemalloc.stop()
