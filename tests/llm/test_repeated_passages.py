import random
import re

import numpy as np
import pytest

from enrollkit.llm import repeated_passages
from enrollkit.llm.repeated_passages import later_copies, rounds_for, spans, without_repeated_passages
from enrollkit.sources.tables import read_table
from tests.llm.texts import assorted, documents_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: dict, window: int) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        words, cut = WORD.findall(texts[i] or ""), set()
        for at in range(len(words) - window + 1):
            part = tuple(words[at : at + window])
            if part in seen:
                cut.update(range(at, at + window))
            seen.add(part)
        out[i] = (len(words), len(cut), " ".join(w for at, w in enumerate(words) if at not in cut))
    return out


def found(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


@pytest.mark.parametrize("window", [1, 2, 7, 20, 33])
def test_every_window_is_filed_by_its_content(window):
    rng = np.random.default_rng(window)
    words = rng.integers(0, 3, 4000).astype(np.uint64)
    bounds = np.array([0, 0, 1500, 1500, 1510, 4000])
    first, last, symbols = spans(words, bounds, window)
    by_content, n = {}, 0
    for a, b, symbol in zip(first, last, symbols):
        for at in range(a, b + 1):
            assert by_content.setdefault(words[at : at + window].tobytes(), symbol) == symbol
            n += 1
    assert n == sum(max(0, b - a - window + 1) for a, b in zip(bounds[:-1], bounds[1:]))
    assert 2 ** (rounds_for(window) + 1) - 1 <= window + 1


@pytest.mark.parametrize("seed", [6, 7])
def test_cut_equals_a_search_of_all_windows(spark, seed):
    rng = random.Random(seed)
    texts = assorted(seed) + [" ".join(rng.choice("ab") for _ in range(400)) for _ in range(5)]
    assert found(without_repeated_passages(documents_of(spark, texts))) == expected(dict(enumerate(texts)), 20)


def test_cut_of_stored_documents(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    assert found(without_repeated_passages(documents)) == expected(texts, 20)


def test_odd_rows(spark):
    text = " ".join(map(str, range(25)))
    rows = [(5, text, 1), (5, text, 1), (None, text, 2), (6, f"a\n{text} b", 3), (7, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    out = sorted(map(tuple, without_repeated_passages(df).collect()), key=str)
    assert out == sorted([(5, 25, 0, text), (5, 25, 0, text), (None, 25, 0, text), (6, 27, 25, "a b"), (7, 0, 0, "")], key=str)
    assert without_repeated_passages(df.where("false")).count() == 0


def test_spans_are_found_and_shuffled_once(spark, monkeypatch):
    plans, staged = {}, repeated_passages.staged

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return staged(df, name)

    monkeypatch.setattr(repeated_passages, "staged", kept)
    texts = assorted(8)
    assert found(without_repeated_passages(documents_of(spark, texts))) == expected(dict(enumerate(texts)), 20)
    assert sum("symbol#" in line and "MapInArrow" in line and "last#" in line for p in plans.values() for line in p.splitlines()) == 1
    assert plans["placed_spans"].count("Exchange hashpartitioning") == 1


def test_copies_in_one_batch_are_not_compared_again():
    content = np.array([7, 7, 7, 5, 7, 0], dtype=np.uint64)
    document, first = np.array([3, 2, 2, 1, 2, 1]), np.array([0, 4, 9, 0, 4, 1])
    # Two rows with one id are one document, so equal places are no copies.
    assert later_copies(content, document, first).tolist() == [True, False, True, False, False, False]
    assert not len(later_copies(content[:0], document[:0], first[:0]))


def test_a_passage_shared_by_all_documents_meets_once_per_batch(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [f"a{i} {passage} b{i}" for i in range(500)]
    assert found(without_repeated_passages(documents_of(spark, texts))) == expected(dict(enumerate(texts)), 20)
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    spans_of = rows.mapInArrow(repeated_passages._find_spans(20), repeated_passages._SPAN)
    # Later copies have symbols of their own, so no group grows with the number of documents.
    assert spans_of.groupBy("symbol", "span").count().agg({"count": "max"}).first()[0] == 1
