import random
import re

import pytest

from enrollkit.llm import near_duplicates
from enrollkit.llm.near_duplicates import near_duplicate_groups
from enrollkit.sources.tables import read_table
from tests.llm.texts import assorted, documents_of, edited, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = WORD.findall((text or "").translate(A_TO_Z))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(texts: dict) -> dict:
    """Groups by comparing every pair of documents."""
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def found(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    texts = assorted(seed)
    assert found(near_duplicate_groups(documents_of(spark, texts))) == expected(dict(enumerate(texts)))


def test_groups_of_stored_documents(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    assert found(near_duplicate_groups(documents)) == expected(texts)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", 1), (3, "a b c d e f", 2), (3, "a b c d e f", 2), (2, None, None), (1, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    out = sorted(map(tuple, near_duplicate_groups(df).collect()), key=str)
    assert out == [(1, 0, 1, True), (2, 0, 2, True), (3, 2, 3, True), (3, 2, 3, True), (None, 2, None, True)]
    assert near_duplicate_groups(df.where("false")).count() == 0


@pytest.mark.parametrize("hub_share", [0.0, 0.08])
def test_a_large_loose_group_is_not_compared_pair_by_pair(spark, monkeypatch, hub_share):
    rng = random.Random(5)
    text = prose(rng, 150)
    texts = [edited(rng, text, hub_share)] + [edited(rng, text, rng.choice([0.01, 0.02, 0.04, 0.06])) for _ in range(400)]
    compared = []

    def counted(pairs, *args):
        compared.append(pairs.count())
        return likely(pairs, *args)

    likely = near_duplicates._likely
    monkeypatch.setattr(near_duplicates, "_likely", counted)
    assert found(near_duplicate_groups(documents_of(spark, texts))) == expected(dict(enumerate(texts)))
    assert sum(compared) < 40 * len(texts)


def test_long_documents_of_one_template_are_not_compared_shingle_by_shingle(spark, monkeypatch):
    rng = random.Random(6)
    text = prose(rng, 1500)
    texts = [edited(rng, text, rng.choice([0.02, 0.05, 0.06])) for _ in range(40)]
    compared = []

    def counted(members, *args):
        compared.append(members.count())
        return across(members, *args)

    across = near_duplicates._across_large_groups
    monkeypatch.setattr(near_duplicates, "_across_large_groups", counted)
    assert found(near_duplicate_groups(documents_of(spark, texts))) == expected(dict(enumerate(texts)))
    assert compared == [0]
