import hashlib
import random
import re

import pyarrow as pa

from enrollkit.llm import contamination
from enrollkit.llm.contamination import contamination_report, without_contaminated
from enrollkit.llm.words import ALPHANUMERIC_LOWER, word_hashes
from enrollkit.sources.tables import read_table
from tests.llm.texts import documents_of, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def expected(texts: dict, items: list) -> dict:
    windows: dict = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    out = {}
    for doc_id, text in texts.items():
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(w), len(hit), len(found), digest, bool(hit))
    return out


def found(df) -> dict:
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in df.collect()}


def invented(seed):
    rng = random.Random(seed)
    items = [(i, prose(rng, rng.choice([3, 9, 10, 11, 40]))) for i in range(30)]
    items += [(30, None), (31, " .,! "), (32, items[4][1]), (33, "solo"), (34, "x " * 25)]
    texts = [None, "", "...", "SOLO", "x-" * 30, "x " * 24, prose(rng, 2000)]
    for _ in range(60):
        part = words(rng.choice(items)[1]) or ["und"]
        at = rng.randrange(len(part))
        texts.append(prose(rng, rng.randrange(20)) + " ".join(part[at : at + rng.choice([9, 10, 12, 50])]) + "; " + prose(rng, 5))
    return texts, items


def test_report_equals_a_search_of_all_windows(spark, monkeypatch):
    texts, items = invented(3)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = expected(dict(enumerate(texts)), items)
    assert found(contamination_report(documents_of(spark, texts), benchmark)) == want
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 500)  # several blocks of benchmark text
    assert found(contamination_report(documents_of(spark, texts), benchmark)) == want


def test_repeated_items_are_sent_once(spark, monkeypatch):
    sent = []
    suffixes = contamination.benchmark_suffixes
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 500)
    monkeypatch.setattr(contamination, "benchmark_suffixes", lambda names, *rest: sent.extend(names) or suffixes(names, *rest))
    benchmark = spark.createDataFrame([(1, "one two three " * 10)] * 50 + [(2, "four")], "item_id int, text string")
    report = contamination_report(documents_of(spark, ["one two", "four"]), benchmark)
    assert sorted(sent) == ["1", "2"]
    assert [r.n_items for r in report.orderBy("doc_id").collect()] == [0, 1]


def test_report_of_stored_documents(spark, small_dir):
    documents, benchmark = (read_table(spark, small_dir, x) for x in ("documents", "benchmark"))
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    assert found(contamination_report(documents, benchmark)) == expected(texts, items)


def test_removal_keeps_clean_and_unnamed_rows(spark):
    benchmark = spark.createDataFrame([(1, "a b c"), (None, "q r")], "item_id int, text string")
    rows = [(1, "x a b c", "k"), (2, "a b x c", "k"), (None, "a b c", None), (3, None, "k"), (4, "q r", "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, items string")
    kept = without_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, None]
    assert without_contaminated(df, benchmark.where("false")).count() == 5
    assert without_contaminated(df.where("false"), benchmark).count() == 0


def test_repeated_words_match_once_per_place():
    texts = pa.array(["x " * 1_000_000])
    suffixes = contamination.benchmark_suffixes(["a", "b"], ["x " * 2000, "x " * 12], 10)
    words = word_hashes(texts, ALPHANUMERIC_LOWER)
    found = [len(at) for at, _ in contamination.matches(words.hashes, words.bounds, suffixes)]
    assert len(suffixes.starts) == 1 and sum(found) == 999_991
