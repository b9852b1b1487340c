import random

import pytest

from enrollkit.llm.repeated_lines import without_repeated_lines
from enrollkit.sources.tables import read_table
from tests.llm.texts import assorted, documents_of, prose


def expected(texts: dict, least: int) -> dict:
    """Cut each longest run of lines that starts at an earlier place too and has enough characters."""
    lines = {i: t.split("\n") for i, t in texts.items() if t is not None}
    cut = {i: set() for i in lines}
    places = {}
    for i in sorted(lines):
        for at, line in enumerate(lines[i]):
            for j, start in places.setdefault(line, []):
                n = 0
                for one, other in zip(lines[i][at:], lines[j][start:]):
                    if one != other:
                        break
                    n += 1
                if sum(map(len, lines[i][at : at + n])) >= least:
                    cut[i].update(range(at, at + n))
            places[line].append((i, at))
    kept = {i: "\n".join(x for at, x in enumerate(lines[i]) if at not in cut[i]) for i in lines}
    return {i: (kept.get(i), len(cut.get(i, ()))) for i in texts}


def found(df) -> dict:
    return {r.doc_id: (r.text, r.n_removed) for r in df.collect()}


@pytest.mark.parametrize("least", [1, 40])
def test_cut_equals_that_of_all_runs(spark, least):
    rng = random.Random(least)
    lines = [prose(rng, rng.choice([1, 2, 9])).replace("\n", " ") for _ in range(12)]
    texts = assorted(5)[:60] + ["\n".join(rng.choice(lines) for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += ["\n".join(["same"] * 37), "\n" * 50]
    got = without_repeated_lines(documents_of(spark, texts), least)
    assert found(got) == expected(dict(enumerate(texts)), least)


def test_short_lines_and_ends_of_runs_are_cut(spark):
    texts = ["Menu\n\nHome", "Home\n\nMenu\nnew", "a\nb\nc\n" + "x" * 40 + "\nd", "a\nb\nc\n" + "x" * 40 + "\nd\ne"]
    assert found(without_repeated_lines(documents_of(spark, texts[:2])))[1] == ("\nnew", 2)
    assert found(without_repeated_lines(documents_of(spark, texts[2:]), 40))[1] == ("e", 5)


def test_cut_of_stored_documents(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    assert found(without_repeated_lines(documents)) == expected(texts, 1)


def test_odd_rows(spark):
    line = "x" * 50
    rows = [(1, line, 1), (2, f"a\n{line}\nb", 2), (2, f"a\n{line}\nb", 2), (None, line, 3), (3, None, 4), (4, "", 5)]
    df = spark.createDataFrame(rows, "doc_id int, text string, `at` int")
    out = without_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "at", "n_removed"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, line, 1, 0), (2, "a\nb", 2, 1), (2, "a\nb", 2, 1), (None, line, 3, 0), (3, None, 4, 0), (4, "", 5, 0)],
        key=str,
    )
    assert without_repeated_lines(df.where("false")).count() == 0


def test_columns_named_like_helpers_stay(spark):
    rows = [(1, "a\nb", 1, "k", 2, 3, "t"), (2, "a\nc", 4, "l", 5, 6, "u")]
    names = "doc_id long, text string, cut_id int, cut_key string, cut_lines int, n_removed int, text_key string"
    out = without_repeated_lines(spark.createDataFrame(rows, names)).drop("n_removed")
    assert sorted(map(tuple, out.collect())) == [(1, "a\nb", 1, "k", 2, "t"), (2, "c", 4, "l", 5, "u")]
