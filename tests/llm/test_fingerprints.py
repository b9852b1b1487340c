import random

from pyspark.sql import functions as F

from enrollkit.llm.fingerprints import edited_paragraphs, likeness, merkle_trees, with_fingerprint
from tests.llm.texts import assorted, documents_of, prose


def test_equal_texts_and_only_those_have_equal_fingerprints(spark):
    texts = assorted(8)
    found = with_fingerprint(documents_of(spark, texts)).collect()
    assert len(found) == len(texts)
    assert len({r.fingerprint for r in found}) == len({t or "" for t in texts})
    by_text = {(texts[r.doc_id] or "", r.fingerprint) for r in found}
    assert len(by_text) == len({t or "" for t in texts})
    assert max(len(r.fingerprint) for r in found) <= 32 + 8 * 64


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(9)
    rows = []
    for share in (0.0, 0.25, 0.5, 0.9, 1.0):
        for _ in range(30):
            one, two = (prose(rng, 600) for _ in range(2))
            cut = int(share * len(one))
            rows.append((share, one, one[:cut] + two[cut:]))
    df = spark.createDataFrame(rows, "share double, a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y")
    found = df.groupBy("share").agg(F.avg(likeness("x", "y")).alias("mean")).collect()
    assert all(abs(r["mean"] - r["share"]) < 0.06 for r in found)
    odd = spark.createDataFrame([(None, ""), (None, "word"), ("a b", "a b")], "a string, b string")
    odd = with_fingerprint(with_fingerprint(odd, "a", "x"), "b", "y")
    assert [r[0] for r in odd.select(likeness("x", "y")).collect()] == [1.0, 0.0, 1.0]


def test_one_inserted_letter_changes_little_in_any_script(spark):
    rng = random.Random(10)
    # Made-up one-line texts: Latin, Cyrillic and Chinese letters, and letters without any blanks.
    alphabets = ["etaoinshrdlu   ", "оеаинтсрвлкмдп   ", [chr(c) for c in range(0x4E00, 0x5A00)], "abcdefghijklmnopqrstuvwxyz0123456789"]
    rows = []
    for script, letters in enumerate(alphabets):
        text = "".join(rng.choices(letters, k=1500))
        rows += [(script, text, text[:at] + "x" + text[at:]) for at in range(0, 1500, 100)]
    df = spark.createDataFrame(rows, "script int, a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y")
    found = df.groupBy("script").agg(F.min(likeness("x", "y")).alias("least")).collect()
    assert len(found) == 4 and all(r.least > 0.9 for r in found)


def test_long_text_of_one_letter(spark):
    df = spark.range(1).select(F.repeat(F.lit("a"), 3_000_000).alias("a"), F.repeat(F.lit("a"), 2_999_999).alias("b"))
    row = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y").select("x", "y", likeness("x", "y").alias("near")).first()
    assert row.x != row.y and row.near >= 0.5


def test_differing_branches_locate_edits(spark):
    lines = [f"paragraph {i}" for i in range(60)]
    changed = [*lines[:20], "new", *lines[21:]]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(changed))], "a string, b string")
    df = merkle_trees(merkle_trees(df, "a").withColumnsRenamed({"root": "root_a", "sections": "old"}), "b")
    row = df.select("root_a", "root", edited_paragraphs(F.col("sections"), F.col("old")).alias("new"), F.md5(F.lit("new")).alias("want")).first()
    assert row.root != row.root_a and row.new == [row.want]


def test_other_columns_stay(spark):
    names = ["root", "sections", "paragraphs", "Ends", "root_"]
    df = spark.createDataFrame([("a\nb", *names)], ["text", *names])
    row = with_fingerprint(df).drop("text").first()
    assert row[:-1] == tuple(names) and row.fingerprint == with_fingerprint(df.select("text")).first().fingerprint


def test_empty_table(spark):
    assert with_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0
