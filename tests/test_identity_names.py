"""Misspelled workshop names and student codes."""

import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from enrollkit.operators.identity import similar_codes, student_identity_links
from enrollkit.operators.name_variants import workshop_name_variants
from enrollkit.sources.tables import enrollment_raw, enrollment_store
from tests.lines import landed_lines


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def usual_names(names: list) -> dict:
    """The usual name of every text, by comparing all names."""
    forms = defaultdict(Counter)
    for text in names:
        form = " ".join(unicodedata.normalize("NFC", (text or "").upper()).split())
        if form:
            forms[form][text] += 1
    lines = {form: sum(texts.values()) for form, texts in forms.items()}
    right = {}
    for a in forms:
        near = [
            (edits(a, b), -lines[b], b)
            for b in forms
            if lines[b] >= 10 * lines[a] and re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and edits(a, b) <= 2
        ]
        right[a] = min(near)[2] if near else a
    out = {}
    for form, texts in forms.items():
        last = form
        while right[last] != last:
            last = right[last]
        usual = min(forms[last], key=lambda t: (-forms[last][t], t))
        out |= {text: (usual, n) for text, n in texts.items()}
    return out


def typed_wrong(rng: random.Random, text: str, letters: str) -> str:
    i = rng.randrange(len(text))
    kind = rng.randrange(4)
    if kind == 0 and i + 1 < len(text) and text[i] != text[i + 1]:
        return text[:i] + text[i + 1] + text[i] + text[i + 2 :]
    return text[:i] + ("" if kind == 1 else rng.choice(letters)) + text[i + (kind < 3) :]


def test_stored_names_equal_a_comparison_of_all(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        raw = enrollment_raw(spark, f"{data_root}/{folder}")
        names = [r[0] for r in raw.dropDuplicates(["extract_id", "line_no"]).select("workshop").collect()]
        assert {r[0]: tuple(r)[1:] for r in workshop_name_variants(raw).collect()} == usual_names(names)


@pytest.mark.parametrize("seed", [1, 2])
def test_misspelled_names_equal_a_comparison_of_all(spark, seed):
    # Made-up names with typing errors, some of them typed wrong again.
    rng = random.Random(seed)
    names = ["Yoga"] * 1200 + ["Yog", "Go", "Ajedrez 1", "AJEDREZ  2", "Natación", "Piano", " ", None, "Y"] * 110
    for _ in range(250):
        name = rng.choice([n for n in names if n and n.strip()])
        for _ in range(rng.randrange(1, 4)):
            name = typed_wrong(rng, name, "aÉó1 ") or "a"
        names += [name] * rng.choice([1, 1, 2, 11])
    raw = landed_lines(spark, [{"workshop": n} for n in names])
    assert {r[0]: tuple(r)[1:] for r in workshop_name_variants(raw.union(raw)).collect()} == usual_names(names)


def test_codes_one_error_apart(spark):
    codes = ["AB12", "BA12", "AB21", "AB1", "AB123", "AX12", "1AB2", "AB", "", "A", "AAB12", "ÁB12"]
    found = {tuple(r) for r in similar_codes(spark.createDataFrame([(c,) for c in codes], "student_id string")).collect()}

    def near(a, b):
        return edits(a, b) <= 1 or any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in range(len(a) - 1))

    assert found == {(a, b) for a in codes for b in codes if a < b and near(a, b)}


def test_codes_close_together_meet_once(spark):
    codes = spark.range(1000).selectExpr("lpad(id, 3, '0') AS student_id", "id AS number")
    pairs = similar_codes(codes)
    # Nothing is left to sort out after the pairs are found.
    assert "Aggregate" not in pairs._jdf.queryExecution().executedPlan().toString()
    found = [tuple(r) for r in pairs.collect()]
    # 27 codes with another digit for each code, and two places to swap.
    assert len(found) == len(set(found)) == 1000 * 27 // 2 + 2 * 450
    assert all((int(a), int(b)) == (number_a, number_b) for a, b, number_a, number_b in found)


def test_planted_codes_are_found(spark, data_root):
    """Half the lines of some students get a mistyped code, made up for this test."""
    data_dir = f"{data_root}/sf0.01"
    store, raw = enrollment_store(spark, data_dir), enrollment_raw(spark, data_dir)
    raw = raw.dropDuplicates(["extract_id", "line_no"]).withColumn("student_id", F.upper(F.trim("student_id")))
    lines = [r[0] for r in raw.select("student_id").collect() + store.select("student_id").collect() if r[0]]
    count, rng = Counter(lines), random.Random(3)
    often = sorted(s for s, n in count.items() if n >= 4 and len(s) == 12)
    new = {}
    for student in rng.sample(often, len(count) // 50):
        code = student
        while code in count or code in new.values():
            code = typed_wrong(rng, student, "0123456789")
        new[student] = code
    codes = F.create_map(*[F.lit(x) for pair in new.items() for x in pair])
    half = F.pmod(F.xxhash64("extract_id", "line_no"), F.lit(2)) == 0
    mistyped = raw.withColumn("student_id", F.when(half, F.coalesce(codes[F.col("student_id")], "student_id")).otherwise(F.col("student_id")))
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    store = store.withColumn("student_id", F.when(half, F.coalesce(codes[F.col("student_id")], "student_id")).otherwise(F.col("student_id")))
    rows = student_identity_links(store, mistyped).collect()
    assert all(0.5 < r.probability <= 1 and r.student_a < r.student_b for r in rows)
    found = {(r.student_a, r.student_b) for r in rows}
    planted = {tuple(sorted(pair)) for pair in new.items()}
    print(len(found), len(planted), len(found & planted))
    assert len(found & planted) >= 0.8 * len(planted) and len(found & planted) >= 0.8 * len(found)


def test_no_lines_no_links(spark, small_dir):
    store, raw = enrollment_store(spark, small_dir), enrollment_raw(spark, small_dir)
    assert student_identity_links(store.where("false"), raw.where("false")).count() == 0
    assert workshop_name_variants(raw.where("false")).count() == 0
