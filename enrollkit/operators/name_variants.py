"""Misspelled workshop names with the name they usually go by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import standard_text
from enrollkit.sinks import checkpointed

#: A misspelling is at most so many characters away from the right name, and so many times rarer.
MOST_EDITS = 2
TIMES_RARER = 10


def misspellings(forms: DataFrame) -> DataFrame:
    """``(form, right)``: each misspelled form of ``forms (form, lines)`` with the one it is taken for.

    That one differs in at most two characters, has the same digits and at least ten times the lines; of
    several it is the nearest, then the most frequent, then the first.

    A name is cut into one part more than there may be edits, so one part at least is unchanged in a
    misspelling, at most two places further left or right. Names are compared only where such a part,
    the length and the digits agree.
    """
    parts = MOST_EDITS + 1
    sized = forms.withColumn("size", F.length("form")).withColumn("digits", F.regexp_replace("form", "[^0-9]", ""))

    def cut(size: str, part: str, shift: str) -> str:
        start = f"({size} * {part} DIV {parts})"
        return f"substr(form, {start} + 1 + {shift}, {size} * ({part} + 1) DIV {parts} - {start})"

    right = sized.where(F.col("lines") >= TIMES_RARER).select(
        F.col("form").alias("right"), F.col("lines").alias("right_lines"), "size", "digits",
        F.expr(f"posexplode(transform(sequence(0, {parts - 1}), p -> {cut('size', 'p', '0')})) AS (part, letters)"),
    )
    shifts, places = (f"explode(sequence({a}, {b}))" for a, b in ((-MOST_EDITS, MOST_EDITS), (0, parts - 1)))
    wrong = (
        sized.select("form", "lines", "digits", "size", F.expr(f"{shifts} AS longer"))
        .select("form", "lines", "digits", (F.col("size") + F.col("longer")).alias("size"), F.expr(f"{places} AS part"))
        .select("*", F.expr(f"{shifts} AS shift"))
        .where(f"size > 0 AND size * part DIV {parts} + shift >= 0")
        .select("form", "lines", "digits", "size", "part", F.expr(f"{cut('size', 'part', 'shift')} AS letters"))
        .distinct()
    )
    edits = F.levenshtein("form", "right", MOST_EDITS)
    return (
        wrong.join(right, ["digits", "size", "part", "letters"])
        .where(F.col("right_lines") >= TIMES_RARER * F.col("lines"))
        .select("form", "right", "right_lines", edits.alias("edits"))
        .where("edits >= 0")
        .groupBy("form")
        .agg(F.min_by("right", F.struct("edits", -F.col("right_lines"), "right")).alias("right"))
    )


def _last_forms(wrong: DataFrame) -> DataFrame:
    """Misspellings of misspellings with the form at the end of the chain.

    Each step is ten times as frequent, so chains are short, and each round halves them.
    """
    while True:
        wrong = checkpointed(wrong)
        further = wrong.select(F.col("form").alias("right"), F.col("right").alias("further"))
        if wrong.join(further, "right", "left_semi").isEmpty():
            return wrong
        wrong = wrong.join(further, "right", "left").select("form", F.coalesce("further", "right").alias("right"))


def workshop_name_variants(raw: DataFrame) -> DataFrame:
    """``(workshop, usual_name, enrollments)`` for every workshop text, blank ones left out.

    Texts that differ in case, spacing or Unicode form are one name, and so are misspellings (see
    :func:`misspellings`). ``usual_name`` is the most frequent text of the name, the first of several.
    ``enrollments`` counts the lines with exactly this text; a line landed twice counts once.
    """
    texts = (
        raw.select(*S.LINE_KEY, "workshop")
        .dropDuplicates(list(S.LINE_KEY))
        .groupBy("workshop")
        .agg(F.count("*").alias("enrollments"))
        .withColumn("form", standard_text("workshop"))
        .where("form <> ''")
    )
    texts = checkpointed(texts)
    forms = texts.groupBy("form").agg(F.sum("enrollments").alias("lines"))
    usual = texts.groupBy("form").agg(F.min_by("workshop", F.struct(-F.col("enrollments"), "workshop")).alias("usual_name"))
    named = texts.join(_last_forms(misspellings(forms)), "form", "left").withColumn("form", F.coalesce("right", "form"))
    return named.join(usual, "form").select("workshop", "usual_name", "enrollments")
