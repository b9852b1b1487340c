"""Student codes that probably belong to one person."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.operators.students import FEMALE, MALE, student_lines
from enrollkit.sinks import checkpointed

#: What is known about a person besides the code.
TRAITS = ("birth_date", "sex")


def similar_codes(codes: DataFrame) -> DataFrame:
    """Pairs ``(student_a, student_b)`` of codes one typing error apart, in text order.

    The error is a character too many, missing or replaced, or two neighbours swapped. Any further column
    of ``codes`` comes twice, with ``_a`` and ``_b`` after its name.

    Each pair meets once: at the place where its codes differ and the text around it, or where one code
    is the other after the error. So hardly any other pairs are looked at, however close codes lie together.
    """
    others = [c for c in codes.columns if c != "student_id"]
    # The code comes first, so codes order the structs.
    codes = codes.select(F.struct("student_id", *others).alias("code"), "student_id")
    places = "sequence(1, length(student_id))"
    left_out = "overlay(student_id PLACING '' FROM i FOR 1)"
    swapped = (
        "overlay(student_id PLACING concat(substr(student_id, i + 1, 1), substr(student_id, i, 1)) FROM i FOR 2)"
    )

    def met(x: DataFrame, y: DataFrame) -> DataFrame:
        return x.toDF("x", "key").join(y.toDF("y", "key"), "key")

    def keys(of: str) -> DataFrame:
        return codes.where("student_id <> ''").select("code", F.explode(F.expr(of)))

    whole = codes.select("code", F.xxhash64("student_id"))
    around = keys(f"transform({places}, i -> xxhash64(i, {left_out}))")
    shorter = keys(f"array_distinct(transform({places}, i -> xxhash64({left_out})))")
    # Of two codes with neighbours swapped, the lower one looks for the higher.
    higher = keys(f"transform(filter({places}, i -> {swapped} > student_id), i -> xxhash64({swapped}))")
    # Equal hashes alone prove nothing.
    one_off = "levenshtein(x.student_id, y.student_id, 1) >= 0"
    turned = f"exists(sequence(1, length(x.student_id)), i -> {swapped.replace('student_id', 'x.student_id')} = y.student_id)"
    replaced = met(around, around).where(f"x.student_id < y.student_id AND {one_off}").select("x", "y")
    moved = met(shorter, whole).where(one_off).union(met(higher, whole).where(turned))
    pairs = replaced.union(moved.select(F.least("x", "y"), F.greatest("x", "y"))).toDF("a", "b")
    return pairs.select(
        F.col("a.student_id").alias("student_a"),
        F.col("b.student_id").alias("student_b"),
        *[F.col(f"{x}.{c}").alias(f"{c}_{x}") for x in "ab" for c in others],
    )


def _trait(counts: DataFrame, trait: str) -> tuple[DataFrame, float]:
    """Each student's most frequent value with its share of students, and how often a student's lines agree."""
    values = counts.where(F.col(trait).isNotNull()).groupBy("student_id", trait).agg(F.sum("n").alias("n"))
    students = checkpointed(
        values.groupBy("student_id").agg(
            F.max_by(trait, F.struct("n", trait)).alias(trait),
            F.sum(F.col("n") * (F.col("n") - 1)).alias("equal"),
            (F.sum("n") * (F.sum("n") - 1)).alias("pairs"),
        )
    )
    total, equal, pairs = students.agg(F.count("*"), F.sum("equal"), F.sum("pairs")).first()
    # There are only so many dates of birth.
    share = F.broadcast(students.groupBy(trait).agg((F.count("*") / F.lit(max(total, 1))).alias(f"{trait}_share")))
    # One agreement and one disagreement are added, so that no evidence is ever final.
    return students.select("student_id", trait).join(share, trait), ((equal or 0) + 1) / ((pairs or 0) + 2)


def _evidence(trait: str, agreement: float) -> Column:
    """Logarithm of how much likelier the pair's values are for one person than for two."""
    a, b, share = (F.col(f"{trait}{x}") for x in ("_a", "_b", "_share_a"))
    # Two people share a rare value seldom, but a placeholder often.
    same, different = F.log(F.lit(agreement) / share), F.lit(math.log(1 - agreement))
    return F.when(a == b, same).when(a != b, different).otherwise(0.0)


def _share_of_matches(weights: list[tuple[float, int]]) -> float:
    """The share of pairs that are one person under which all evidence together is likeliest."""
    total, share = sum(n for _, n in weights), 0.5
    for _ in range(1000):
        found = sum(n / (1 + (1 - share) / share * math.exp(-w)) for w, n in weights)
        share = min(max(found / total, 1e-12), 1 - 1e-12)
    return share


def student_identity_links(store: DataFrame, raw: DataFrame) -> DataFrame:
    """``(student_a, student_b, probability)`` of codes that more likely than not belong to one person.

    Codes one typing error apart are compared by the birth date and sex that most of their lines give.
    What an agreement is worth follows from the tables: how often lines of one code agree, how many
    students share the value, and how many of the compared pairs must be one person to explain
    the agreements there are. Case and spacing of codes never matter and a line landed twice counts once.
    """
    sex = F.when(F.col("sex").isin(*MALE), "M").when(F.col("sex").isin(*FEMALE), "F")
    lines = student_lines(store, raw, "birth_date").select("student_id", "birth_date", sex.alias("sex"))
    counts = checkpointed(lines.groupBy("student_id", *TRAITS).agg(F.count("*").alias("n")))
    students, weight = counts.select("student_id").distinct(), F.lit(0.0)
    for trait in TRAITS:
        values, agreement = _trait(counts, trait)
        students = students.join(values, "student_id", "left")
        weight = weight + _evidence(trait, agreement)
    # The pairs outnumber the students many times, so they are found twice rather than stored.
    pairs = similar_codes(checkpointed(students)).select("student_a", "student_b", weight.alias("weight"))
    # Rounded to a tenth, the weights have at most some hundred values.
    counted = pairs.groupBy("weight").agg(F.count("*").alias("n"))
    weights = [tuple(r) for r in counted.groupBy(F.round("weight", 1)).agg(F.sum("n")).collect()]
    share = _share_of_matches(weights) if weights else 0.5
    odds = math.log((1 - share) / share)
    probability = 1 / (1 + F.exp(F.lit(odds) - F.col("weight")))
    return pairs.select("student_a", "student_b", probability.alias("probability")).where("probability > 0.5")
