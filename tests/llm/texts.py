"""Small collections of invented texts for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sto", "vä", "zi") for b in ("ban", "dor", "fel", "gim", "ла", "n", "s", "tu")]


def prose(rng: random.Random, n: int) -> str:
    """``n`` random words with odd white space between them."""
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))


def edited(rng: random.Random, text: str, share: float) -> str:
    """``text`` with about ``share`` of its words replaced."""
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


def documents_of(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def assorted(seed: int) -> list[str | None]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    base = [prose(rng, rng.choice([3, 8, 40, 120])) for _ in range(40)]
    passage = prose(rng, 30)
    texts: list[str | None] = list(base)
    texts += [edited(rng, rng.choice(base), rng.choice([0.0, 0.01, 0.03, 0.1])) for _ in range(60)]
    texts += [prose(rng, 10) + passage + prose(rng, 10) for _ in range(10)]
    texts += [None, "", " \n\t ", "one", "one", "ONE", "a b c d", "A b  c d", "x " * 60, "x " * 61, "x y " * 40]
    texts += [prose(rng, 3000), " ".join([" word"] * 30), "long" * 20_000]
    rng.shuffle(texts)
    return texts
