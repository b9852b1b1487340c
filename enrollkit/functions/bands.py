"""Labelling a numeric column by ascending cut points.

A value below ``cuts[i]`` (and not below an earlier cut) takes ``labels[i]``;
anything else, NULL included, takes the last label.  The reports use four
age bandings and one price tier, each kept with its own cuts and labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollkit.functions._cols import as_col


@dataclass(frozen=True)
class Banding:
    cuts: tuple[float, ...]
    labels: tuple[str, ...]
    null_label: str | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError("a banding needs exactly one more label than cuts")
        if list(self.cuts) != sorted(self.cuts):
            raise ValueError("cuts must be ascending")


# Young/adult category of a line, split at age 30.
AGE_CATEGORY = Banding((30,), ("Joven", "Adulto"))
# Two-way age group, split at age 25.
AGE_GROUP = Banding((25,), ("Joven", "Adulto"))
# Two age ranges split at 30; the first label also covers children and bad ages.
AGE_RANGE = Banding((30,), ("20-29", "30+"))
# Five age bands of the stored-table demographic report.
FIVE_AGE_BANDS = Banding(
    (18, 25, 35, 50),
    ("Youth (< 18)", "Young Adult (18-24)", "Adult (25-34)", "Middle Age (35-49)", "Senior (50+)"),
)
# Price tiers split at 80: below is low ('Bajo'), 80 and NULL are high ('Alto').
PRICE_TIER = Banding((80,), ("Bajo", "Alto"))


def band(col: Column | str, banding: Banding) -> Column:
    """The banding's label for each value; NULL takes the last label unless
    the banding names its own ``null_label``."""
    c = as_col(col)
    expr = None
    for cut, label in zip(banding.cuts, banding.labels[:-1]):
        expr = F.when(c < cut, label) if expr is None else expr.when(c < cut, label)
    expr = expr.otherwise(banding.labels[-1])
    if banding.null_label is not None:
        expr = F.when(c.isNull(), banding.null_label).otherwise(expr)
    return expr
