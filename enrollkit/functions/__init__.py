"""Column expressions shared by the operators; all are Spark SQL built-ins."""

from enrollkit.functions.bands import (
    AGE_CATEGORY,
    AGE_GROUP,
    AGE_RANGE,
    FIVE_AGE_BANDS,
    PRICE_TIER,
    Banding,
    band,
)
from enrollkit.functions.dates import compact_date
from enrollkit.functions.numeric import (
    exact_mean,
    exact_sum,
    half_up_mean,
    round_half_up,
)
from enrollkit.functions.text import (
    CLEANING_SEX_LABELS,
    FEMALE_LABELS,
    MALE_LABELS,
    STORED_SEX_LABELS,
    compact_text,
    has_text,
    initial_capital,
    standard_text,
)

__all__ = [
    "AGE_CATEGORY",
    "AGE_GROUP",
    "AGE_RANGE",
    "CLEANING_SEX_LABELS",
    "FEMALE_LABELS",
    "FIVE_AGE_BANDS",
    "MALE_LABELS",
    "PRICE_TIER",
    "STORED_SEX_LABELS",
    "Banding",
    "band",
    "compact_date",
    "compact_text",
    "exact_mean",
    "exact_sum",
    "half_up_mean",
    "has_text",
    "initial_capital",
    "round_half_up",
    "standard_text",
]
