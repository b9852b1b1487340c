"""Text helpers and the sex-label vocabularies.

Cleaning and the stored table disagree on the long spellings: cleaning
accepts upper-case ``MASCULINO``/``FEMENINO`` while the stored table accepts
``Masculino``/``Femenino``.  Each step keeps its own list; building the
stored table recapitalises labels between the two.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollkit.functions._cols import as_col

# Sex labels the cleaning step keeps (exact text; case and spaces matter).
CLEANING_SEX_LABELS: tuple[str, ...] = ("M", "F", "MASCULINO", "FEMENINO")
# Sex labels the stored table accepts.
STORED_SEX_LABELS: tuple[str, ...] = ("M", "F", "Masculino", "Femenino")
# Stored labels counted as male and as female by the enrollment summary.
MALE_LABELS: tuple[str, ...] = ("M", "Masculino")
FEMALE_LABELS: tuple[str, ...] = ("F", "Femenino")


def initial_capital(col: Column | str) -> Column:
    """First character upper case, the rest lower case ('MASCULINO' -> 'Masculino')."""
    c = as_col(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2**31 - 1)))


@F.arrow_udf(T.StringType())
def _composed(texts: pa.Array) -> pa.Array:
    # Arrow's own utf8_normalize leaves some letters apart from their accents.
    return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def standard_text(col: Column | str) -> Column:
    """The text in upper case and Unicode NFC, trimmed, with single spaces.

    Spark has no function for NFC, so that step runs on Arrow batches. Text without
    characters from U+0300 on is in NFC already and is not sent there.
    """
    upper = F.upper(as_col(col))
    composed = F.coalesce(_composed(F.when(upper.rlike(r"[^\x{0}-\x{2FF}]"), upper)), upper)
    return F.trim(F.regexp_replace(composed, r"(?U)\s+", " "))


def has_text(col: Column | str) -> Column:
    """Whether :func:`standard_text` is neither NULL nor empty, told without computing it."""
    return F.coalesce(as_col(col).rlike(r"(?U)\S"), F.lit(False))


def compact_text(col: Column | str) -> Column:
    """:func:`standard_text` without any white space."""
    return F.replace(standard_text(col), F.lit(" "), F.lit(""))
