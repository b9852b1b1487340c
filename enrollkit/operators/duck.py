"""DuckDB SQL fragments that state the Spark operators' arithmetic exactly.

Used only to write the DuckDB statements (``*_SQL`` constants) that the
tests run in DuckDB against the same Parquet tables.
"""

from __future__ import annotations

from enrollkit import schema as S

# Decimal places kept by the statements; the tables hold at most three.
MONEY_SCALE = 6


def utc(x: str) -> str:
    """A zone-aware timestamp as zone-less UTC wall-clock time, as Spark returns it."""
    return f"timezone('UTC', {x})"


# The landed-line columns, load time as UTC wall-clock time.
RAW_SELECT = ", ".join(f"{utc(c)} AS {c}" if c == "loaded_at" else c for c in S.RAW_COLUMNS)


def money(x: str, scale: int = MONEY_SCALE) -> str:
    """The double's shortest decimal form as an exact decimal."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,{scale}))"


def exact_sum(x: str, scale: int = MONEY_SCALE) -> str:
    return f"CAST(sum({money(x, scale)}) AS DOUBLE)"


def exact_mean(x: str, scale: int = MONEY_SCALE) -> str:
    return f"({exact_sum(x, scale)} / count({x}))"


def round_half_up(x: str, places: int) -> str:
    """Half-away-from-zero rounding of a double on its shortest decimal form."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def half_up_mean(x: str, places: int = 2, precision: int = 10) -> str:
    t = f"CAST(sum({money(x)}) * {10**MONEY_SCALE} AS HUGEINT)"
    n = f"count({x})"
    weight = f"({n} * {10 ** (MONEY_SCALE - places)})"
    units = f"(sign({t}) * ((2 * abs({t}) + {weight}) // (2 * {weight})))"
    scaled = f"CAST({units} AS DECIMAL(38,{places})) / {10**places}"
    return f"CASE WHEN {n} > 0 THEN CAST({scaled} AS DECIMAL({precision},{places})) END"


def band(x: str, cuts: tuple, labels: tuple) -> str:
    whens = " ".join(f"WHEN {x} < {c} THEN '{l}'" for c, l in zip(cuts, labels[:-1]))
    return f"(CASE {whens} ELSE '{labels[-1]}' END)"


def compact_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


def standard_text(x: str) -> str:
    """Upper case, NFC, trimmed, single spaces."""
    return f"trim(regexp_replace(nfc_normalize(upper({x})), '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"


def compact_text(x: str) -> str:
    return f"replace({standard_text(x)}, ' ', '')"
