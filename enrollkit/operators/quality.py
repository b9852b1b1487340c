"""The stored table's rules, applied as DataFrame expressions.

Cleaned rows are recapitalised (``MASCULINO`` -> ``Masculino``), their
prices conformed to DECIMAL(10,2), and checked against 22 named rules.  A
rule on a NULL value passes unless it is a not-NULL rule, as a database
CHECK does.  Each row carries the names of the rules it breaks, so valid
rows, quarantined rows and per-rule failure counts all come from one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit import schema as S
from enrollkit.functions import STORED_SEX_LABELS, initial_capital, round_half_up
from enrollkit.functions.dates import timestamp_literal
from enrollkit.operators import duck
from enrollkit.operators.cleaning import CLEAN_ENROLLMENTS_SQL


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column  # TRUE when the row breaks the rule; never NULL


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def conform_types(clean: DataFrame) -> DataFrame:
    """Prices as DECIMAL(10,2), rounded half up on their shortest decimal
    form; NULL when the rounded value does not fit.  Other columns unchanged."""
    return clean.withColumns({p: F.col(p).try_cast(S.PRICE_TYPE) for p in S.PRICE_FIELDS})


def table_rules() -> list[Rule]:
    """The 22 rules of the stored table, in their reporting order.

    Evaluated on cleaned rows whose sex is recapitalised and whose prices
    are still doubles.
    """
    rules = [Rule(f"{c}_not_null", F.col(c).isNull()) for c in S.NOT_NULL_FIELDS]
    rules.append(Rule("age_range", _false_if_null(~F.col("age").between(S.AGE_MIN, S.AGE_MAX))))
    rules.append(Rule("sex_allowed", _false_if_null(~F.col("sex").isin(list(STORED_SEX_LABELS)))))
    rules += [
        Rule(f"{p}_min", _false_if_null(round_half_up(p, 2) < 0)) for p in S.PRICE_FIELDS
    ]
    rules += [
        Rule(f"{p}_fits", F.col(p).isNotNull() & F.col(p).try_cast(S.PRICE_TYPE).isNull())
        for p in S.PRICE_FIELDS
    ]
    rules += [
        Rule(f"{c}_length", _false_if_null(F.length(c) > limit))
        for c, limit in S.LENGTH_LIMITS.items()
    ]
    return rules


# Names of the 22 rules, in reporting order (matches ``table_rules``).
RULE_NAMES: tuple[str, ...] = (
    *[f"{c}_not_null" for c in S.NOT_NULL_FIELDS],
    "age_range",
    "sex_allowed",
    *[f"{p}_min" for p in S.PRICE_FIELDS],
    *[f"{p}_fits" for p in S.PRICE_FIELDS],
    *[f"{c}_length" for c in S.LENGTH_LIMITS],
)


def recapitalise_sex(clean: DataFrame) -> DataFrame:
    """Sex labels with an initial capital and the rest lower case."""
    return clean.withColumn("sex", initial_capital("sex"))


def with_failed_rules(clean: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Recapitalised rows plus ``failed_rules``: names of the rules each breaks,
    in rule order; NULL for rows that break none.

    The names are built only for failing rows: one boolean test decides
    first, so valid rows (the vast majority) allocate no array.
    """
    rules = table_rules() if rules is None else list(rules)
    broken = reduce(lambda a, b: a | b, [r.broken for r in rules])
    names = F.array_compact(F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]))
    return recapitalise_sex(clean).withColumn("failed_rules", F.when(broken, names))


def is_refused() -> Column:
    return F.col("failed_rules").isNotNull()


def quarantined_rows(clean: DataFrame) -> DataFrame:
    """Rows the stored table would refuse, with ``failed_rules``; prices as input."""
    return with_failed_rules(clean).where(is_refused())


def valid_rows(clean: DataFrame) -> DataFrame:
    """Rows the stored table accepts, recapitalised, prices still doubles."""
    return with_failed_rules(clean).where(~is_refused()).drop("failed_rules")


def validate_constraints(clean: DataFrame) -> DataFrame:
    """Every cleaned row, recapitalised, with ``failed_rules`` (empty when valid)."""
    checked = with_failed_rules(clean)
    empty = F.array().cast("array<string>")
    return checked.withColumn("failed_rules", F.coalesce(F.col("failed_rules"), empty))


def constraint_failure_counts(clean: DataFrame) -> DataFrame:
    """One row per rule (all 22, zeros included): rows breaking it.

    One aggregate computes every rule's count (``count_if`` per rule), then
    ``stack`` turns the single row into one row per rule.
    """
    rules = table_rules()
    checked = recapitalise_sex(clean)
    wide = checked.agg(*[F.count_if(r.broken).alias(r.name) for r in rules])
    pairs = ", ".join(f"'{r.name}', `{r.name}`" for r in rules)
    return wide.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, failures)")


def stamp_rows(df: DataFrame, as_of) -> DataFrame:
    """Add a unique surrogate ``id`` and ``created_at = updated_at = as_of``.

    Ids are unique, not dense: ``monotonically_increasing_id`` needs no
    shuffle.  They are fixed only once written; write before reading twice.
    """
    stamp = timestamp_literal(as_of)
    return df.select(
        "*",
        F.monotonically_increasing_id().alias("id"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def stored_rows(clean: DataFrame, as_of, id_offset: Column | int = 0) -> DataFrame:
    """Valid cleaned rows in the stored table's shape, with ids and load times."""
    typed = conform_types(valid_rows(clean))
    stamped = stamp_rows(typed, as_of).withColumn("id", F.col("id") + id_offset)
    return stamped.select(*S.STORED_COLUMNS)


# -- the same results stated in DuckDB SQL, for the tests -----------------------

def _duck_price(p: str) -> str:
    return (
        f"(CASE WHEN abs(round(CAST(CAST({p} AS VARCHAR) AS DECIMAL(38,20)), 2)) < {S.PRICE_LIMIT}"
        f" THEN CAST(round(CAST(CAST({p} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) END)"
    )


CONFORM_TYPES_SQL = "SELECT " + ", ".join(
    f"{_duck_price(c)} AS {c}" if c in S.PRICE_FIELDS else c for c in S.CLEAN_COLUMNS
) + f" FROM ({CLEAN_ENROLLMENTS_SQL})"


def duck_rules() -> list[tuple[str, str]]:
    rules = [(f"{c}_not_null", f"{c} IS NULL") for c in S.NOT_NULL_FIELDS]
    rules.append(("age_range", f"coalesce(NOT age BETWEEN {S.AGE_MIN} AND {S.AGE_MAX}, false)"))
    rules.append(("sex_allowed", "coalesce(sex NOT IN ('M', 'F', 'Masculino', 'Femenino'), false)"))
    rules += [(f"{p}_min", f"coalesce({duck.round_half_up(p, 2)} < 0, false)") for p in S.PRICE_FIELDS]
    rules += [
        (f"{p}_fits", f"({p} IS NOT NULL AND abs({duck.round_half_up(p, 2)}) >= {S.PRICE_LIMIT})")
        for p in S.PRICE_FIELDS
    ]
    rules += [(f"{c}_length", f"coalesce(length({c}) > {n}, false)") for c, n in S.LENGTH_LIMITS.items()]
    return rules


RECAPITALISED_SQL = "SELECT * REPLACE (upper(substr(sex, 1, 1)) || lower(substr(sex, 2)) AS sex) FROM ({})".format(
    CLEAN_ENROLLMENTS_SQL
)

CONSTRAINT_FAILURE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {cond}) AS failures FROM ({RECAPITALISED_SQL})"
    for name, cond in duck_rules()
)

QUARANTINED_ROWS_SQL = (
    "SELECT * FROM (SELECT " + ", ".join(S.CLEAN_COLUMNS) + ", list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in duck_rules())
    + f"], lambda x: x IS NOT NULL) AS failed_rules FROM ({RECAPITALISED_SQL})) WHERE len(failed_rules) > 0"
)

VALIDATE_CONSTRAINTS_SQL = (
    "SELECT " + ", ".join(S.CLEAN_COLUMNS) + ", list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in duck_rules())
    + f"], lambda x: x IS NOT NULL) AS failed_rules FROM ({RECAPITALISED_SQL})"
)
