"""Printed reports over landed enrollment lines.

Reports read uncleaned lines, copies included: text keys compare exactly
(case, spaces and Unicode form matter) and NULL keys form their own group.
``enrollments`` is always the number of rows of a group.  Money means and
revenues are exact (see ``enrollkit.functions.numeric``), so the results do
not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.functions import (
    AGE_CATEGORY,
    AGE_GROUP,
    AGE_RANGE,
    band,
    exact_mean,
    exact_sum,
    round_half_up,
)
from enrollkit.operators import duck

# Hours a session is taken to last when pricing by the hour.
HOURS_PER_SESSION = 8


def _n():
    return F.count(F.lit(1)).alias("enrollments")


# -- row-level measures -------------------------------------------------------

def discount_pct():
    d = F.col("public_price") - F.col("resident_price")
    return round_half_up(F.try_divide(d, F.col("public_price")) * 100, 2)


def norm_price():
    return round_half_up(F.col("total_price") / 100, 3)


def hourly_price(hours: int = HOURS_PER_SESSION):
    return round_half_up(F.col("total_price") / hours, 2)


def price_metrics(raw: DataFrame) -> DataFrame:
    """Per line: resident discount, discount percent, price per hundred, price per hour."""
    return raw.select(
        "extract_id",
        "line_no",
        (F.col("public_price") - F.col("resident_price")).alias("discount"),
        discount_pct().alias("discount_pct"),
        norm_price().alias("norm_price"),
        hourly_price().alias("hourly_price"),
    )


def age_category(raw: DataFrame) -> DataFrame:
    """Per line: upper-cased sex label and a young/adult category split at 30."""
    return raw.select(
        "extract_id",
        "line_no",
        F.upper("sex").alias("sex_upper"),
        band("age", AGE_CATEGORY).alias("category"),
    )


def preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines ordered by extract and line number."""
    return raw.orderBy("extract_id", "line_no").limit(n)


def project_limit(raw: DataFrame, n: int = 5) -> DataFrame:
    """Student, workshop and age of the first ``n`` lines (extract, line order)."""
    return preview(raw, n).select("student_id", "workshop", "age")


# -- grouped reports -----------------------------------------------------------

def workshop_demographics(raw: DataFrame) -> DataFrame:
    """Enrollments and mean age per workshop, sex label and district."""
    return raw.groupBy("workshop", "sex", "district").agg(_n(), F.avg("age").alias("avg_age"))


def period_venue_revenue(raw: DataFrame) -> DataFrame:
    """Distinct students and revenue per term, department and venue."""
    return raw.groupBy("period", "department", "venue").agg(
        F.count_distinct("student_id").alias("unique_students"),
        exact_sum("total_price").alias("revenue"),
    )


def schedule_demand(raw: DataFrame, min_enrollments: int = 2) -> DataFrame:
    """Schedules (slot, days, workshop) with at least ``min_enrollments`` rows."""
    return (
        raw.groupBy("time_slot", "weekdays", "workshop")
        .agg(exact_mean("total_price").alias("avg_price"), _n())
        .where(F.col("enrollments") >= min_enrollments)
    )


def workshop_age_range(raw: DataFrame) -> DataFrame:
    """Enrollments and youngest and oldest supplied age per workshop."""
    return raw.groupBy("workshop").agg(
        _n(), F.min("age").alias("min_age"), F.max("age").alias("max_age")
    )


def price_statistics(raw: DataFrame) -> DataFrame:
    """One row: mean, sample standard deviation, minimum and maximum total price."""
    return raw.agg(
        exact_mean("total_price").alias("avg_price"),
        F.stddev_samp("total_price").alias("stddev_price"),
        F.min("total_price").alias("min_price"),
        F.max("total_price").alias("max_price"),
    )


def resident_discount(raw: DataFrame) -> DataFrame:
    """Mean of the per-line rounded discount percentages, per workshop."""
    return raw.groupBy("workshop").agg(exact_mean(discount_pct(), 2).alias("avg_discount_pct"))


def normalized_price_by_sex(raw: DataFrame) -> DataFrame:
    """Mean of the per-line price in hundreds (3 places), per sex label."""
    return raw.groupBy("sex").agg(exact_mean(norm_price(), 3).alias("avg_norm_price"))


def hourly_cost_by_district(raw: DataFrame) -> DataFrame:
    """Mean of the per-line hourly price (2 places), per district."""
    return raw.groupBy("district").agg(exact_mean(hourly_price(), 2).alias("avg_hourly_price"))


def older_enrollments(raw: DataFrame, older_than: int = 25) -> DataFrame:
    """Enrollments of people older than ``older_than``, per workshop."""
    return raw.where(F.col("age") > older_than).groupBy("workshop").agg(_n())


def enrollments_by_sex(raw: DataFrame) -> DataFrame:
    """Enrollments per sex label, as spelled."""
    return raw.groupBy("sex").agg(_n())


def workshop_avg_age(raw: DataFrame) -> DataFrame:
    """Mean supplied age per workshop."""
    return raw.groupBy("workshop").agg(F.avg("age").alias("avg_age"))


def district_revenue(raw: DataFrame) -> DataFrame:
    """Revenue and mean age per district."""
    return raw.groupBy("district").agg(
        exact_sum("total_price").alias("revenue"), F.avg("age").alias("avg_age")
    )


def age_group_summary(raw: DataFrame) -> DataFrame:
    """Enrollments per two-way age group (split at 25) and sex label."""
    return raw.groupBy(band("age", AGE_GROUP).alias("age_group"), "sex").agg(_n())


def workshop_totals(raw: DataFrame) -> DataFrame:
    """Enrollments and mean price per workshop."""
    return raw.groupBy("workshop").agg(_n(), exact_mean("total_price").alias("avg_price"))


def age_range_by_sex(raw: DataFrame) -> DataFrame:
    """Enrollments per two age ranges (split at 30) and sex label."""
    return raw.groupBy(band("age", AGE_RANGE).alias("age_range"), "sex").agg(_n())


def venue_variety(raw: DataFrame) -> DataFrame:
    """Distinct workshops per venue."""
    return raw.groupBy("venue").agg(F.count_distinct("workshop").alias("unique_workshops"))


def period_district_counts(raw: DataFrame) -> DataFrame:
    """Enrollments per term and district."""
    return raw.groupBy("period", "district").agg(_n())


def row_count(raw: DataFrame) -> DataFrame:
    """Total number of lines, as one row."""
    return raw.agg(_n())


def age_profile_by_sex(raw: DataFrame) -> DataFrame:
    """Mean, youngest and oldest age and enrollments per sex label."""
    return raw.groupBy("sex").agg(
        F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        _n(),
    )


DESCRIBED_PRICES = ("total_price", "resident_price", "public_price")


def describe_prices(raw: DataFrame, columns=DESCRIBED_PRICES) -> DataFrame:
    """count, mean, stddev, min and max of each price column, as five rows.

    One aggregation computes all figures; ``stack`` turns the single row
    into the five summary rows.
    """
    stats = {"count": lambda c: F.count(c).cast("double"),
             "mean": lambda c: exact_mean(c),
             "stddev": lambda c: F.stddev_samp(c),
             "min": lambda c: F.min(c),
             "max": lambda c: F.max(c)}
    aggs = [fn(c).alias(f"{name}__{c}") for name, fn in stats.items() for c in columns]
    wide = raw.agg(*aggs)
    rows = ", ".join(
        f"'{name}', " + ", ".join(f"`{name}__{c}`" for c in columns) for name in stats
    )
    return wide.selectExpr(
        f"stack({len(stats)}, {rows}) AS (summary, {', '.join(columns)})"
    )


# -- the same results stated in DuckDB SQL, for the tests -----------------------

PRICE_METRICS_SQL = f"""
SELECT extract_id, line_no,
       public_price - resident_price AS discount,
       {duck.round_half_up('(public_price - resident_price) / NULLIF(public_price, 0) * 100', 2)} AS discount_pct,
       {duck.round_half_up('total_price / 100', 3)} AS norm_price,
       {duck.round_half_up('total_price / 8', 2)} AS hourly_price
FROM enrollment_raw
"""

AGE_CATEGORY_SQL = f"""
SELECT extract_id, line_no, upper(sex) AS sex_upper,
       {duck.band('age', (30,), ('Joven', 'Adulto'))} AS category
FROM enrollment_raw
"""

PREVIEW_SQL = f"""
SELECT {duck.RAW_SELECT} FROM enrollment_raw ORDER BY extract_id, line_no LIMIT 20
"""

PROJECT_LIMIT_SQL = """
SELECT student_id, workshop, age FROM enrollment_raw
ORDER BY extract_id, line_no LIMIT 5
"""

WORKSHOP_DEMOGRAPHICS_SQL = """
SELECT workshop, sex, district, count(*) AS enrollments, avg(age) AS avg_age
FROM enrollment_raw GROUP BY workshop, sex, district
"""

PERIOD_VENUE_REVENUE_SQL = f"""
SELECT period, department, venue, count(DISTINCT student_id) AS unique_students,
       {duck.exact_sum('total_price')} AS revenue
FROM enrollment_raw GROUP BY period, department, venue
"""

SCHEDULE_DEMAND_SQL = f"""
SELECT time_slot, weekdays, workshop, {duck.exact_mean('total_price')} AS avg_price,
       count(*) AS enrollments
FROM enrollment_raw GROUP BY time_slot, weekdays, workshop HAVING count(*) > 1
"""

WORKSHOP_AGE_RANGE_SQL = """
SELECT workshop, count(*) AS enrollments, min(age) AS min_age, max(age) AS max_age
FROM enrollment_raw GROUP BY workshop
"""

PRICE_STATISTICS_SQL = f"""
SELECT {duck.exact_mean('total_price')} AS avg_price, stddev_samp(total_price) AS stddev_price,
       min(total_price) AS min_price, max(total_price) AS max_price
FROM enrollment_raw
"""

_DISCOUNT_PCT = duck.round_half_up("(public_price - resident_price) / NULLIF(public_price, 0) * 100", 2)

RESIDENT_DISCOUNT_SQL = f"""
SELECT workshop, {duck.exact_mean(_DISCOUNT_PCT, 2)} AS avg_discount_pct
FROM enrollment_raw GROUP BY workshop
"""

NORMALIZED_PRICE_BY_SEX_SQL = f"""
SELECT sex, {duck.exact_mean(duck.round_half_up('total_price / 100', 3), 3)} AS avg_norm_price
FROM enrollment_raw GROUP BY sex
"""

HOURLY_COST_BY_DISTRICT_SQL = f"""
SELECT district, {duck.exact_mean(duck.round_half_up('total_price / 8', 2), 2)} AS avg_hourly_price
FROM enrollment_raw GROUP BY district
"""

OLDER_ENROLLMENTS_SQL = """
SELECT workshop, count(*) AS enrollments FROM enrollment_raw WHERE age > 25 GROUP BY workshop
"""

ENROLLMENTS_BY_SEX_SQL = "SELECT sex, count(*) AS enrollments FROM enrollment_raw GROUP BY sex"

WORKSHOP_AVG_AGE_SQL = "SELECT workshop, avg(age) AS avg_age FROM enrollment_raw GROUP BY workshop"

DISTRICT_REVENUE_SQL = f"""
SELECT district, {duck.exact_sum('total_price')} AS revenue, avg(age) AS avg_age
FROM enrollment_raw GROUP BY district
"""

AGE_GROUP_SUMMARY_SQL = f"""
SELECT {duck.band('age', (25,), ('Joven', 'Adulto'))} AS age_group, sex, count(*) AS enrollments
FROM enrollment_raw GROUP BY 1, 2
"""

WORKSHOP_TOTALS_SQL = f"""
SELECT workshop, count(*) AS enrollments, {duck.exact_mean('total_price')} AS avg_price
FROM enrollment_raw GROUP BY workshop
"""

AGE_RANGE_BY_SEX_SQL = f"""
SELECT {duck.band('age', (30,), ('20-29', '30+'))} AS age_range, sex, count(*) AS enrollments
FROM enrollment_raw GROUP BY 1, 2
"""

VENUE_VARIETY_SQL = """
SELECT venue, count(DISTINCT workshop) AS unique_workshops FROM enrollment_raw GROUP BY venue
"""

PERIOD_DISTRICT_COUNTS_SQL = """
SELECT period, district, count(*) AS enrollments FROM enrollment_raw GROUP BY period, district
"""

ROW_COUNT_SQL = "SELECT count(*) AS enrollments FROM enrollment_raw"

AGE_PROFILE_BY_SEX_SQL = """
SELECT sex, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age, count(*) AS enrollments
FROM enrollment_raw GROUP BY sex
"""

DESCRIBE_PRICES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS summary, " + ", ".join(f"{expr.format(c=c)} AS {c}" for c in DESCRIBED_PRICES)
    + " FROM enrollment_raw"
    for name, expr in [
        ("count", "CAST(count({c}) AS DOUBLE)"),
        ("mean", duck.exact_mean("{c}")),
        ("stddev", "stddev_samp({c})"),
        ("min", "min({c})"),
        ("max", "max({c})"),
    ]
)
