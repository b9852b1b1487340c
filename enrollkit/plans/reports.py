"""Report jobs over the landed enrollment lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollkit.operators import approx, audits, joins, marts, order_stats, ranking, reports, trends
from enrollkit.operators import cleaning
from enrollkit.session import shared_dir, source_key
from enrollkit.sinks import overwrite_parquet
from enrollkit.sources.tables import enrollment_raw


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_raw(spark, data_dir)


def _replaced(spark: SparkSession, data_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Replace the table ``name`` kept for this data folder and return it read back."""
    path = shared_dir(spark, "tables", name, source_key(data_dir))
    overwrite_parquet(table, path)
    return spark.read.schema(table.schema).parquet(path)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines ordered by extract and line number."""
    return reports.preview(_raw(spark, data_dir), n)


def project_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student, workshop and age of the first ``n`` lines (extract, line order)."""
    return reports.project_limit(_raw(spark, data_dir))


def age_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: upper-cased sex label and a young/adult category split at 30."""
    return reports.age_category(_raw(spark, data_dir))


def price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: resident discount, discount percent, price per hundred, price per hour."""
    return reports.price_metrics(_raw(spark, data_dir))


def filter_valid_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose age lies in ``[low, high]``; NULL age is dropped."""
    return cleaning.filter_valid_age(_raw(spark, data_dir))


def filter_valid_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sex label is exactly one of ``labels``; NULL is dropped."""
    return cleaning.filter_valid_sex(_raw(spark, data_dir))


def parse_compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named ``yyyyMMdd`` text columns as DATE, in place; never drops a row."""
    return cleaning.parse_compact_dates(_raw(spark, data_dir))


def workshop_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments and mean age per workshop, sex label and district."""
    return reports.workshop_demographics(_raw(spark, data_dir))


def period_venue_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students and revenue per term, department and venue."""
    return reports.period_venue_revenue(_raw(spark, data_dir))


def schedule_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedules (slot, days, workshop) with at least ``min_enrollments`` rows."""
    return reports.schedule_demand(_raw(spark, data_dir))


def workshop_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments and youngest and oldest supplied age per workshop."""
    return reports.workshop_age_range(_raw(spark, data_dir))


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: mean, sample standard deviation, minimum and maximum total price."""
    return reports.price_statistics(_raw(spark, data_dir))


def resident_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the per-line rounded discount percentages, per workshop."""
    return reports.resident_discount(_raw(spark, data_dir))


def normalized_price_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the per-line price in hundreds (3 places), per sex label."""
    return reports.normalized_price_by_sex(_raw(spark, data_dir))


def hourly_cost_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the per-line hourly price (2 places), per district."""
    return reports.hourly_cost_by_district(_raw(spark, data_dir))


def older_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments of people older than ``older_than``, per workshop."""
    return reports.older_enrollments(_raw(spark, data_dir))


def enrollments_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per sex label, as spelled."""
    return reports.enrollments_by_sex(_raw(spark, data_dir))


def workshop_avg_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean supplied age per workshop."""
    return reports.workshop_avg_age(_raw(spark, data_dir))


def district_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and mean age per district."""
    return reports.district_revenue(_raw(spark, data_dir))


def age_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per two-way age group (split at 25) and sex label."""
    return reports.age_group_summary(_raw(spark, data_dir))


def workshop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments and mean price per workshop."""
    return reports.workshop_totals(_raw(spark, data_dir))


def age_range_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per two age ranges (split at 30) and sex label."""
    return reports.age_range_by_sex(_raw(spark, data_dir))


def venue_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct workshops per venue."""
    return reports.venue_variety(_raw(spark, data_dir))


def period_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per term and district."""
    return reports.period_district_counts(_raw(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of lines, as one row."""
    return reports.row_count(_raw(spark, data_dir))


def age_profile_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, youngest and oldest age and enrollments per sex label."""
    return reports.age_profile_by_sex(_raw(spark, data_dir))


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of each price column, as five rows."""
    return reports.describe_prices(_raw(spark, data_dir))


def price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the middle value (odd count) or the mean of the two middle values (even
    count) of the non-NULL values; NULL when there is none."""
    return order_stats.exact_median(_raw(spark, data_dir), "total_price", "median_price")


def mischarged_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments charged neither tariff, with the nearer one and the difference."""
    return audits.mischarged_enrollments(_raw(spark, data_dir))


def mart_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workshop and sex label: enrollments, age figures, distinct students."""
    return _replaced(spark, data_dir, "mart_demographic", marts.mart_demographic(_raw(spark, data_dir)))


def mart_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workshop: enrollments, price range and mean tariffs."""
    return _replaced(spark, data_dir, "mart_pricing", marts.mart_pricing(_raw(spark, data_dir)))


def mart_geographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and venue: enrollments, workshop variety, mean price, revenue."""
    return _replaced(spark, data_dir, "mart_geographic", marts.mart_geographic(_raw(spark, data_dir)))


def mart_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term and workshop: enrollments, distinct students, mean age."""
    return _replaced(spark, data_dir, "mart_temporal", marts.mart_temporal(_raw(spark, data_dir)))


def mart_workshop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workshop: enrollments, mean age and price, distinct students and venues."""
    return _replaced(spark, data_dir, "mart_workshop_summary", marts.mart_workshop_summary(_raw(spark, data_dir)))


def clean_workshop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workshop summary mart over cleaned rows instead of raw lines."""
    return marts.clean_workshop_summary(_raw(spark, data_dir))


def join_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line joined to the age-group summary rows of its own group."""
    return joins.join_age_group(_raw(spark, data_dir))


def join_popular_workshops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail lines of workshops with at least ``min_enrollments`` rows."""
    return joins.join_popular_workshops(_raw(spark, data_dir))


def self_join_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of lines in one workshop but different districts, counted."""
    return joins.self_join_districts(_raw(spark, data_dir))


def top_prices_per_workshop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` highest-priced lines of each workshop, with ``price_rank``."""
    return ranking.top_prices_per_workshop(_raw(spark, data_dir))


def top_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` highest-priced lines overall (NULL prices last, then workshop)."""
    return ranking.top_prices(_raw(spark, data_dir))


def adult_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and enrollments per workshop for ages in ``[low, high]``, by mean
    price."""
    return ranking.adult_price_ranking(_raw(spark, data_dir))


def price_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per price tier (below 80 'Bajo', else 'Alto'), larger first."""
    return ranking.price_tier_counts(_raw(spark, data_dir))


def district_workshop_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """(district, workshop) pairs with at least ``min_enrollments`` rows, by district,
    then enrollments descending."""
    return ranking.district_workshop_ranking(_raw(spark, data_dir))


def workshop_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per workshop, most popular first."""
    return ranking.workshop_popularity(_raw(spark, data_dir))


def district_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per district, largest first."""
    return ranking.district_popularity(_raw(spark, data_dir))


def approx_unique_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact enrollments and estimated distinct students per workshop."""
    return approx.approx_unique_students(_raw(spark, data_dir))


def approx_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: an approximate median of total price (rank error <= n / accuracy)."""
    return approx.approx_price_median(_raw(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workshop with a price: exact priced enrollments and approximate quartiles."""
    return approx.approx_price_quartiles(_raw(spark, data_dir))


def repeat_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students enrolled more than once in the same workshop and term."""
    return audits.repeat_enrollments(_raw(spark, data_dir))


def term_uptake_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per workshop and term, with the workshop's previous term."""
    return trends.term_uptake_trend(_raw(spark, data_dir))


def returning_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: distinct students, those also enrolled in the previous term, and new
    ones."""
    return trends.returning_students(_raw(spark, data_dir))
