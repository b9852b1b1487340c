"""From when to when each workshop's tariffs held, and who was charged an outdated one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrollkit import schema as S
from enrollkit.functions import compact_date, round_half_up, standard_text
from enrollkit.operators import duck
from enrollkit.sinks import checkpointed

_PLACE = ("workshop", "venue")


def priced_lines(raw: DataFrame) -> DataFrame:
    """Landed lines, copies once, with comparable names, a real cutoff date and prices at two decimals.

    Lines without a workshop, a venue or a cutoff date that exists cannot be placed and are left out.
    """
    return (
        raw.select(*S.LINE_KEY, "student_id", "period", *_PLACE, "cutoff_date", *S.PRICE_FIELDS)
        .dropDuplicates(list(S.LINE_KEY))
        .withColumns({c: standard_text(c) for c in _PLACE})
        .withColumns({c: round_half_up(c, 2) for c in S.PRICE_FIELDS})
        .withColumn("day", compact_date("cutoff_date"))
        .where("workshop <> '' AND venue <> '' AND day IS NOT NULL")
        .drop("cutoff_date")
    )


def judged_charges(lines: DataFrame) -> DataFrame:
    """Distinct charges of :func:`priced_lines` per place and day, with the tariff that held.

    ``tariff`` holds ``valid_from``, ``resident_price`` and ``public_price``; ``n`` counts the lines.
    ``outdated`` marks a total price that is neither price of this tariff but one of an earlier
    one. Lines dated before a place's first known tariff are left out.

    A day's tariff is its most frequent pair of prices. Lines are reduced to distinct charges before
    anything is ordered or joined, so a popular workshop costs no more than a rare one.
    """
    charges = checkpointed(lines.groupBy(*_PLACE, "day", *S.PRICE_FIELDS).agg(F.count("*").alias("n")))

    pair = F.struct("resident_price", "public_price")
    pairs = charges.groupBy(*_PLACE, "day", "resident_price", "public_price").agg(F.sum("n").alias("n"))
    whole = F.col("resident_price").isNotNull() & F.col("public_price").isNotNull()
    frequent_first = F.struct(-F.col("n"), "public_price", "resident_price")
    days = pairs.groupBy(*_PLACE, "day").agg(F.min_by(F.when(whole, pair), F.when(whole, frequent_first)).alias("prices"))

    by_day = Window.partitionBy(*_PLACE).orderBy("day")
    before = F.last("prices", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    changed = F.col("prices").isNotNull() & ~F.col("prices").eqNullSafe(F.col("before"))
    tariff = F.struct(F.col("day").alias("valid_from"), "prices.resident_price", "prices.public_price")
    days = (
        days.withColumn("before", before)
        .withColumn("start", F.when(changed, tariff))
        .withColumn("tariff", F.last("start", ignorenulls=True).over(by_day))
        .where("tariff IS NOT NULL")
        .select(*_PLACE, "day", "start", "tariff")
    )
    days = checkpointed(days)
    first_used = (
        days.where("start IS NOT NULL")
        .select(*_PLACE, "start.valid_from", F.explode(F.array("start.resident_price", "start.public_price")).alias("total_price"))
        .groupBy(*_PLACE, "total_price")
        .agg(F.min("valid_from").alias("first_used"))
    )
    total = F.col("total_price")
    current = (total == F.col("tariff.resident_price")) | (total == F.col("tariff.public_price"))
    outdated = ~current & (F.col("first_used") < F.col("tariff.valid_from"))
    return (
        charges.join(days.drop("start"), [*_PLACE, "day"])
        .join(first_used, [*_PLACE, "total_price"], "left")
        .select(*_PLACE, "day", *S.PRICE_FIELDS, "n", "tariff", F.coalesce(outdated, F.lit(False)).alias("outdated"))
    )


def tariff_periods(raw: DataFrame) -> DataFrame:
    """One row per workshop, venue and period in which its tariff stayed the same.

    ``valid_from`` is the first cutoff date with the tariff and ``valid_to`` the day before the next
    tariff (NULL for the last); a tariff that returns starts a new period. ``enrollments`` counts the
    lines dated in between, ``outdated`` those charged a price of an earlier tariff.
    """
    n = F.col("n")
    periods = judged_charges(priced_lines(raw)).groupBy(*_PLACE, "tariff").agg(
        F.sum(n).alias("enrollments"), F.sum(F.when(F.col("outdated"), n).otherwise(0)).alias("outdated")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*_PLACE).orderBy("valid_from"))
    return periods.select(*_PLACE, "tariff.*", "enrollments", "outdated").select(
        *_PLACE, "valid_from", F.date_sub(following, 1).alias("valid_to"),
        "resident_price", "public_price", "enrollments", "outdated",
    )


def outdated_charges(raw: DataFrame) -> DataFrame:
    """The lines charged at an outdated tariff, with the tariff that held, to correct their bills."""
    lines = priced_lines(raw)
    charges = judged_charges(lines).where("outdated").select(*_PLACE, "day", "total_price", "tariff").distinct()
    return lines.drop("resident_price", "public_price").join(charges, [*_PLACE, "day", "total_price"]).select(
        *S.LINE_KEY, "student_id", "period", *_PLACE, F.col("day").alias("cutoff_date"), "total_price", "tariff.*"
    )


# -- the same result stated in DuckDB SQL, for the tests -------------------------

_PRICES_SQL = ", ".join(f"{duck.round_half_up(c, 2)} AS {c}" for c in S.PRICE_FIELDS)

TARIFF_PERIODS_SQL = f"""
WITH l AS (
  SELECT {duck.standard_text('workshop')} AS workshop, {duck.standard_text('venue')} AS venue,
         {duck.compact_date('cutoff_date')} AS day, {_PRICES_SQL}
  FROM (SELECT DISTINCT ON (extract_id, line_no) * FROM enrollment_raw)
), v AS (SELECT * FROM l WHERE workshop <> '' AND venue <> '' AND day IS NOT NULL),
t AS (
  SELECT workshop, venue, day, resident_price AS r, public_price AS p FROM v
  WHERE resident_price IS NOT NULL AND public_price IS NOT NULL GROUP BY workshop, venue, day, r, p
  QUALIFY row_number() OVER (PARTITION BY workshop, venue, day ORDER BY count(*) DESC, public_price, resident_price) = 1
), s AS (
  SELECT * FROM t WINDOW w AS (PARTITION BY workshop, venue ORDER BY day)
  QUALIFY coalesce(r <> lag(r) OVER w OR p <> lag(p) OVER w, true)
), i AS (SELECT *, lead(day) OVER (PARTITION BY workshop, venue ORDER BY day) AS following FROM s)
SELECT i.workshop, i.venue, i.day AS valid_from, CAST(i.following - INTERVAL 1 DAY AS DATE) AS valid_to,
       i.r AS resident_price, i.p AS public_price, count(*) AS enrollments,
       count(*) FILTER (WHERE v.total_price <> i.r AND v.total_price <> i.p AND EXISTS (
         FROM s e WHERE e.workshop = i.workshop AND e.venue = i.venue AND e.day < i.day
           AND (e.r = v.total_price OR e.p = v.total_price))) AS outdated
FROM i JOIN v ON v.workshop = i.workshop AND v.venue = i.venue AND v.day >= i.day
  AND (i.following IS NULL OR v.day < i.following)
GROUP BY ALL
"""
