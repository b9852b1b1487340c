"""How many students each workshop may expect in the coming term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrollkit.functions import standard_text
from enrollkit.sinks import checkpointed


def _label(term: Column) -> Column:
    return F.concat_ws("-", F.floor(term / 2).cast("string"), (term % 2 + 1).cast("string"))


def term_students(taken: DataFrame) -> DataFrame:
    """``(workshop, term, students, last, year_ago)`` from each workshop's first term to the latest of all.

    ``taken`` has ``student_id``, ``workshop`` and ``period``. Terms are numbered two a year. A workshop
    without students in a term counts 0, but terms of which nothing at all is known are passed over.
    ``last`` and ``year_ago`` are the students one and two terms before.
    """
    names = ("student_id", "workshop", "period")
    counts = (
        taken.select(*names)
        .distinct()
        .select(*[standard_text(c).alias(c) for c in names])
        .where("student_id <> '' AND workshop <> ''")
        .where(F.col("period").rlike(r"^[0-9]{4}-[12]\z"))
        .distinct()
        .select("workshop", F.expr("int(substr(period, 1, 4)) * 2 + int(substr(period, 6)) - 1 AS term"))
        .groupBy("workshop", "term")
        .agg(F.count("*").alias("students"))
    )
    counts = checkpointed(counts)
    # One row per term, in order; the counts are not ordered.
    known = counts.select("term").distinct().withColumn("place", F.row_number().over(Window.orderBy("term")))
    first = counts.join(known, "term").groupBy("workshop").agg(F.min("place").alias("first"))
    latest = known.agg(F.max("place")).first()[0]
    places = first.select("workshop", F.explode(F.sequence("first", F.lit(latest).cast("int"))).alias("place"))
    students = places.join(known, "place").join(counts, ["workshop", "term"], "left").fillna(0, ["students"])
    by_term = Window.partitionBy("workshop").orderBy("term")
    return students.select(
        "workshop", "term", "students",
        F.lag("students", 1).over(by_term).alias("last"), F.lag("students", 2).over(by_term).alias("year_ago"),
    )


def _weights(known: DataFrame) -> tuple[float, float]:
    """How much the last term and the one a year ago count, by least squares over all workshops.

    Both count alike where they cannot be told apart, and only the last one without any history.
    """
    x, z, y = (F.col(c).cast("double") for c in ("last", "year_ago", "students"))
    sums = known.where("year_ago IS NOT NULL").agg(*[F.coalesce(F.sum(a * b), F.lit(0.0)) for a, b in ((x, x), (x, z), (z, z), (x, y), (z, y))])
    xx, xz, zz, xy, zy = sums.first()
    if not xx + zz:
        return 1.0, 0.0
    slight = 1e-6 * (xx + zz)
    xx, zz = xx + slight, zz + slight
    whole = xx * zz - xz * xz
    return (xy * zz - zy * xz) / whole, (zy * xx - xy * xz) / whole


def _expected(weights: tuple[float, float], last: str, year_ago: str) -> Column:
    by_both = F.col(last) * weights[0] + F.col(year_ago) * weights[1]
    return F.greatest(F.coalesce(by_both, F.col(last).cast("double")), F.lit(0.0))


def term_demand_forecast(taken: DataFrame) -> DataFrame:
    """``(workshop, period, last_students, forecast, backtest)`` per workshop.

    ``forecast`` is the number of students expected in ``period``, the term after the latest one, and
    ``last_students`` that of the latest term. ``backtest`` is what would have been expected for the
    latest term without knowing it, NULL for workshops that are new in it.

    The expectation weighs the workshop's last term and the one a year before; the weights are
    learned from all workshops. A workshop without a year of history is expected to repeat its last term.
    """
    terms = checkpointed(term_students(taken))
    latest = terms.agg(F.max("term")).first()[0]
    now = terms.where(F.col("term") == F.lit(latest))
    forecast = _expected(_weights(terms), "students", "last")
    backtest = _expected(_weights(terms.where(F.col("term") < F.lit(latest))), "last", "year_ago")
    return now.select(
        "workshop",
        _label(F.col("term") + 1).alias("period"),
        F.col("students").alias("last_students"),
        forecast.alias("forecast"),
        F.when(F.col("last").isNotNull(), backtest).alias("backtest"),
    )


def forecast_errors(taken: DataFrame) -> DataFrame:
    """One row: the summed errors of the latest term's forecasts, and of repeating the term before.

    ``students`` is that term's total over the same workshops, those that are not new.
    """
    terms = checkpointed(term_students(taken))
    now = terms.where(F.col("term") == F.lit(terms.agg(F.max("term")).first()[0]))
    judged = term_demand_forecast(taken).where("backtest IS NOT NULL").join(now.select("workshop", "last"), "workshop")
    return judged.agg(
        F.sum("last_students").alias("students"),
        F.sum(F.abs(F.col("backtest") - F.col("last_students"))).alias("forecast_error"),
        F.sum(F.abs(F.col("last") - F.col("last_students"))).alias("repeat_error"),
    )
