"""Places in sessions, given to students in order of arrival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrollkit import schema as S
from enrollkit.functions import has_text, standard_text
from enrollkit.operators.sessions import SESSION_KEY, booked_hours, session_texts
from enrollkit.sinks import spread, staged

_ARRIVAL = ("loaded_at", *S.LINE_KEY)


def offered_sessions(capacity: DataFrame) -> DataFrame:
    """One row per session with valid hours, numbered as ``session``, with all its places."""
    places = capacity.select(*session_texts(), F.col("capacity").cast("bigint").alias("capacity"))
    places = booked_hours(places.groupBy(*SESSION_KEY).agg(F.sum("capacity").alias("capacity")))
    return staged(places.withColumn("session", F.monotonically_increasing_id()), "sessions")


def place_requests(raw: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per student and session on offer, with its first line as ``arrival``.

    Case and spacing never matter, and repeated enrollments are one request. Lines with a missing
    part ask for nothing.
    """
    complete = reduce(lambda x, y: x & y, [has_text(c) for c in ("student_id", *SESSION_KEY)])
    asked = (
        raw.where(complete)
        .select(F.struct(*_ARRIVAL).alias("arrival"), standard_text("student_id").alias("student_id"), *session_texts())
        .join(sessions.select("session", *SESSION_KEY), list(SESSION_KEY))
        .select("student_id", "session", "arrival")
    )
    asked = spread(asked, raw.count(), "student_id", "session")
    return asked.groupBy("student_id", "session").agg(F.min("arrival").alias("arrival"))


def _earlier_overlaps(requests: DataFrame, sessions: DataFrame, rows: int) -> DataFrame:
    """``(arrival, earlier)`` of requests by one student for the same hours."""
    hours = sessions.select("session", "period", "days", "starts", "ends")
    timed = spread(requests.join(hours, "session").drop("session"), rows, "student_id", "period")
    a, b = (
        timed.select("student_id", "period", *[F.col(c).alias(f"{c}_{x}") for c in ("arrival", "days", "starts", "ends")])
        for x in "ab"
    )
    same_hours = "arrival_b < arrival_a AND starts_a < ends_b AND starts_b < ends_a AND arrays_overlap(days_a, days_b)"
    pairs = a.join(b, ["student_id", "period"]).where(same_hours)
    return pairs.select(F.col("arrival_a").alias("arrival"), F.col("arrival_b").alias("earlier"))


def seat_assignment(raw: DataFrame, capacity: DataFrame) -> DataFrame:
    """One row per request with what serving all of them one by one, in order of arrival, gives.

    ``status`` is 'clash' when the student already has a place at overlapping hours of a shared day,
    else 'waiting' when the session is full, else 'seated'. ``waiting_place`` counts the session's
    waiting requests by arrival.

    Requests are not served one by one. In each round all those are decided that come out the same
    whatever happens to the earlier ones still open: there is a place even if all of these get one, or
    none even if they don't. The earliest open request is always among them, so this ends. A round
    reads only the requests that are still open, and the overlaps between them.
    """
    sessions = offered_sessions(capacity)
    requests = staged(place_requests(raw, sessions), "requests")
    rows = requests.count()
    overlaps = staged(_earlier_overlaps(requests, sessions, rows), "overlaps")

    in_session = Window.partitionBy("session").orderBy("arrival")
    earlier = in_session.rowsBetween(Window.unboundedPreceding, -1)
    # Whether the student sits elsewhere at that time, NULL while that is open.
    elsewhere = F.when(F.count_if("earlier_seated") > 0, True).when(F.count_if(F.col("earlier_seated").isNull()) == 0, False)
    seated = (
        F.when(F.col("elsewhere") | (F.col("taken") >= F.col("capacity")), False)
        .when(~F.col("elsewhere") & (F.col("taken") + F.col("ahead") < F.col("capacity")), True)
    )

    def with_elsewhere(state: DataFrame, pairs: DataFrame) -> DataFrame:
        found = pairs.groupBy("arrival").agg(F.struct(elsewhere.alias("value")).alias("found"))
        # Without an earlier request for these hours there is nothing to wait for.
        value = F.when(F.col("found").isNull(), False).otherwise(F.col("found.value"))
        return spread(state, rows, "arrival").join(found, "arrival", "left").withColumn("elsewhere", value)

    pairs = overlaps.withColumn("earlier_seated", F.lit(None).cast("boolean"))
    state = requests.join(sessions.select("session", "capacity"), "session").withColumn("taken", F.lit(0).cast("bigint"))
    rounds = []
    while rows or not rounds:
        state = (
            spread(with_elsewhere(state, pairs), rows, "session")
            .withColumn("ahead", F.row_number().over(in_session) - 1)
            .withColumn("seated", seated)
            .withColumn("taken", F.col("taken") + F.coalesce(F.count_if("seated").over(earlier), F.lit(0)))
        )
        state = staged(state.select("arrival", "student_id", "session", "capacity", "taken", "seated"), "places")
        decided = state.where("seated IS NOT NULL").select("arrival", "student_id", "session", "seated")
        rounds.append(decided)
        state = state.where("seated IS NULL").drop("seated")
        rows = state.count()
        # Only overlaps of open requests matter, and of these not those with a request that got no place.
        pairs = staged(
            pairs.join(state.select("arrival"), "arrival", "left_semi")
            .join(decided.select(F.col("arrival").alias("earlier"), F.col("seated").alias("now")), "earlier", "left")
            .select("arrival", "earlier", F.coalesce("earlier_seated", "now").alias("earlier_seated"))
            .where("earlier_seated OR earlier_seated IS NULL"),
            "open_overlaps",
        )

    placed = reduce(DataFrame.union, rounds)
    seats = placed.where("seated").select("arrival", "student_id", "session", F.lit("seated").alias("status"))
    clashes = overlaps.join(seats.select(F.col("arrival").alias("earlier")), "earlier", "left_semi").select("arrival").distinct()
    refused = placed.where("NOT seated").join(clashes.withColumn("clash", F.lit(True)), "arrival", "left")
    refused = refused.withColumn("status", F.when(F.col("clash"), "clash").otherwise("waiting"))
    waiting = F.row_number().over(Window.partitionBy("session", "status").orderBy("arrival"))
    refused = spread(refused, requests.count(), "session").withColumn(
        "waiting_place", F.when(F.col("status") == "waiting", waiting).cast("bigint")
    )
    return (
        seats.withColumn("waiting_place", F.lit(None).cast("bigint"))
        .unionByName(refused.drop("seated", "clash"))
        .join(sessions, "session")
        .select("student_id", *SESSION_KEY, F.col("arrival.loaded_at").alias("arrived_at"), "status", "waiting_place")
    )
