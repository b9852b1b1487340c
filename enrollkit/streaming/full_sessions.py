"""Sessions that fill up while enrollment lines stream in."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from enrollkit.functions import standard_text
from enrollkit.operators import duck
from enrollkit.operators.sessions import SESSION_KEY, SESSION_SQL, session_texts
from enrollkit.sources.tables import venue_capacity
from enrollkit.streaming.intake import line_stream, run_available, work_dirs

_FULL = "venue string, period string, weekdays string, time_slot string, capacity bigint, filled_at timestamp"


def _fill(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report a session once, when its last place is taken.

    The state holds the students seated so far, always fewer than there are places, and
    nothing but a mark once the session is full.
    """
    students, times, full = state.get if state.exists else ((), (), False)
    joined, places = dict(zip(students, times)), 0
    for chunk in chunks:
        if full:
            continue
        places = int(chunk["capacity"].iloc[0])
        for student, time in zip(chunk["student_id"].tolist(), chunk["joined"].tolist()):
            joined[student] = min(time, joined.get(student, time))
        # Students beyond the last place can only come back with an earlier line.
        joined = dict(nsmallest(places, joined.items(), key=itemgetter(1)))
    if full:
        return
    if len(joined) < places:
        state.update((list(joined), list(joined.values()), False))
        return
    state.update(([], [], True))
    filled = pd.to_datetime([max(joined.values())], unit="us")
    yield pd.DataFrame({**dict(zip(SESSION_KEY, key)), "capacity": places, "filled_at": filled})


def full_sessions(lines: DataFrame, capacity: DataFrame) -> DataFrame:
    """``(venue, period, weekdays, time_slot, capacity, filled_at)`` of sessions as they fill up (streaming).

    A session is full when as many different students have a line in it as ``capacity`` has places for it;
    ``filled_at`` is the load time of the line that took the last one. Repeated enrollments and lines
    landed twice take no further place, and case and spacing never matter. Sessions without places never fill.
    """
    places = capacity.select(*session_texts(), "capacity").groupBy(*SESSION_KEY).agg(F.sum("capacity").alias("capacity"))
    joined = lines.select(
        *session_texts(), standard_text("student_id").alias("student_id"), F.unix_micros("loaded_at").alias("joined")
    )
    return (
        joined.where("student_id IS NOT NULL")
        .join(places.where("capacity > 0"), list(SESSION_KEY))
        .groupBy(*SESSION_KEY)
        .applyInPandasWithState(
            _fill, _FULL, "students array<string>, times array<bigint>, full boolean", "append", GroupStateTimeout.NoTimeout
        )
    )


def streaming_full_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Report full sessions over the landing folder; return all reported so far.

    A restart goes on from the saved progress and reports no session again.
    """
    out_dir, checkpoint = work_dirs(spark, "full_sessions", data_dir, out_dir, checkpoint)
    stream = line_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    run_available(full_sessions(stream, venue_capacity(spark, data_dir)), out_dir, checkpoint, "append", append=True)
    return spark.read.schema(_FULL).parquet(f"{out_dir}/batch_id=*")


# -- the same result stated in DuckDB SQL, for the tests -------------------------

STREAMING_FULL_SESSIONS_SQL = f"""
WITH s AS (
  SELECT {SESSION_SQL}, {duck.standard_text('student_id')} AS student_id, min(timezone('UTC', loaded_at)) AS joined
  FROM enrollment_raw WHERE student_id IS NOT NULL GROUP BY ALL
), c AS (
  SELECT {', '.join(SESSION_KEY)}, CAST(sum(capacity) AS BIGINT) AS capacity
  FROM (SELECT {SESSION_SQL}, capacity FROM venue_capacity) GROUP BY ALL
)
SELECT {', '.join('s.' + c for c in SESSION_KEY)}, c.capacity, s.joined AS filled_at
FROM s JOIN c USING ({', '.join(SESSION_KEY)}) WHERE c.capacity > 0
QUALIFY row_number() OVER (PARTITION BY {', '.join('s.' + c for c in SESSION_KEY)} ORDER BY s.joined) = c.capacity
"""
