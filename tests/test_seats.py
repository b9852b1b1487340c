"""Places in order of arrival, against serving all requests one by one."""

import random
import re
import unicodedata
from collections import defaultdict

import pytest

from enrollkit.operators import seats
from enrollkit.operators.seats import seat_assignment
from enrollkit.operators.sessions import TIME_SLOT
from enrollkit.plans import registers
from enrollkit.sources.tables import enrollment_raw, venue_capacity
from tests.lines import landed_lines

KEY = ("venue", "period", "weekdays", "time_slot")


def spelled(text, spaces=" "):
    return None if text is None else spaces.join(unicodedata.normalize("NFC", text.upper()).split())


def session(row) -> tuple:
    return spelled(row.venue), spelled(row.period), spelled(row.weekdays, ""), spelled(row.time_slot, "")


def served_in_order(lines, offers) -> dict:
    places = defaultdict(int)
    for row in offers:
        places[session(row)] += row.capacity
    minutes, out = defaultdict(list), {}
    seated, waiting = defaultdict(int), defaultdict(int)
    for row in sorted(lines, key=lambda r: (r.loaded_at, r.extract_id, r.line_no)):
        student, at = spelled(row.student_id), session(row)
        if not student or not all(at) or at not in places or (student, *at) in out or not re.fullmatch(TIME_SLOT, at[3]):
            continue
        start, end = (int(t[:2]) * 60 + int(t[3:]) for t in at[3].split("-"))
        if start >= end:
            continue
        days = {d for d in at[2].split("-") if d}
        if any(days & d and start < e and s < end for d, s, e in minutes[student, at[1]]):
            status = ("clash", None)
        elif seated[at] >= places[at]:
            waiting[at] += 1
            status = ("waiting", waiting[at])
        else:
            seated[at] += 1
            minutes[student, at[1]].append((days, start, end))
            status = ("seated", None)
        out[student, *at] = (row.loaded_at, *status)
    return out


def found(df) -> dict:
    rows = df.collect()
    out = {(r.student_id, *(r[c] for c in KEY)): (r.arrived_at, r.status, r.waiting_place) for r in rows}
    assert len(out) == len(rows)
    return out


def test_stored_requests(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        lines, offers = enrollment_raw(spark, data_dir), venue_capacity(spark, data_dir)
        assert found(registers.seat_assignment(spark, data_dir)) == served_in_order(lines.collect(), offers.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_crowded_sessions(spark, seed):
    import datetime as dt

    rng = random.Random(seed)
    slots = ["09:00-10:00", "09:30-11:00", "10:00-12:00", "12:00-11:00", "9-10"]
    rows = [
        {
            "student_id": rng.choice("abcdefghijklmnop") + rng.choice(["", " "]), "venue": rng.choice("VW"), "period": "t",
            "weekdays": rng.choice(["LUN", "LUN-MIE", "mie", None]), "time_slot": rng.choice(slots),
            "loaded_at": dt.datetime(2024, 1, rng.randrange(1, 28)),
        }
        for _ in range(300)
    ]
    lines = landed_lines(spark, rows)
    offers = [(i, v, d, t, "T", rng.randrange(5)) for i, (v, d, t) in enumerate((v, d, t) for v in "VW" for d in ("LUN", "LUN-MIE", "MIE") for t in slots)]
    offers = spark.createDataFrame(offers, "slot_id long, venue string, weekdays string, time_slot string, period string, capacity int")
    result = found(seat_assignment(lines.union(lines), offers))
    assert result == served_in_order(lines.collect(), offers.collect())
    assert {r[1] for r in result.values()} == {"seated", "waiting", "clash"}
    assert seat_assignment(lines.where("false"), offers).count() == 0


def test_rounds_hold_only_open_requests(spark, monkeypatch):
    import datetime as dt

    # Student i asks for session i after session i - 1, so each answer waits for the one before.
    rows = [
        {"student_id": f"s{s}", "venue": f"V{v}", "period": "t", "weekdays": "LUN", "time_slot": "09:00-10:00",
         "loaded_at": dt.datetime(2024, 1, 1, 0, 2 * s + (v == s))}
        for s in range(1, 5) for v in (s - 1, s)
    ]
    rows.append({**rows[0], "student_id": "s0", "loaded_at": dt.datetime(2023, 1, 1)})
    lines = landed_lines(spark, rows)
    offers = [(v, f"V{v}", "LUN", "09:00-10:00", "T", 1) for v in range(5)]
    offers = spark.createDataFrame(offers, "slot_id long, venue string, weekdays string, time_slot string, period string, capacity int")
    sizes = []

    def counted(df, name, staged=seats.staged):
        out = staged(df, name)
        if name == "places":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(seats, "staged", counted)
    assert found(seat_assignment(lines, offers)) == served_in_order(lines.collect(), offers.collect())
    assert sizes[0] == 9 and len(sizes) > 2
    assert all(later < before for before, later in zip(sizes, sizes[1:]))
