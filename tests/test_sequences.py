"""Orders of workshops, against a direct count."""

import random
from collections import Counter
from itertools import combinations

from enrollkit.operators.sequences import workshop_sequences
from enrollkit.plans import registers

SCHEMA = "student_id string, workshop string, period string"


def orders(terms, most):
    """All orders of up to ``most`` workshops in a student's terms."""
    found = {()}
    for workshops in terms:
        steps = [s for n in range(1, most + 1) for s in combinations(sorted(workshops), n)]
        found |= {(*o, s) for o in found for s in steps if sum(map(len, o)) + len(s) <= most}
    return found


def test_counts_equal_a_direct_count(spark):
    rng = random.Random(3)
    # Made-up enrollments in three terms.
    rows = [
        (f"s{rng.randrange(40)}", rng.choice("AAABBCDE"), rng.choice(["2023-2", "2024-1", "2024-2"])) for _ in range(260)
    ]
    taken = {}
    for student, workshop, period in rows:
        taken.setdefault(student, {}).setdefault(period, set()).add(workshop)
    counts = Counter(o for terms in taken.values() for o in orders([terms[p] for p in sorted(terms)], 3))
    want = {o: (n, n / counts[o[:-1]]) for o, n in counts.items() if len(o) > 1 and n >= 0.1 * len(taken)}
    student, workshop, period = rows[0]
    odd = [(f" {student.upper()} ", workshop.lower(), period), rows[1]]
    odd += [(None, "A", "2024-1"), ("s2", "", "2024-1"), ("s3", "A", "soon"), ("s4", "A", None)]
    found = workshop_sequences(spark.createDataFrame(rows + odd, SCHEMA), least_share=0.1).collect()
    assert len(found) == len(want) > 20
    for r in found:
        students, share = want[tuple(map(tuple, r.steps))]
        assert r.students == students and abs(r.follow_share - share) <= 0.00005001


def test_no_enrollments(spark):
    assert workshop_sequences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_orders(spark, small_dir):
    found = registers.workshop_sequences(spark, small_dir).collect()
    assert found and all(len(r.steps) > 1 and 0 < r.follow_share <= 1 for r in found)
