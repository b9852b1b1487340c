"""Groups released as open data."""

import pytest

from enrollkit.operators.open_data import OPEN_DATA_RELEASE_SQL, open_data_release
from enrollkit.plans import registers
from enrollkit.sources.tables import enrollment_store
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_matches_sql_and_accounts_for_all_rows(spark, data_root, odd_dir, scratch_dir, folder):
    data_dir = f"{data_root}/{folder}"
    release = registers.open_data_release(spark, data_dir, target=scratch_dir)
    assert_same(release, data_dir, OPEN_DATA_RELEASE_SQL)
    path = release.inputFiles()[0].rsplit("/", 2)[0]
    withheld = spark.read.parquet(f"{path}/withheld").first().enrollments
    published = sum(r.enrollments for r in release.collect())
    assert published + withheld == enrollment_store(spark, data_dir).count()


def test_small_groups_are_widened_step_by_step(spark):
    # Made-up enrollments: (student, workshop, district, sex, age).
    rows = [(f"a{i}", "Chess", "North", "M", 20) for i in range(3)]  # large enough by itself
    rows += [("b1", "Chess", "North", "F", 20), ("b2", "Chess", "North", "Femenino", 20), ("b3", "Chess", "North", "F", 70)]
    rows += [("c1", "Chess", None, "F", 20), ("c2", "Chess", None, "M", 30), ("c3", "Chess", None, None, None)]
    rows += [("d1", "Chess", "South", "M", 20), (" D1 ", "Chess", "South", "M", 20), ("d2", "Chess", "East", "M", 20), ("d3", "Chess", "West", "M", 20)]
    rows += [("e1", "Dance", "South", "M", 20), ("e1", "Dance", "South", "M", 20), ("e2", "Dance", "South", "M", 20)]
    store = spark.createDataFrame(
        [("2024-1", *r) for r in rows], "period string, student_id string, workshop string, district string, sex string, age int"
    )
    release, withheld = open_data_release(store, k=3)
    young = "Young Adult (18-24)"
    assert {tuple(r) for r in release.collect()} == {
        (1, "2024-1", "Chess", "North", "M", young, 3, 3),
        (2, "2024-1", "Chess", "North", "F", None, 3, 3),
        (3, "2024-1", "Chess", None, None, None, 3, 3),
        (4, "2024-1", "Chess", None, None, None, 4, 3),
    }
    assert withheld.first().enrollments == 3


def test_empty_store(spark, small_dir):
    release, withheld = open_data_release(enrollment_store(spark, small_dir).where("false"))
    assert release.count() == 0 and withheld.first().enrollments == 0
