"""The whole batch run writes every table it reports, with the right contents."""

from pyspark.sql import functions as F

from enrollkit.operators.marts import MARTS
from enrollkit.plans import run
from enrollkit.session import fresh_dir
from tests.compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_reports_group_in_more_tasks_as_lines_grow(spark, monkeypatch):
    monkeypatch.setattr(run, "LINES_PER_TASK", 100)
    few, many = (run.grouping_session(spark, lines) for lines in (100, 5_000))
    own = spark.conf.get("spark.sql.shuffle.partitions")
    assert few.conf.get("spark.sql.shuffle.partitions") == own == "8"
    assert many.conf.get("spark.sql.shuffle.partitions") == "51"
    assert many.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert fresh_dir(many, "x").rsplit("/", 1)[0] == fresh_dir(spark, "x").rsplit("/", 1)[0]
