"""Orders in which students take workshops over the terms."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.functions import standard_text
from enrollkit.sinks import checkpointed


def term_sequences(taken: DataFrame) -> DataFrame:
    """``(student_id, sequence)``: the workshops of each student, one array per term, earliest first.

    ``taken`` has ``student_id``, ``workshop`` and ``period``. Case, spacing and repeated enrollments do not
    matter. Enrollments without a student, a workshop or a term such as ``2024-2`` take no part.
    """
    names = ("student_id", "workshop", "period")
    terms = (
        taken.select(*names)
        .distinct()
        .select(*[standard_text(c).alias(c) for c in names])
        .where("student_id <> '' AND workshop <> ''")
        .where(F.col("period").rlike(r"^[0-9]{4}-[12]\z"))
        .groupBy("student_id", "period")
        .agg(F.sort_array(F.collect_set("workshop")).alias("workshops"))
    )
    in_order = F.sort_array(F.collect_list(F.struct("period", "workshops")))
    return terms.groupBy("student_id").agg(in_order.getField("workshops").alias("sequence"))


def workshop_sequences(taken: DataFrame, least_share: float = 0.01, most_workshops: int = 3) -> DataFrame:
    """Orders of workshops that at least ``least_share`` of all students followed, to plan courses that build on others.

    ``steps`` holds the workshops of two or more successive steps, each step in a later term than the one
    before; other workshops and terms may lie between, and a step names several workshops taken in one term.
    Orders have up to ``most_workshops`` workshops in all. ``students`` followed the whole order, and
    ``follow_share`` is their share of those who took all steps but the last.
    """
    sequences = checkpointed(term_sequences(taken))
    miner = PrefixSpan(minSupport=least_share, maxPatternLength=most_workshops)
    steps = F.transform("sequence", lambda step: F.sort_array(step))
    found = checkpointed(miner.findFrequentSequentialPatterns(sequences).select(steps.alias("steps"), F.col("freq").alias("students")))
    # Whoever followed an order also followed its beginning, so that is among those found.
    begun = found.select(F.col("steps").alias("begun"), F.col("students").alias("beginners"))
    orders = found.where(F.size("steps") > 1).withColumn("begun", F.expr("slice(steps, 1, size(steps) - 1)"))
    return orders.join(begun, "begun").select(
        "steps", "students", F.round(F.col("students") / F.col("beginners"), 4).alias("follow_share")
    )
