"""Removal of line runs that repeat an earlier place of the collection.

The suffixes of all documents, read as sequences of lines, are grouped by prefix
doubling: runs of 1, 2, 4, ... lines are named by the place where the same run first
starts, and the name of a longer run is that of its two halves. Suffixes with one name
form a longest-common-prefix interval of that depth, so a run has an earlier copy
exactly if its name is another place than its own. Runs found only once leave the
next step, which makes each step smaller than the one before.

A repeated run counts if it has enough characters as a whole. Each of its lines then lies
in a shortest run of enough characters, from a line onwards or up to a line, that is
repeated with it. So only these shortest runs are looked up, each by the names of two
overlapping parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.llm.staging import free_names, staged

#: Every line with text counts; blank lines go only within a longer repeated run.
LEAST_CHARS = 1


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def _named(runs: DataFrame, parts: list[str], *kept: str) -> DataFrame:
    """Repeated runs, named by the first place at which equal ``parts`` start."""
    groups = runs.groupBy(*parts).agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    groups = staged(groups.where("copies > 1").drop("copies"), "run_names")
    return staged(runs.join(groups, parts).select("place", *kept, F.col("first").alias("name")), "runs")


def _moved(lines: Column | int) -> Column:
    """The place so many lines after ``place``."""
    return F.struct("place.doc_id", "place.text_key", (F.col("place.at") + lines).alias("at"))


def _shortest_runs(lines: DataFrame, least_chars: int) -> DataFrame:
    """``(place, lines)``: the shortest runs of several lines with ``least_chars`` characters, from and up to each line."""
    document = Window.partitionBy("place.doc_id", "place.text_key")
    lines = lines.select("place", "chars", F.sum("chars").over(document.orderBy("place.at")).alias("total"))
    lines = lines.withColumn("before", F.col("total") - F.col("chars"))
    onwards = document.orderBy("before").rangeBetween(0, least_chars - 1)
    up_to = document.orderBy("total").rangeBetween(1 - least_chars, 0)
    lines = lines.select(
        "place",
        "total",
        (F.max("total").over(onwards) - F.col("before") >= least_chars).alias("reached"),
        (F.max("place.at").over(onwards) - F.col("place.at") + 1).alias("n_onwards"),
        (F.col("place.at") - F.min("place.at").over(up_to) + 1).alias("n_up_to"),
    )
    from_line = lines.where("reached").select("place", F.col("n_onwards").alias("lines"))
    to_line = lines.where(F.col("total") >= least_chars).select(
        _moved(1 - F.col("n_up_to")).alias("place"), F.col("n_up_to").alias("lines")
    )
    return from_line.union(to_line).where("lines > 1").distinct()


def repeated_runs(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, text_key, at, lines)``: runs of lines that start at an earlier place too.

    Places are ordered by ``doc_id``, then by line number. The runs together make up
    all repeated runs of at least ``least_chars`` characters, which is 1 or more.
    """
    lines = documents.where("doc_id is not null").select("doc_id", _text_key().alias("text_key"), "text").distinct()
    lines = lines.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        F.struct("doc_id", "text_key", "at").alias("place"),
        F.length("line").cast("long").alias("chars"),
        F.md5("line").alias("line"),
    )
    is_later = F.col("name") < F.col("place")
    runs, length = _named(lines, ["line"], "chars"), 1
    found = runs.where(is_later & (F.col("chars") >= least_chars)).select("place.*", F.lit(1).alias("lines"))
    wanted = staged(_shortest_runs(lines.select("place", "chars"), least_chars), "shortest_runs")
    longest = wanted.agg(F.max("lines")).first()[0] or 1
    while length < longest and not runs.isEmpty():
        runs = runs.select("place", "name")
        ends = runs.select(F.col("place").alias("end"), F.col("name").alias("name_after"))
        due = wanted.where((F.col("lines") > length) & (F.col("lines") <= 2 * length)).join(runs, "place")
        due = due.withColumn("end", _moved(F.col("lines") - length)).join(ends, "end")
        found = found.union(_named(due, ["lines", "name", "name_after"], "lines").where(is_later).select("place.*", "lines"))
        if 2 * length < longest:
            runs = _named(runs.withColumn("end", _moved(length)).join(ends, "end"), ["name", "name_after"])
        length *= 2
    return found


def without_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut out of ``text``.

    The result has the columns of ``documents`` and ``n_removed``, the number of lines
    cut, which replaces a column of that name. The first copy of each run stays, and so do repeated runs that have fewer than
    ``least_chars`` characters as a whole. A document of which nothing is left has an
    empty text. Null and empty texts, and rows without ``doc_id``, stay as they are;
    rows equal in ``doc_id`` and text count as one document and are all cut alike.
    """
    cut = (
        repeated_runs(documents, least_chars)
        .select("doc_id", "text_key", F.explode(F.sequence("at", F.col("at") + F.col("lines") - 1)).alias("line"))
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set("line")).alias("cut_lines"))
    )
    cut_id, cut_key, cut_lines = free_names(documents, "cut_id", "cut_key", "cut_lines")
    lines = F.split("text", "\n")
    edges = F.arrays_zip(
        F.concat(F.array(F.lit(-1)), cut_lines).alias("after"),
        F.concat(cut_lines, F.array(F.size(lines))).alias("before"),
    )
    kept = F.flatten(
        F.transform(edges, lambda gap: F.slice(lines, gap["after"] + 2, gap["before"] - gap["after"] - 1))
    )
    text = F.when(F.col(cut_lines).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    cut = cut.toDF(cut_id, cut_key, cut_lines)
    joined = documents.join(cut, (F.col("doc_id") == F.col(cut_id)) & (_text_key() == F.col(cut_key)), "left")
    return joined.select(
        *[
            text.alias("text") if name == "text" else F.col(f"`{name}`")
            for name in documents.columns
            if name != "n_removed"
        ],
        F.coalesce(F.size(cut_lines), F.lit(0)).alias("n_removed"),
    )
