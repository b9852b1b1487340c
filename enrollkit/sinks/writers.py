"""Overwrite, partition-replace, clustered and published writes.

Write failures always raise: a job that cannot replace its table fails
instead of leaving old and new tables mixed behind a successful exit.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollkit.session import ensure_checkpoint_dir, fresh_dir

# Default layout of the stored table: files per term and range of cutoff dates, rows
# ordered for the frequent filters on workshop and the (age, sex) demographic keys.
PARTITION_COLUMNS: tuple[str, ...] = ("period",)
RANGE_COLUMNS: tuple[str, ...] = ("cutoff_date",)
CLUSTER_COLUMNS: tuple[str, ...] = ("workshop", "age", "sex")
# Columns looked up by equality, given Parquet bloom filters.
BLOOM_COLUMNS: tuple[str, ...] = ("student_id", "geo_code")


# Rows per output file (and per task) when a job lays data out itself.
ROWS_PER_FILE = 2_000_000


def partitions_for(df: DataFrame, rows_per_partition: int = ROWS_PER_FILE) -> int:
    """Partitions that give about ``rows_per_partition`` rows each.

    Counting a Parquet scan reads only metadata or one column, so this is
    cheap next to the shuffle it sizes; it keeps range-partitioned writes
    from producing a few huge files at scale or many tiny ones when small.
    """
    return max(1, math.ceil(df.count() / rows_per_partition))


# Rows that one task sorts or groups when a job deals them out itself.
ROWS_PER_GROUPING = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str, most: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys``, to more tasks the more ``rows`` it has: about ``most`` rows each at most.

    Grouping by, joining on or ordering within these keys then needs no further shuffle, and
    what one task holds in memory stays the same as tables grow. The number of shuffle
    partitions that a session sets does not grow with them.
    """
    parts = max(1 + rows // (most or ROWS_PER_GROUPING), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the shared checkpoint folder, lineage cut.

    A reliable checkpoint survives lost executors, unlike a local one.  On a
    cluster that names no shared folder this raises an error.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet data set at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Each touched partition's files are staged and swapped in at job commit,
    so a reader sees a partition's old rows or its new rows, never a mix;
    untouched partitions are left alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clustered_write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
    range_by: Sequence[str] = RANGE_COLUMNS,
    cluster_by: Sequence[str] = CLUSTER_COLUMNS,
    bloom_columns: Sequence[str] = BLOOM_COLUMNS,
    num_partitions: int | None = None,
    tiebreak: Sequence[str] = ("id",),
) -> None:
    """Write ``df`` laid out for its frequent access paths, replacing ``path``.

    Each task writes one range of the partition, range and clustering keys, in
    clustering order, so file and row-group statistics let readers skip most data when they
    filter on any of them. Bloom filters serve equality lookups on the named columns. Unique
    ``tiebreak`` columns (when present) end the range key, so even one key value
    holding a third of the rows is split across tasks.

    Folders are named by a text copy of each partition column, ``<column>_folder``, since a
    folder name cannot tell an empty text from NULL. The columns themselves stay in the files.
    """
    unique = [c for c in tiebreak if c in df.columns]
    folders = {f"{c}_folder": F.concat(F.lit("_"), F.col(c).cast("string")) for c in partition_by}
    parts = num_partitions or partitions_for(df)
    laid_out = (
        df.withColumns(folders)
        .repartitionByRange(parts, *partition_by, *range_by, *cluster_by, *unique)
        .sortWithinPartitions(*folders, *cluster_by, *unique)
    )
    writer = laid_out.write.mode("overwrite")
    for c in bloom_columns:
        if c in df.columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)


def overwrite_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    truncate: bool = True,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Replace a database table with ``df`` over JDBC.

    ``truncate`` keeps the table's declared definition (and any views that
    depend on it) by truncating instead of dropping it.
    """
    writer = (
        df.write.mode("overwrite")
        .option("truncate", str(truncate).lower())
        .option("batchsize", str(batch_size))
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=dict(properties or {}))


_POINTER = "_LATEST"

# Independent table writes submitted to Spark at once; small jobs then share
# the cluster's cores instead of running one after another.
MAX_PARALLEL_WRITES = 8


def run_concurrently(tasks: Mapping[str, Callable[[], object]],
                     max_parallel: int = MAX_PARALLEL_WRITES) -> dict[str, object]:
    """Run independent Spark actions from a small thread pool; the first
    failure is raised after every started action has finished."""
    if max_parallel <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame | Callable[[], DataFrame]], target: str,
                   max_parallel: int = MAX_PARALLEL_WRITES) -> str:
    """Write every table under a new run folder of ``target``, then mark it current.

    Tables go to ``<target>/runs/<run_id>/<name>``; only after all of them
    are written does ``<target>/_LATEST`` name the run.  A failure part-way
    leaves the previous run current, so readers never see a mix. A table may be given as
    a function that builds it; those that run jobs of their own then do so side by side.
    Returns the run folder.
    """
    run_id = uuid.uuid4().hex
    run_dir = f"{target.rstrip('/')}/runs/{run_id}"
    run_concurrently(
        {name: (lambda df=df, name=name: overwrite_parquet(df() if callable(df) else df, f"{run_dir}/{name}"))
         for name, df in tables.items()},
        max_parallel,
    )
    pointer = spark.createDataFrame([(run_id,)], T.StructType([T.StructField("run_id", T.StringType())]))
    pointer.coalesce(1).write.mode("overwrite").json(f"{target.rstrip('/')}/{_POINTER}")
    return run_dir


def latest_published(spark: SparkSession, target: str) -> str:
    """The run folder ``_LATEST`` names under ``target``."""
    row = spark.read.json(f"{target.rstrip('/')}/{_POINTER}").select(F.col("run_id")).first()
    return f"{target.rstrip('/')}/runs/{row['run_id']}"
