"""Writers for enrollment tables and marts."""

from enrollkit.sinks.writers import (
    CLUSTER_COLUMNS,
    PARTITION_COLUMNS,
    checkpointed,
    clustered_write,
    latest_published,
    overwrite_jdbc,
    overwrite_parquet,
    partitions_for,
    publish_tables,
    replace_partitions,
    run_concurrently,
    spread,
    staged,
)

__all__ = [
    "CLUSTER_COLUMNS",
    "PARTITION_COLUMNS",
    "checkpointed",
    "clustered_write",
    "latest_published",
    "overwrite_jdbc",
    "overwrite_parquet",
    "partitions_for",
    "publish_tables",
    "replace_partitions",
    "run_concurrently",
    "spread",
    "staged",
]
