"""Session construction and the shared working folder.

Jobs that write tables, checkpoints or stream state put them under the
folder the cluster names in ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach, never a machine-local path.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Session key naming the shared folder when the cluster sets no
# ``spark.checkpoint.dir`` (a static setting that cannot be added later).
SHARED_DIR_KEY = "enrollkit.sharedDir"


def build_session(
    master: str | None = None,
    app_name: str = "enrollkit",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``checkpoint_dir`` is used only when the cluster names no
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir:
        use_shared_dir(spark, checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str | None:
    """The cluster's ``spark.checkpoint.dir``, else the folder given to ``use_shared_dir``."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(SHARED_DIR_KEY, None)


def use_shared_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the shared folder, unless the cluster already names one."""
    if not shared_root(spark):
        spark.conf.set(SHARED_DIR_KEY, path)
    return ensure_checkpoint_dir(spark)


def _required_root(spark: SparkSession) -> str:
    """The shared folder; in local mode, where one machine does all work, a new one if none is named."""
    root = shared_root(spark)
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="enrollkit-")
        spark.conf.set(SHARED_DIR_KEY, root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory into the shared folder."""
    root = _required_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared working folder (``spark.checkpoint.dir``)."""
    return "/".join([_required_root(spark).rstrip("/"), "enrollkit", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared working folder for one run of a job."""
    return shared_dir(spark, name, uuid.uuid4().hex)


def source_key(data_dir: str) -> str:
    """A short stable key of a data folder, so state kept for one input
    (landing manifests, stream checkpoints) is never reused for another."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
