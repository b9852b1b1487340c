"""Intermediate tables in the cluster's shared folder.

A staged table is computed once, read by several later steps, and still there
when an executor that computed part of it is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from enrollkit.sinks import staged

__all__ = ["free_names", "staged"]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for helper columns, lengthened where ``df`` has columns of these names."""
    taken = " ".join(df.columns).lower()
    return [name + "_" * (taken.count("_") + 1) if name in taken else name for name in names]
