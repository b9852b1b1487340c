"""Spark-native analytics for municipal workshop enrollment extracts.

The package loads enrollment extracts (typed landing tables or raw
semicolon-delimited text), cleans and validates them against the stored
table's rules, computes demographic, pricing, schedule, geographic and
per-term reports, and publishes summary marts.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so
Catalyst plans it and it scales with the cluster.

Layout:

* ``enrollkit.schema``      column lists, types and the stored table's rules
* ``enrollkit.functions``   column expressions: bands, dates, exact means
* ``enrollkit.sources``     table readers and the delimited-text parser
* ``enrollkit.operators``   cleaning, validation, reports, joins, rankings, marts
* ``enrollkit.sinks``       overwrite, partitioned and clustered writers
* ``enrollkit.plans``       runnable jobs taking ``(spark, data_dir)``
* ``enrollkit.streaming``   Structured Streaming intake and running totals

Any job also runs from the command line: ``python -m enrollkit JOB DATA_DIR``.
"""

__version__ = "0.1.0"
