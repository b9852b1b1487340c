"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **options)``.  Jobs that
write tables put them under the shared folder named by
``spark.checkpoint.dir`` unless given a target, and return the written
data read back.
"""
