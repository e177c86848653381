"""Named queries over a folder of screening tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a new folder under ``spark.checkpoint.dir``. Call the job directly to
choose the output path. If a query has a plain SQL equivalent, it is stored in ``sql/``.
"""
