"""Runnable jobs. Each takes a Spark session and the input table directory and returns a DataFrame.

Jobs that persist data also take ``work_dir``. Rerunning with the same directory resumes from its
saved state; if it is omitted, the job starts in a new directory under ``spark.checkpoint.dir``.

Where a job's result can be expressed in plain SQL, a ``<JOB>_SQL`` constant next to it holds a
DuckDB reference query, and the tests compare the job's output against it.
"""
