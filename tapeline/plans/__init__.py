"""Runnable jobs: each reads the tables under a root folder and returns a DataFrame.

Every job is a function ``(spark, root) -> DataFrame``.  Where a job's result
can be stated in SQL, a DuckDB query over the same tables (registered as
views under their file names) sits beside it as a module constant named
``<JOB>_SQL``; the tests compare the two.
"""
