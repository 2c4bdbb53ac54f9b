"""Batch jobs. Each public job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

Where a job's result can be stated in plain SQL, the module also holds that SQL
(DuckDB dialect, over views named after the input tables) as a constant next to
the job; the tests run both and compare.
"""
