"""Runnable jobs: each function takes a session and the folder holding the trip tables
(one ``<name>.parquet`` per table) and returns the job's result as a DataFrame.

Equivalent SQL for a job, where its result can be stated in plain SQL over the
same tables, sits beside it as a module constant ending in ``_SQL``; the tests run
it in DuckDB and compare.
"""
