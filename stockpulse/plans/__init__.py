"""Named jobs.  Each takes ``(spark, data_dir, **params)`` and returns a
DataFrame built from the tables of ``data_dir``; nothing is collected.

Modules also hold equivalent SQL (DuckDB dialect, over views named after the
tables) for jobs whose result plain SQL can state; the test suite compares
each job with its SQL.
"""
