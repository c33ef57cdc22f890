"""Runnable jobs.

A job is a function ``(spark, data_dir, ...)`` that returns a DataFrame. Jobs with outputs also take ``out_dir``
and write there through a ``Store``. Jobs that can be expressed in plain SQL have a reference ``<job>.sql`` next to
their module; the tests run it in DuckDB and compare the results.
"""
