"""The ad exchange's jobs and reports.

Each entry point takes a SparkSession and a ``source`` (the input table directory or an ``Inputs``) and returns a
DataFrame. Jobs that write also take the ``warehouse`` directory and the ``hours`` to load; by default they load all
the data into a new warehouse. Each group of jobs has a ``sql.py`` with the DuckDB reference queries that the tests
compare results against.
"""
