"""Batch jobs and reports.

Each is a function of a session and a data folder that returns a DataFrame. Those that store
something also take an ``output_dir``. A module ``x_sql`` states the results of module ``x`` in
DuckDB's SQL, which the tests compare them with.
"""
