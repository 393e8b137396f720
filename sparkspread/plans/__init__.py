"""The jobs of the study.

Each job is a function of a session and a data folder that returns its result as a DataFrame. Jobs that
store something also take an `output_dir`. The transformations they are made of work on any DataFrame.

The `sql` module of each subpackage states the same results in DuckDB's SQL, as an independent check.
"""
