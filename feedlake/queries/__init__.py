"""Entry points that run each job and report on a session and data directory with default settings.

The data directory holds the input tables as `<name>.parquet`. Queries that persist output write to
a new directory under the session's shared directory and return the data read back from it. The
`*_sql` modules reimplement many of the queries in DuckDB SQL as references for the tests.
"""
