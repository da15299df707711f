"""Ready-made queries, each a function of a session and a data folder.

A data folder holds the Parquet tables that the README describes. Queries that run a whole job let
it write into :func:`quotemill.workspace.output_folder`, and return its result. Beside each module,
a ``*_sql`` module states the same results in DuckDB's SQL, as an independent check for the tests.
"""
