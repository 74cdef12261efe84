"""Job entry points that take ``(spark, data_dir)``, where ``data_dir`` holds the network's tables.

These functions only select inputs and parameters; the logic lives in ``operators``, ``jobs``,
``streaming`` and ``learning``. Jobs that write files use the application's scratch directory.

Queries that can be expressed in plain SQL have a matching ``<QUERY>_SQL`` constant, which runs
in DuckDB on the same tables. It is the reference implementation, written without regard to
performance, and the tests validate the query against it.
"""
