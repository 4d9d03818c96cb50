"""Predefined queries.

Each takes ``(spark, folder)``, where ``folder`` is the data directory of ``sources.tables.Tables``.

Queries that can be expressed in SQL have a reference implementation named ``<NAME>_SQL``. It uses
DuckDB's dialect and is written for readability rather than speed; the tests compare the results.
"""
