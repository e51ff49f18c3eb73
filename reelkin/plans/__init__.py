"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables defined in :data:`reelkin.sources.tables.SCHEMAS`. Queries that
write tables accept an ``output`` directory and default to scratch storage.

Queries that can be expressed in SQL have a reference implementation in the matching ``*_sql``
module. It targets DuckDB, favours clarity over scalability, and gives the tests their expected
results.
"""
