"""starledger: load branch expense and inventory spreadsheets into a star
schema with Apache Spark.

Packages: ``functions`` (column functions), ``operators`` (DataFrame
operators), ``sources`` (input tables, workbooks, fetching), ``plans`` (the
expense and inventory plans, checks and reports), ``sinks`` (tables and the
incremental warehouse loader), ``streaming`` (continuous loads) and ``jobs``
(``(spark, folder)`` entry points with their DuckDB SQL restatements).
"""
