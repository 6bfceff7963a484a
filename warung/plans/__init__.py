"""Named reports and jobs, each a lazy plan over the input tables.

Every module offers DataFrame-level functions plus ``(spark, base)`` runners that
read the tables under ``base``.  SQL constants beside a query state the same
result in DuckDB's dialect and serve as its test oracle.
"""
