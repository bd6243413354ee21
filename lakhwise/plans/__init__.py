"""Named jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas and returns the result DataFrame.

Reference SQL constants (``*_SQL``) state the same results for DuckDB over the
same tables, registered as views under their table names; the tests compare.
"""
