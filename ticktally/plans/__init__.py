"""End-to-end jobs over a directory of tables.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also take
an ``output`` directory, which defaults to a new one in the cluster's shared storage. Each ``*_sql``
module holds the DuckDB reference queries for its sibling module's jobs; the tests compare the two.
"""
