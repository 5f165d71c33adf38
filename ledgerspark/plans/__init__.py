"""Predefined queries of the form `query(spark, data_dir)` over a directory of exported tables.

The input directory is never modified. A query that updates tables uses its own store in the shared
scratch directory and returns the results read back from it. Each module has a companion `<module>_sql`
with equivalent plain SQL for DuckDB; the tests compare the two.
"""
