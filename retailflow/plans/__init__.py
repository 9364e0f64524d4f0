"""Jobs over whole layers: each takes a session and a root folder of tables.

A job function ``name(spark, root)`` reads the tables it needs from ``root``,
runs the operators and returns the result DataFrame.  Where a job's result can
be stated in plain SQL, the module holds that SQL as a constant ``NAME_SQL``
(DuckDB dialect, tables as views under their names); the tests compare the two.
"""
