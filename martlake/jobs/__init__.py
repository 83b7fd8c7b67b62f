"""Named queries: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per table.  Next to
each function whose result SQL can state exactly, a ``*_SQL`` constant gives
that result as DuckDB SQL over views named after the tables; the test suite
compares the two.
"""
