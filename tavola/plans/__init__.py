"""The analyses of both businesses, each a DataFrame function plus a table-reading job.

Every analysis ``name(...)`` takes DataFrames and returns a lazy DataFrame.
Beside it, ``name_job(spark, folder)`` reads the tables it needs from a folder
of ``<table>.parquet`` files (validating their schemas) and calls it with its
default parameters.  Where a DuckDB statement can state the exact answer, the
module also holds it as ``NAME_SQL``; the tests compare the two.
"""
