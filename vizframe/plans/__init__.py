"""Jobs over the raw school tables.

Each job is a function of (spark, data_dir) that reads the tables it needs
from `data_dir` (one Parquet dataset per table, named after the table) and
returns a DataFrame.  Jobs that must persist their result also write it under
the session's work folder.  Where a job's result can be stated in SQL, the
module keeps that SQL beside it as a constant ending in _SQL, written for
DuckDB over views named after the tables; the tests compare the two.
"""
