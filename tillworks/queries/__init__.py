"""Job entry points: functions that take `(spark, data_dir)` and return the job's result.

`data_dir` is a directory of source extracts (see `tillworks.sources.extracts`). Jobs that write
tables run in a scratch lakehouse and return the written data, so `data_dir` is never modified.

Where a result can be expressed in plain SQL, a `<NAME>_SQL` constant next to the function holds
the equivalent DuckDB query, over views named after the extracts. The tests compare each function
against this independent reference implementation.
"""
