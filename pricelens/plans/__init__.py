"""Ready-to-run queries and jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per input table.  Run parameters
(the run date, stand-in barcode lists, ...) come from :mod:`pricelens.plans.params`
and can be overridden through the session configuration.
"""
