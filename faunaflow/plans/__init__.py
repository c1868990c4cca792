"""Job entry points. Each takes ``(spark, data_dir)`` and runs against a dataset directory.

A dataset directory contains a Parquet export of each layer (see ``faunaflow.sources.dataset``) and
is treated as read-only. Jobs that write data use a new workspace under ``spark.checkpoint.dir``
and return the output read back from it.
"""
