"""Every job and report as a function of ``(spark, folder)``, where the folder holds one Parquet dataset per table.

They are the quickest way to try a job on an export. The folder is never modified: a job that writes gets a new store
in the cluster's checkpoint directory, which is kept for the lifetime of the application.

The modules ending in ``_sql`` hold equivalent DuckDB queries, which the tests use as an independent reference.
"""
