"""Domain jobs: incident, ticket and catalogue figures, account jobs, snapshot
syncs, change batches and dashboard refreshes.

Every job function takes ``(spark, root, ...)`` where ``root`` is the folder
holding the tables as ``<name>.parquet``; the transforms they are built from
take and return DataFrames so they compose with ``DataFrame.transform``.
"""
