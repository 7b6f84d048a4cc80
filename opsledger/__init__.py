"""opsledger: operational-records analytics on Spark.

Security incidents, service-desk tickets, a dataset catalogue and user accounts
arrive as landed CSV exports and live as keyed tables.  The library cleans and
deduplicates export snapshots, reconciles them with the keyed tables (replace,
mirror or upsert, in batch or as a stream), applies batches of requested edits,
and computes the operational figures: trends, breakdowns, top categories,
resolution times, SLA compliance, percentiles and catalogue governance flags.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
