"""Generic DataFrame operators: deduplication, id assignment, keyed-table
maintenance, ordered change batches and metric aggregations."""
