"""Scans, sinks and the versioned keyed-table layout."""
