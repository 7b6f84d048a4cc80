"""Fixed schemas of the keyed tables and the landed feeds.

Stores keep their dates as text so that an unparsable value still shows in
listings; metric operators parse dates at query time.  Feeds hold CSV export
lines exactly as landed, every field still text.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


INCIDENT_STORE = _schema(("id", LongType()), ("type", StringType()), ("severity", StringType()),
                         ("status", StringType()), ("reported_date", StringType()),
                         ("resolved_date", StringType()))

TICKET_STORE = _schema(("id", LongType()), ("staff", StringType()), ("status", StringType()),
                       ("category", StringType()), ("opened_date", StringType()),
                       ("closed_date", StringType()))

DATASET_STORE = _schema(("id", LongType()), ("dataset_name", StringType()), ("source", StringType()),
                        ("size_mb", DoubleType()), ("rows", LongType()), ("upload_date", StringType()))

ACCOUNTS = _schema(("id", LongType()), ("username", StringType()), ("password_hash", StringType()),
                   ("role", StringType()))

INCIDENT_FEED = _schema(("file_name", StringType()), ("line_no", LongType()), ("id", StringType()),
                        ("incident_id", StringType()), ("category", StringType()),
                        ("severity", StringType()), ("reported_date", StringType()),
                        ("status", StringType()), ("resolved_date", StringType()))

TICKET_FEED = _schema(("file_name", StringType()), ("line_no", LongType()), ("id", StringType()),
                      ("category", StringType()), ("staff", StringType()), ("status", StringType()),
                      ("opened_date", StringType()), ("closed_date", StringType()))

DATASET_FEED = _schema(("file_name", StringType()), ("line_no", LongType()), ("id", StringType()),
                       ("dataset_name", StringType()), ("name", StringType()), ("source", StringType()),
                       ("size_mb", StringType()), ("rows", StringType()), ("upload_date", StringType()))

RECORD_CHANGES = _schema(("change_id", LongType()), ("domain", StringType()), ("action", StringType()),
                         ("record_id", LongType()), ("new_value", StringType()),
                         ("requested_at", TimestampNTZType()))

SIGNUP_REQUESTS = _schema(("request_id", LongType()), ("username", StringType()),
                          ("password_hash", StringType()), ("role", StringType()),
                          ("requested_at", TimestampNTZType()))

LANDING_FILES = _schema(("path", StringType()), ("domain", StringType()),
                        ("modified_at", TimestampNTZType()), ("size_bytes", LongType()))

SYNC_MARKS = _schema(("path", StringType()), ("synced_mtime", TimestampNTZType()),
                     ("synced_at", TimestampNTZType()))

TABLES = {
    "incident_store": INCIDENT_STORE,
    "ticket_store": TICKET_STORE,
    "dataset_store": DATASET_STORE,
    "accounts": ACCOUNTS,
    "incident_feed": INCIDENT_FEED,
    "ticket_feed": TICKET_FEED,
    "dataset_feed": DATASET_FEED,
    "record_changes": RECORD_CHANGES,
    "signup_requests": SIGNUP_REQUESTS,
    "landing_files": LANDING_FILES,
    "sync_marks": SYNC_MARKS,
}

# Side outputs written by the sync and maintenance jobs.
REJECTED_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("reason", StringType()))
REJECTED_CHANGES = _schema(("change_id", LongType()), ("reason", StringType()))
REFUSED_REQUESTS = _schema(("request_id", LongType()), ("reason", StringType()))
SNAPSHOT_OUTCOME = _schema(("export_date", DateType()), ("applied", BooleanType()),
                           ("reason", StringType()))
