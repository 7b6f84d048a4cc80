"""Date parsing and elapsed-day durations.

Three parsing rules exist because the dashboards read dates in three ways:

* ``dated``: a calendar date ``yyyy-M-d`` with an optional time and an optional
  zone suffix that is ignored (clock time kept).  Decides which incidents are
  dated; anything else is left out of every figure.
* ``iso``: zero-padded ISO 8601 with optional time, fraction and zone.  Used for
  per-record resolution times, where a zone on both ends compares instants.
* ``ticket strict``: ``yyyy-M-d`` with an optional ``H:mm[:ss]`` time; a
  non-null value that does not parse fails the job, naming the ticket.

Durations are elapsed time floored to whole days: minus one hour is -1 and
47 hours is 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATED_PATTERN = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
                 r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")
ISO_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
               r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")
ZONE_SUFFIX_PATTERN = r"(?<=:[0-9]{2}|\.[0-9]{1,9})(Z|[+-][0-9]{2}:[0-9]{2})\z"
TICKET_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"
DATE_ONLY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz(c: Column) -> Column:
    return c.try_cast("timestamp_ntz")


def _clock_text(c: Column) -> Column:
    """A date text without its zone suffix, which only those with a time have."""
    return F.when(F.length(c) > 10, F.regexp_replace(c, ZONE_SUFFIX_PATTERN, "")).otherwise(c)


def _zone_offset(c: Column) -> Column:
    """Offset of a zone suffix from UTC as an interval; ``Z`` is none."""
    suffix = F.regexp_extract(c, ZONE_SUFFIX_PATTERN, 1)
    minutes = F.coalesce(F.substring(suffix, 2, 2).try_cast("int") * 60
                         + F.substring(suffix, 5, 2).try_cast("int"), F.lit(0))
    return F.make_dt_interval(mins=F.when(suffix.startswith("-"), -minutes).otherwise(minutes))


def dated_timestamp(c) -> Column:
    """Report time of a dated record (zone suffix dropped), else null."""
    c = _col(c)
    return F.when(c.rlike(DATED_PATTERN), _ntz(_clock_text(c)))


def month_start(ts) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days between two timestamps without zone, floored; independent of the
    session's time zone."""
    whole = F.extract(F.lit("DAY"), end - start)
    return (whole - F.when(start + F.make_dt_interval(whole) > end, 1).otherwise(0)).cast("bigint")


def iso_elapsed_days(start, end) -> Column:
    """Floored days between two ISO 8601 texts; null when either does not parse
    or exactly one carries a zone.  With zones on both, instants are compared."""
    start, end = _col(start), _col(end)
    both_iso = start.rlike(ISO_PATTERN) & end.rlike(ISO_PATTERN)
    start_zoned = start.rlike(ZONE_SUFFIX_PATTERN)
    end_zoned = end.rlike(ZONE_SUFFIX_PATTERN)
    start_clock, end_clock = _ntz(_clock_text(start)), _ntz(_clock_text(end))
    return (F.when(~both_iso, F.lit(None))
            .when(start_zoned & end_zoned,
                  elapsed_days(start_clock - _zone_offset(start), end_clock - _zone_offset(end)))
            .when(~start_zoned & ~end_zoned, elapsed_days(start_clock, end_clock)))


def lenient_elapsed_days(start, end) -> Column:
    """As :func:`iso_elapsed_days`; when either text fails ISO parsing, both are
    read again as dates ``yyyy-M-d`` (padding optional) and whole days between
    them count.  Null or empty dates give null."""
    start, end = _col(start), _col(end)
    strict = iso_elapsed_days(start, end)
    both_iso = start.rlike(ISO_PATTERN) & end.rlike(ISO_PATTERN)
    retry = F.when(start.rlike(DATE_ONLY_PATTERN) & end.rlike(DATE_ONLY_PATTERN),
                   F.datediff(end.try_cast("date"), start.try_cast("date")))
    return F.when(both_iso, strict).otherwise(retry.cast("bigint"))


def _unparsable_ticket_date(c: Column) -> Column:
    return c.isNotNull() & ~F.coalesce(c.rlike(TICKET_PATTERN) & _ntz(c).isNotNull(), F.lit(False))


def _ticket_date_error(ticket_id, *dates: Column) -> Column:
    message = F.concat(F.lit("unparsable date in ticket "),
                       F.coalesce(_col(ticket_id).cast("string"), F.lit("null")),
                       F.lit(": "), F.concat_ws(" / ", *dates))
    return F.raise_error(message)


def strict_ticket_timestamp(c, ticket_id) -> Column:
    """Ticket date as a timestamp; null stays null and any other text that is not
    ``yyyy-M-d[ H:mm[:ss]]`` (or not a calendar date) fails the job."""
    c = _col(c)
    return (F.when(_unparsable_ticket_date(c), _ticket_date_error(ticket_id, c).cast("timestamp_ntz"))
            .otherwise(_ntz(c)))


def strict_ticket_days(opened, closed, ticket_id) -> Column:
    """Floored days from opening to closing; null when either date is null.

    Both dates are validated on every row before the difference is taken (a
    null opening must not hide a malformed closing), and a malformed one fails
    the job with an error naming the ticket."""
    opened, closed = _col(opened), _col(closed)
    bad = _unparsable_ticket_date(opened) | _unparsable_ticket_date(closed)
    days = elapsed_days(_ntz(opened), _ntz(closed))
    return F.when(bad, _ticket_date_error(ticket_id, opened, closed).cast("bigint")).otherwise(days)


def with_valid_ticket_dates(keep: Column, opened, closed, ticket_id) -> Column:
    """Filter condition that keeps what ``keep`` says, but fails the job on a malformed
    date of any row, also of one that it would leave out."""
    opened, closed = _col(opened), _col(closed)
    bad = _unparsable_ticket_date(opened) | _unparsable_ticket_date(closed)
    return F.when(bad, _ticket_date_error(ticket_id, opened, closed).cast("boolean")).otherwise(keep)
