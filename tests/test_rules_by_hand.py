"""Date, id and figure rules on rows written by hand; all records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsledger.functions.dates import dated_timestamp, iso_elapsed_days, strict_ticket_days
from opsledger.functions.text import is_plain_decimal, is_plain_whole, numeric_id
from opsledger.operators import dedupe
from opsledger.plans import incidents, tickets


def _value(spark, column, **texts):
    names = list(texts)
    frame = spark.createDataFrame([tuple(texts.values())], ", ".join(f"{n} string" for n in names))
    return frame.select(column).first()[0]


@pytest.mark.parametrize("text, hour", [
    ("2024-03-05T14:20Z", 14), ("2024-03-05T14:20+02:00", 14), ("2024-03-05 14:20:07+19:00", 14),
    ("2024-3-5", 0), ("2024-03-05\n", None), ("05/03/2024", None), (None, None)])
def test_dated_incidents_keep_their_clock_time(spark, text, hour):
    found = _value(spark, dated_timestamp("a"), a=text)
    assert found == (None if hour is None else dt.datetime(2024, 3, 5, hour, *([20] if hour else []),
                                                           *([7] if text and ":07" in text else [])))


@pytest.mark.parametrize("start, end, days", [
    ("2024-03-05T10:00Z", "2024-03-05T11:00Z", 0), ("2024-03-05T10:00Z", "2024-03-05T09:00Z", -1),
    ("2024-03-05T00:30+02:00", "2024-03-05T22:30Z", 1), ("2024-03-05", "2024-03-07T01:00", 2),
    ("2024-03-05T10:00Z", "2024-03-06T10:00", None), ("2024-03-10T02:30", "2024-03-11T02:30", 1)])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_days_in_any_session_zone(spark, start, end, days, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert _value(spark, iso_elapsed_days("a", "b"), a=start, b=end) == days
        if "Z" not in start + end and "+" not in start:
            assert _value(spark, strict_ticket_days(F.replace("a", F.lit("T"), F.lit(" ")), "b", "a"),
                          a=start, b=end) == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text, number", [
    ("1.99999999999", 1), ("-3.9", -3), ("17.0", 17), ("x", None), ("1,024", None),
    ("9223372036854775807", 9223372036854775807)])
def test_ids_are_cut_at_the_decimal_point(spark, text, number):
    assert _value(spark, numeric_id("a"), a=text) == number


TICKET = "id long, staff string, status string, category string, opened_date string, closed_date string"


@pytest.mark.parametrize("figure", [tickets.avg_by_status, tickets.staff_scorecard,
                                    tickets.category_summary, tickets.monthly_sla, tickets.backlog_by_month])
def test_malformed_date_fails_grouped_figures(spark, figure):
    bad = spark.createDataFrame([(41, None, None, None, None, "soon")], TICKET)
    with pytest.raises(Exception, match="41"):
        figure(bad).collect()


def test_backlog_counts_tickets_open_at_month_end(spark):
    rows = [(1, "2024-01-10", "2024-01-20"), (2, "2024-01-11", "2024-03-02"), (3, "2024-01-12", None),
            (4, "2024-04-01", "2024-02-01"), (5, None, "2024-09-01")]
    frame = spark.createDataFrame([(i, "a", "Open", "b", o, c) for i, o, c in rows], TICKET)
    assert [tuple(r) for r in tickets.backlog_by_month(frame).orderBy("month").collect()] == [
        (dt.date(2024, 1, 1), 2), (dt.date(2024, 2, 1), 2), (dt.date(2024, 3, 1), 1), (dt.date(2024, 4, 1), 1)]


INCIDENT = "id long, type string, severity string, status string, reported_date string, resolved_date string"


def test_sla_by_type_and_rising_types(spark):
    rows = [("Worm", "2024-05-31", "2024-06-02"), ("Worm", "2024-03-01", "2024-04-01"), ("Worm", "2024-02-29", None),
            ("Scan", "2024-01-15", "2024-01-14"), ("Scan", "junk", None), (None, "2024-05-30", None),
            ("Leak", "2024-05-01", None)]
    frame = spark.createDataFrame([(i, t, "Low", "Open", a, b) for i, (t, a, b) in enumerate(rows)], INCIDENT)
    assert sorted(map(tuple, incidents.sla_by_type(frame).collect())) == [
        ("Leak", 1, 0, 0, None), ("Scan", 2, 1, 1, 1.0), ("Worm", 3, 2, 1, 0.5)]
    # The recent months start after 29 February, the last day of a shorter month.
    assert sorted(map(tuple, incidents.rising_types(frame).collect())) == [("Leak", 0, 1, 1), ("Worm", 1, 2, 1)]


def test_last_row_and_the_rows_before_it(spark):
    rows = [(None, 1, "a"), (2, None, "b"), (2, 1, "c"), (1, 5, "d")]
    frame = spark.createDataFrame(rows, "day int, line int, name string")
    for count, last in ((4, "c"), (2, "b"), (1, "a")):
        part = frame.where(F.col("name").isin([r[2] for r in rows[:count]]))
        assert [r.name for r in dedupe.last_row(part, ["day", "line"]).collect()] == [last]
        rest = {r.name for r in dedupe.all_but_last_row(part, ["day", "line"]).collect()}
        assert rest == {r[2] for r in rows[:count]} - {last}
    assert dedupe.all_but_last_row(frame.limit(0), ["day", "line"]).count() == 0


def test_numbers_with_a_line_break_are_not_plain(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1.5",), ("1.5\n",), ("\n12",)], "v string")
    got = rows.select(is_plain_whole("v"), is_plain_decimal("v")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, True), (False, False), (False, False)]
