"""Questions that keep nearly every row through a grouping shuffle each row once, however many groupings they make."""

import datetime as dt

from gaugeflow.operators.audits import repeated_rows_by_load
from gaugeflow.operators.feed import classify_parsed, leave_out_dates, put_back_dates
from gaugeflow.operators.series import latest_reading_per_key
from helpers import bag, plan, readings

# Invented rows; load 1 repeats its first row, and two dates are no dates.
TIME = "2010-05-01T01:00:00"
ROWS = [(1, TIME, "RATE", "S1", "A", 1), (1, TIME, "RATE", "S1", "A", 1), (1, TIME, "RATE", "S1", None, 1), (2, TIME, "RATE", "S1", "A", 5),
        (2, "N/A", "RATE", "S1", "A", 5), (2, None, "RATE", "S1", "A", 5), (2, None, "RATE", "S1", "A", 5), (2, "0000-01-01T00:00:00", None, "S1", "A", 5)]


def test_latest_readings_are_shuffled_once(spark):
    stamped = readings(spark, ROWS[:4]).selectExpr("*", "CAST(date AS TIMESTAMP) AS eventtime", "load_id * 1000 AS ingestion_ts")
    latest = latest_reading_per_key(stamped)
    assert plan(latest).count("Exchange ") == 1
    assert [tuple(r) for r in latest.collect()] == [("S1", "RATE", dt.datetime(2010, 5, 1, 1), 5, 2, 2)]


def test_repeats_count_the_same_with_parsed_times(spark):
    raw = readings(spark, ROWS)
    expected = {(1, 3, 2, 1): 1, (2, 5, 4, 1): 1}
    assert bag(repeated_rows_by_load(raw)) == expected
    assert bag(repeated_rows_by_load(classify_parsed(raw))) == expected


def test_dates_left_out_come_back_as_they_were(spark):
    classified = classify_parsed(readings(spark, ROWS + [(3, f"{year}-12-31T23:59:59", "RATE", "S1", "A", 1) for year in ("0000", "0001", "1582", "9999")]))
    lean = leave_out_dates(classified)
    assert lean.where("bad_reason IS NULL AND date IS NOT NULL").isEmpty()
    assert bag(put_back_dates(lean), ["load_id", "date", "bad_reason"]) == bag(classified, ["load_id", "date", "bad_reason"])
