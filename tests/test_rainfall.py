"""Storms, rainfall extremes and reading scores on small invented series."""

import datetime as dt

from gaugeflow.operators import models, rainfall


def series(spark, values, datatype="RATE", station="S"):
    """Rows of one gauge from (hours since 1 May, value)."""
    start = dt.datetime(2010, 5, 1)
    rows = [("A", station, datatype, start + dt.timedelta(hours=h), v, (start + dt.timedelta(hours=h)).date()) for h, v in values]
    return spark.createDataFrame(rows, "dataset string, station string, datatype string, eventtime timestamp, value int, event_date date")


def hours(time):
    return (time - dt.datetime(2010, 5, 1)).total_seconds() / 3600


def test_storms_cross_midnight_and_end_after_more_than_six_dry_hours(spark):
    rows = series(spark, [(20, 5), (20, 5), (26, 5), (27, 0), (32.5, 1), (33, 99999), (60, 2)])
    found = sorted((hours(r.storm_start), hours(r.storm_end), r.wet_times, r.total, r.peak, hours(r.peak_time)) for r in rainfall.storm_events(rows).collect())
    assert found == [(20, 26, 2, 10, 5, 20), (32.5, 32.5, 1, 1, 1, 32.5), (60, 60, 1, 2, 2, 60)]


def test_extremes_leave_out_the_far_end_of_a_window(spark):
    rows = series(spark, [(22, 4), (23, 1), (25, 2), (46, 3), (46, 1)])
    found = {r.hours: (r.max_total, hours(r.window_end)) for r in rainfall.rainfall_extremes(rows).collect()}
    assert found == {1: (4, 22), 3: (5, 23), 6: (7, 25), 12: (7, 25), 24: (7, 25)}


def test_a_planted_outlier_ranks_first_and_only_missing_readings_lack_a_score(spark):
    rows = series(spark, [(24 * d + h, (d + h) % 3) for d in range(6) for h in range(4)] + [(200, 90), (201, 99999)])
    scores = models.reading_anomaly_scores(rows).collect()
    assert {r.value for r in scores if r.score is None} == {99999}
    assert max((r for r in scores if r.score is not None), key=lambda r: r.score).value == 90


def test_forecast_continues_a_straight_trend(spark):
    # 0, 1, 2 and 3 of 10 readings are missing in May, June, July and August; the second station has one month.
    rows = series(spark, [(24 * 31 * m + i, 99999 if i < m else 1) for m in range(4) for i in range(10)])
    rows = rows.unionByName(series(spark, [(0, 1), (1, 99999)], station="T"))
    found = {r.station: round(r.forecast_missing_pct, 6) for r in models.station_missing_forecast(rows).collect()}
    assert found == {"S": 40.0, "T": 50.0}
