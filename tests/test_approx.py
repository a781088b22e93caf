"""Approximate and modelled answers, checked against exact computations and their bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeflow.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def stored_rows(spark, folder):
    return queries.stored_good(spark, folder).select("dataset", "station", "event_date", "value").collect()


def test_distinct_stations_within_five_percent(spark, folder, stored_rows):
    exact = defaultdict(set)
    for r in stored_rows:
        exact[r["event_date"]].add(r["station"])
    est = {r["event_date"]: r["est_stations"] for r in queries.approx_distinct_stations_by_day(spark, folder).collect()}
    assert set(est) == set(exact)
    for day, stations in exact.items():
        assert abs(est[day] - len(stations)) <= 0.05 * len(stations)


def test_quantiles_within_rank_tolerance(spark, folder, stored_rows):
    values = defaultdict(list)
    for r in stored_rows:
        if r["value"] != 99999:
            values[r["station"]].append(r["value"])
    got = {r["station"]: r for r in queries.approx_value_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for station, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            v = got[station][col]
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            assert lo <= rank + tol and hi >= rank - tol, (station, col, v)


def test_heavy_hitters_of_missing_readings(spark, folder, stored_rows):
    counts = defaultdict(int)
    for r in stored_rows:
        if r["value"] == 99999:
            counts[r["station"]] += 1
    total = sum(counts.values())
    got = {r["station"]: r["est_missing"] for r in queries.approx_top_missing_stations(spark, folder).collect()}
    for station, m in counts.items():
        if m >= 0.01 * total:
            assert station in got
        if m < 0.005 * total:
            assert station not in got
    for station, est in got.items():
        assert abs(est - counts[station]) <= 0.001 * total


def test_sampled_missing_pct_within_bound(spark, folder, stored_rows):
    n, m = defaultdict(int), defaultdict(int)
    for r in stored_rows:
        n[r["dataset"]] += 1
        m[r["dataset"]] += r["value"] == 99999
    f = 0.01
    for r in queries.sampled_missing_pct(spark, folder).collect():
        p = m[r["dataset"]] / n[r["dataset"]]
        bound = 400 * math.sqrt(p * (1 - p) / (f * n[r["dataset"]])) + 100 / (f * n[r["dataset"]])
        assert r["est_missing_pct"] is not None and abs(r["est_missing_pct"] - 100 * p) <= bound


def test_forecast_and_anomaly_scores_are_well_formed(spark, folder, stored_rows):
    stations = {r["station"] for r in stored_rows}
    forecast = queries.station_missing_forecast(spark, folder).collect()
    assert {r["station"] for r in forecast} == stations
    assert all(0.0 <= r["forecast_missing_pct"] <= 100.0 for r in forecast)
    scores = queries.reading_anomaly_scores(spark, folder)
    assert scores.count() == len(stored_rows)
    bad = scores.where((F.col("value") == 99999) & F.col("score").isNotNull()).count()
    assert bad == 0
    assert scores.where(F.col("score") < 0).count() == 0
