"""The stored table after a sequence of loads, against a load-by-load simulation."""

import datetime as dt
import random
from gaugeflow.operators.feed import Feed
from gaugeflow.schemas import GOOD_COLUMNS
from helpers import bag, feed_pages, load_runs, plan, readings


def simulate(loads, rows):
    """Apply loads one at a time in (stamp, id) order, replacing delivered days."""
    stored = {}
    for lid, dataset, _, _, ts in sorted(loads, key=lambda r: (r[4], r[0])):
        valid = [r for r in rows if r[0] == lid and r[1] and r[2] is not None and r[3] is not None and r[5] is not None and r[5] >= 0]
        days = {}
        for r in valid:
            day = dt.datetime.strptime(r[1], "%Y-%m-%dT%H:%M:%S").date()
            days.setdefault(day, []).append((r[3], r[5], ts, dataset, day))
        for day, day_rows in days.items():
            stored[(dataset, day)] = day_rows
    return sorted(x for v in stored.values() for x in v)


def test_day_replacement_tied_stamps_and_unlogged_loads(spark):
    rng = random.Random(7)
    loads = [(1, "A", "", "", 100), (2, "A", "", "", 200), (3, "A", "", "", 200), (4, "B", "", "", 150), (5, "A", "", "", 300)]
    rows = []
    for lid in [1, 2, 3, 4, 5, 9]:
        for _ in range(40):
            day = rng.randint(1, 6)
            value = rng.choice([0, 3, 99999, -1, None])
            rows.append((lid, f"2010-05-{day:02d}T{rng.randint(0, 23):02d}:00:00", "RATE", rng.choice(["S1", "S2", None]), None, value))
    f = Feed(readings(spark, rows), load_runs(spark, loads))
    got = sorted(tuple(r) for r in f.stored().select("station", "value", "ingestion_ts", "dataset", "event_date").collect())
    assert got == simulate(loads, rows)


def test_a_failed_paged_load_contributes_nothing(spark):
    loads = [(1, "A", "", "", 100), (2, "A", "", "", 200)]
    rows = [(1, "2010-05-01T00:00:00", "RATE", "S1", None, 1)]
    pages = [(2, 1, 1, 200, '{"results":[{"date":"2010-05-01T01:00:00","datatype":"RATE","station":"S1","value":2}]}'),
             (2, 1001, 1, 502, "bad gateway")]
    f = Feed(readings(spark, rows), load_runs(spark, loads), feed_pages(spark, pages))
    assert bag(f.stored_good(), ["station", "value", "ingestion_ts"]) == bag(
        spark.createDataFrame([("S1", 1, 100)], "station string, value int, ingestion_ts long")
    )
    assert f.failed_ids == [2]


def test_stored_columns(spark):
    f = Feed(readings(spark, [(1, "2010-05-01T00:00:00", "RATE", "S1", "a,", 1)]), load_runs(spark, [(1, "A", "", "", 5)]))
    assert f.stored_good().columns == GOOD_COLUMNS


def test_respelled_dates_bring_rejected_rows_back_where_their_load_owns_the_day(spark):
    loads = [(1, "A", "", "", 100), (2, "A", "", "", 200)]
    rows = [(1, "2010-05-01T00:00:00", "RATE", "S", None, 0), (1, " 2010-05-01 7:00:00.00Z ", "RATE", "S", None, 1),
            (2, "2010-05-01 08:00:00", "RATE", "S", None, 2), (1, "2010-05-02 08:00:00", "RATE", "S", None, 3),
            (2, "2010-05-02T8:00:00", "RATE", "S", None, 4), (2, "2010-05-02T8:00:00", "RATE", "S", None, 4),
            (2, "2010-02-30 08:00:00", "RATE", "S", None, 5), (2, "2010-05-02 08:00:00.5", "RATE", "S", None, 6),
            (2, "2010-05-02 08:00:00", "RATE", "S", None, -1)]
    found = Feed(readings(spark, rows), load_runs(spark, loads)).repaired()
    times = {1: dt.datetime(2010, 5, 1, 7), 4: dt.datetime(2010, 5, 2, 8)}
    assert sorted((r.value, r.eventtime == times[r.value]) for r in found.collect()) == [(1, True), (4, True), (4, True)]


def test_classified_rows_are_kept_without_what_they_give_anyway(spark):
    rows = readings(spark, [(1, "2010-05-01T00:00:01", "RATE", "S1", "a,,b", 1), (1, "2010-05-01T00:00:01\n", "RATE", "S1", None, 1)])
    feed = Feed(rows, load_runs(spark, [(1, "A", "2010-05-01", "2010-05-03", 100)]))
    (row,) = feed.valid().collect()
    assert (row["attributes_arr"], row["date_epoch_ms"]) == (["a", "", "b"], 1272672001000)
    assert "array<string>" not in plan(feed.valid())
