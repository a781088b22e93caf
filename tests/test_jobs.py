"""The load-by-load job: incremental and replay-safe metrics, state and recovery."""

import itertools

import pytest

from gaugeflow.jobs.runner import ADDITIVE, REPLAY_SAFE, ObservationJob, Stop
from gaugeflow.jobs.store import METRICS_RUN, TableStore
from gaugeflow.plans.jobs import StopSchedule
from helpers import bag, load_runs, readings, scratch

# Invented loads: day 1, then day 2, then day 2 replayed twice (the last
# replay with only one reading).
D1, D2 = "2010-05-01T{:02d}:00:00", "2010-05-02T{:02d}:00:00"
ROWS = [
    (1, D1.format(1), "RATE", "S1", None, 10), (1, D1.format(2), "RATE", "S1", None, 0),
    (1, D1.format(3), "RATE", "S1", None, 99999), (1, D1.format(1), "RATE", "S2", None, 5),
    (2, D2.format(1), "RATE", "S1", None, 99999), (2, D2.format(1), "RATE", "S3", None, 99999),
    (3, D2.format(1), "RATE", "S1", None, 99999), (3, D2.format(1), "RATE", "S3", None, 99999),
    (4, D2.format(5), "RATE", "S1", None, 7),
    (4, "not-a-date", "RATE", "S1", None, 7),
]
LOADS = [(1, "A", "2010-05-01", "2010-05-01", 1000), (2, "A", "2010-05-02", "2010-05-02", 2000),
         (3, "A", "2010-05-02", "2010-05-02", 3000), (4, "A", "2010-05-02", "2010-05-02", 4000)]


def clock():
    ticks = itertools.count(1_000_000)
    return lambda: next(ticks)


def metrics(store, consumer):
    df = store.latest(consumer, METRICS_RUN)
    return {r["station"]: (r["total_observations"], r["missing_observations"], round(r["missing_pct"], 6), r["updated_at_ms"]) for r in df.collect()}


def run(spark, store, upto, tick, **kw):
    job = ObservationJob(spark, store, readings(spark, ROWS), load_runs(spark, LOADS[:upto]), clock=tick, **kw)
    job.run()
    return job


def test_incremental_scenario(spark):
    store, tick = TableStore(spark, scratch()), clock()
    job = ObservationJob(spark, store, readings(spark, ROWS), load_runs(spark, []), clock=tick)
    job.init()
    job.init()
    assert sorted((r[0], r[1]) for r in store.state().collect()) == sorted([(ADDITIVE, 0), (REPLAY_SAFE, 0)])

    run(spark, store, 1, tick)
    assert {k: v[:3] for k, v in metrics(store, ADDITIVE).items()} == {"S1": (3, 1, 33.333333), "S2": (1, 0, 0.0)}

    run(spark, store, 2, tick)
    add = metrics(store, ADDITIVE)
    assert {k: v[:3] for k, v in add.items()} == {"S1": (4, 2, 50.0), "S2": (1, 0, 0.0), "S3": (1, 1, 100.0)}
    s2_stamp = add["S2"][3]
    runs_before = store.runs(ADDITIVE)

    run(spark, store, 2, tick)  # nothing new: no write
    assert store.runs(ADDITIVE) == runs_before

    run(spark, store, 3, tick)
    add, safe = metrics(store, ADDITIVE), metrics(store, REPLAY_SAFE)
    assert {k: v[:3] for k, v in add.items()} == {"S1": (5, 3, 60.0), "S2": (1, 0, 0.0), "S3": (2, 2, 100.0)}
    assert {k: v[:3] for k, v in safe.items()} == {"S1": (4, 2, 50.0), "S2": (1, 0, 0.0), "S3": (1, 1, 100.0)}
    assert add["S2"][3] == s2_stamp

    run(spark, store, 4, tick)
    add, safe = metrics(store, ADDITIVE), metrics(store, REPLAY_SAFE)
    assert {k: v[:3] for k, v in add.items()} == {"S1": (6, 3, 50.0), "S2": (1, 0, 0.0), "S3": (2, 2, 100.0)}
    assert {k: v[:3] for k, v in safe.items()} == {"S1": (4, 1, 25.0), "S2": (1, 0, 0.0)}
    state = {r["pipeline_name"]: r["last_ingestion_ts_ms"] for r in store.state().collect()}
    assert state == {ADDITIVE: 4000, REPLAY_SAFE: 4000}
    assert bag(store.bad(), ["date", "bad_reason", "ingestion_ts"]) == {("not-a-date", "eventtime not parseable", 4000): 1}


@pytest.fixture(scope="module")
def plain(spark):
    return run(spark, TableStore(spark, scratch()), 4, clock())


@pytest.mark.parametrize("stops", [(2, 3), (4, 1, 5, 6), (3, 7, 2, 9)])
def test_restarts_end_with_the_uninterrupted_tables(spark, plain, stops):
    store, schedule, tries = TableStore(spark, scratch()), StopSchedule(stops), 0
    while True:
        tries += 1
        try:
            job = run(spark, store, 4, clock(), stop=schedule)
            break
        except Stop:
            assert tries < 20
    for consumer in (ADDITIVE, REPLAY_SAFE):
        assert {k: v[:3] for k, v in metrics(job.store, consumer).items()} == {
            k: v[:3] for k, v in metrics(plain.store, consumer).items()
        }
    assert bag(store.good().drop("load_id")) == bag(plain.store.good().drop("load_id"))
    assert bag(store.bad()) == bag(plain.store.bad())
    assert bag(store.state(), ["pipeline_name", "last_ingestion_ts_ms"]) == bag(plain.store.state(), ["pipeline_name", "last_ingestion_ts_ms"])
    assert bag(job.reports().drop("pages_expected", "pages_fetched")) == bag(plain.reports().drop("pages_expected", "pages_fetched"))


def test_maintenance_compacts_without_changing_rows(spark):
    store = TableStore(spark, scratch())
    job = ObservationJob(spark, store, readings(spark, ROWS), load_runs(spark, LOADS), clock=clock())
    job.run()
    good_before, metrics_before = bag(store.good()), metrics(store, REPLAY_SAFE)
    counts_before = bag(store.day_counts().drop("updated_at_ms"))
    report = {r["table_name"]: r for r in job.maintain(keep_runs=2).collect()}
    assert bag(store.good()) == good_before
    assert bag(store.day_counts().drop("updated_at_ms")) == counts_before
    assert metrics(store, REPLAY_SAFE) == metrics_before
    assert report["good"]["files_after"] <= report["good"]["files_before"]
    assert report[REPLAY_SAFE]["runs_kept"] == 2 and len(store.runs(REPLAY_SAFE)) == 2


def test_an_older_load_logged_late_leaves_newer_days_alone(spark):
    late = TableStore(spark, scratch())
    raw = readings(spark, ROWS)
    ObservationJob(spark, late, raw, load_runs(spark, [LOADS[2]])).run()
    ObservationJob(spark, late, raw, load_runs(spark, LOADS[:3])).run()
    assert {(r["event_date"].isoformat(), r["load_id"]) for r in late.good().collect()} == {("2010-05-01", 1), ("2010-05-02", 3)}


def test_a_load_logged_late_is_counted_as_in_one_run(spark, plain):
    store, raw = TableStore(spark, scratch()), readings(spark, ROWS)
    for logged in ([LOADS[1]], [LOADS[0], LOADS[1], LOADS[3]], LOADS):
        ObservationJob(spark, store, raw, load_runs(spark, logged)).run()
    for consumer in (ADDITIVE, REPLAY_SAFE):
        assert {k: v[:3] for k, v in metrics(store, consumer).items()} == {k: v[:3] for k, v in metrics(plain.store, consumer).items()}
    assert bag(store.good()) == bag(plain.store.good())
    assert {r["last_ingestion_ts_ms"] for r in store.state().collect()} == {4000}


def test_stored_tables_are_read_by_name_and_created_once(spark):
    store, tick = TableStore(spark, scratch()), clock()
    job = ObservationJob(spark, store, readings(spark, ROWS), load_runs(spark, LOADS), clock=tick)
    job.init([REPLAY_SAFE])
    names = store.register_tables("gauges")
    rows = lambda: [spark.table(name).count() for name in names]
    assert rows() == [0, 0, 0, 1]
    ObservationJob(spark, store, readings(spark, ROWS), load_runs(spark, LOADS[:2]), clock=tick).run(additive=False)
    assert rows() == [store.good().count(), 0, 3, 1]
    job.run(additive=False)  # two more loads, one of which replaces the second day
    assert rows() == [store.good().count(), 1, 2, 1]
    job.init([REPLAY_SAFE])
    assert rows() == [store.good().count(), 1, 2, 1]
    assert spark.table("gauges.pipeline_state").first()["last_ingestion_ts_ms"] == 4000
    assert bag(spark.table("gauges.good")) == bag(store.good().drop("load_id"))


def test_a_load_reads_only_its_own_staged_rows(spark):
    job = ObservationJob(spark, TableStore(spark, scratch()), readings(spark, ROWS), load_runs(spark, LOADS))
    loads = job.load_order()
    job.stage(loads)
    rows, _, _ = job.raw_rows(loads[3])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_id" in plan and rows.count() == 2


def test_more_loads_need_no_more_spark_jobs(spark):
    def jobs(n):
        # Invented loads of one day each.
        raw = [(i, f"2010-05-{i:02d}T01:00:00", "RATE", "S1", None, i) for i in range(1, n + 1)]
        logged = [(i, "A", f"2010-05-{i:02d}", f"2010-05-{i:02d}", i * 1000) for i in range(1, n + 1)]
        store = TableStore(spark, scratch())
        spark.sparkContext.setJobGroup(store.base, "counted")
        ObservationJob(spark, store, readings(spark, raw), load_runs(spark, logged)).run()
        found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(store.base))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert metrics(store, REPLAY_SAFE)["S1"][:2] == (n, 0) and store.good().count() == n
        return found

    assert jobs(12) <= jobs(3) + 3


def test_tables_are_right_between_two_loads(spark):
    store, hook = TableStore(spark, scratch()), []

    def stop(label):
        hook.append(label)
        if hook.count("switch") == 3:
            raise Stop(label)

    with pytest.raises(Stop):
        ObservationJob(spark, store, readings(spark, ROWS), load_runs(spark, LOADS), clock=clock(), stop=stop).run()
    stopped = TableStore(spark, store.base)
    assert {k: v[:2] for k, v in metrics(stopped, REPLAY_SAFE).items()} == {"S1": (4, 2), "S2": (1, 0), "S3": (1, 1)}
    assert stopped.good().count() == 6 and {r["last_ingestion_ts_ms"] for r in stopped.state().collect()} == {2000}
    stopped.register_tables("halfway")
    assert spark.table("halfway.missing_metrics").count() == 3
