"""Questions answered by running the load-and-transform job into a fresh store.

Each function runs the job over every logged load of the input folder, writing
into a new folder under the cluster's shared folder, and returns a table read
back from that store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs.changes import ROW_CHANGES, STATION_CHANGES, store_new_loads
from gaugeflow.jobs.maintenance import compact
from gaugeflow.jobs.repair import put_back_repaired, restore_lost, store_feed
from gaugeflow.jobs.requests import fill_days, read_answers, store_answers
from gaugeflow.jobs.runner import ADDITIVE, REPLAY_SAFE, ObservationJob, Stop
from gaugeflow.jobs.store import METRICS_RUN, TableStore
from gaugeflow.operators import checks, estimates
from gaugeflow.operators.backfill import days_to_reload
from gaugeflow.operators.feed import Feed
from gaugeflow.operators.maintenance import TARGET_FILE_BYTES
from gaugeflow.plans.inputs import FEED_TABLES, SPAN_END, SPAN_START, feed, input_signature, table
from gaugeflow.plans.queries import reload_inputs
from gaugeflow.schemas import BAD_COLUMNS, GOOD_COLUMNS, METRICS_COLUMNS
from gaugeflow.session import materialize, new_run_dir
from gaugeflow.streaming.jobs import follow_requests

REPORT_COLUMNS = ["load_id", "ingestion_ts", "status", "good_rows", "bad_rows", "days_replaced", "watermark_after"]


def _job(spark: SparkSession, base: str, name: str, **kwargs) -> ObservationJob:
    f = feed(spark, base)
    store = TableStore(spark, new_run_dir(spark, name))
    return ObservationJob(spark, store, f.readings, f.load_runs, f.feed_pages, **kwargs)


# Completed runs of this process, keyed by application, folder, what the run
# covered and the identity of the input files; several questions read
# different tables of one run.
_COMPLETED: dict[tuple, ObservationJob] = {}
_STORES: dict[tuple, TableStore] = {}


def completed_run(spark: SparkSession, base: str, folds: bool) -> ObservationJob:
    """A finished run of the job over ``base``: ingest only, or ingest and both folds.

    A run is reused only while the input files are unchanged; it is recorded
    after it completes, so a failed run is never reused.
    """
    key = (spark.sparkContext.applicationId, base.rstrip("/"), folds, input_signature(spark, base, FEED_TABLES))
    if key not in _COMPLETED:
        job = _job(spark, base, "stages" if folds else "ingest")
        job.run(additive=folds, replay_safe=folds)
        _COMPLETED[key] = job
    return _COMPLETED[key]


def _filled_store(spark: SparkSession, base: str, name: str, fill: Callable[[TableStore, Feed], object]) -> TableStore:
    """A store that ``fill`` has filled from the feed of ``base``; reused like a completed run."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), name, input_signature(spark, base, FEED_TABLES))
    if key not in _STORES:
        store = TableStore(spark, new_run_dir(spark, name))
        fill(store, feed(spark, base))
        _STORES[key] = store
    return _STORES[key]


def _metrics(job: ObservationJob, consumer: str) -> DataFrame:
    df = job.store.latest(consumer, METRICS_RUN)
    return (df if df is not None else job.spark.createDataFrame([], METRICS_RUN)).select(*METRICS_COLUMNS)


def ingest_loads(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every load in order and return the stored good table."""
    return completed_run(spark, base, folds=False).store.good().select(*GOOD_COLUMNS)


def ingest_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every load in order and return the quarantine table."""
    return completed_run(spark, base, folds=False).store.bad().select(*BAD_COLUMNS)


def incremental_missing_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Fold each load's new stored rows into running per-station counts."""
    return _metrics(completed_run(spark, base, folds=True), ADDITIVE)


def replay_safe_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-station metrics kept by replacing the partial counts of reloaded days."""
    return _metrics(completed_run(spark, base, folds=True), REPLAY_SAFE)


def run_stages(spark: SparkSession, base: str) -> DataFrame:
    """Run init, then ingest and both metric folds per load; one report row per load."""
    return completed_run(spark, base, folds=True).reports().select(*REPORT_COLUMNS)


class StopSchedule:
    """Stops the job at the n-th write of an attempt, for n in ``stops``, in turn."""

    def __init__(self, stops: Sequence[int]):
        self.stops = list(stops)
        self.writes = 0

    def __call__(self, label: str) -> None:
        self.writes += 1
        if self.stops and self.writes == self.stops[0]:
            self.stops.pop(0)
            self.writes = 0
            raise Stop(label)


# Writes after which the recovery drill stops the job: at the state table, between
# the rejected rows, day counts and metrics that it prepares, and between loads.
DRILL_STOPS = (1, 4, 3, 6, 2, 5, 7, 9)


def resume_after_stop(spark: SparkSession, base: str, stops: Sequence[int] = DRILL_STOPS) -> DataFrame:
    """Run the job with stops at many points, restarting each time; final metrics.

    Every restart builds a new job over the same store, as a restarted process
    would, so nothing survives but what was written.
    """
    f = feed(spark, base)
    store = TableStore(spark, new_run_dir(spark, "resume"))
    schedule = StopSchedule(stops)
    restarts = 0
    while True:
        job = ObservationJob(spark, store, f.readings, f.load_runs, f.feed_pages, stop=schedule)
        try:
            job.run()
            break
        except Stop:
            restarts += 1
    return _metrics(job, REPLAY_SAFE)


def sql_over_tables(spark: SparkSession, base: str) -> DataFrame:
    """Run the job, expose its tables as views and answer a query across all four.

    Returns, per view, its row count and the number of stations it mentions.
    """
    job = completed_run(spark, base, folds=True)
    job.store.register_views()
    return spark.sql(
        """
        SELECT 'good' AS view_name, count(*) AS row_count, count(DISTINCT station) AS stations FROM good
        UNION ALL SELECT 'bad', count(*), count(DISTINCT station) FROM bad
        UNION ALL SELECT 'missing_metrics', count(*), count(DISTINCT station) FROM missing_metrics
        UNION ALL SELECT 'pipeline_state', count(*), CAST(0 AS BIGINT) FROM pipeline_state
        """
    )


def load_date_range(spark: SparkSession, base: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Store what the recorded requests for days in a range brought; the stored table."""
    requests = table(spark, base, "source_requests").where(F.col("day").between(start, end))
    store = TableStore(spark, new_run_dir(spark, "date-range"))
    store_answers(store, *read_answers(requests, table(spark, base, "source_responses")))
    return store.good().select(*GOOD_COLUMNS)


def backfill_until_complete(spark: SparkSession, base: str) -> DataFrame:
    """Reload missing and short days from the recorded requests, up to three times each; one row per day."""
    days = materialize(days_to_reload(*reload_inputs(spark, base)), "days-to-reload")
    store = TableStore(spark, new_run_dir(spark, "reloaded"))
    recorded = [table(spark, base, name) for name in ("source_requests", "source_responses")]
    return fill_days(store, days, feed(spark, base).stored(), *recorded)


def init_tables(spark: SparkSession, base: str, schema: str = "assignment") -> DataFrame:
    """Create the stored tables in a schema, load them, and describe them as read by name.

    One row per column of each table, with the table's number of rows.
    """
    job = _job(spark, base, "tables")
    job.init([REPLAY_SAFE])
    names = job.store.register_tables(schema)
    job.run(additive=False)
    job.init([REPLAY_SAFE])
    described = []
    for name in names:
        stored = spark.table(name)
        rows = stored.count()
        described += [(name.split(".")[-1], i, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(stored.schema, 1)]
    return spark.createDataFrame(described, "table_name string, position int, column_name string, data_type string, table_rows long")


def compaction_run(spark: SparkSession, base: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Store every load, then rewrite the fragmented partitions of the stored rows; one row per partition."""
    job = _job(spark, base, "compaction")
    job.run(additive=False, replay_safe=False)
    return compact(job.store, ("good", "bad"), target_bytes)


def reprocess_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined readings that a respelled date repairs, once they are back in the stored table."""
    f = feed(spark, base)
    store = TableStore(spark, new_run_dir(spark, "repaired-store"))
    store_feed(store, f)
    return put_back_repaired(store, f.load_runs).select("load_id", *GOOD_COLUMNS)


def check_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose metrics, as the job keeps them load by load, disagree with the stored readings."""
    job = completed_run(spark, base, folds=True)
    return checks.check_metrics(_metrics(job, ADDITIVE), job.store.good())


def change_feed(spark: SparkSession, base: str) -> DataFrame:
    """The rows that each load added to and removed from the stored table, as kept for downstream copies."""
    return _filled_store(spark, base, "changes", store_new_loads).read("row_changes", ROW_CHANGES)


def station_metrics_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per load, the stations whose missing-data metrics it changed."""
    return _filled_store(spark, base, "changes", store_new_loads).read("station_changes", STATION_CHANGES).drop("ingestion_ts")


def _store_and_restore(store: TableStore, f: Feed) -> None:
    store_feed(store, f)
    restore_lost(store, f)


def restore_overwritten_days(spark: SparkSession, base: str) -> DataFrame:
    """The stored table once its days have back what a few late rows had replaced."""
    return _filled_store(spark, base, "restored", _store_and_restore).good().select(*GOOD_COLUMNS)


def fill_missing_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every gauge's series over the restored days, with gaps estimated from the other gauges."""
    return estimates.fill_missing_readings(_filled_store(spark, base, "restored", _store_and_restore).good())


def follow_feed(spark: SparkSession, base: str) -> DataFrame:
    """Per-station metrics after a stream of requests has been answered and stored onto the tables of all loads."""
    root = new_run_dir(spark, "followed")
    store_feed(TableStore(spark, f"{root}/tables"), feed(spark, base))
    recorded = table(spark, base, "source_responses")
    # The file stream reads folders and patterns, so a pattern names the one file.
    source = f"{base.rstrip('/')}/source_requests.parque[t]"
    store = follow_requests(spark, source, lambda requests: recorded, f"{root}/tables", f"{root}/checkpoint")
    return store.latest(REPLAY_SAFE, METRICS_RUN).select(*METRICS_COLUMNS)
