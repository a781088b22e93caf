"""The load-and-transform job: init, then ingest and fold metrics for each load.

The rows of all new loads are prepared together, since most loads are too small
to be worth passes of their own. One pass deals the raw rows (table rows, and
recorded pages after checking that every page arrived whole) into a folder per
load, classified once. From there one pass each writes, beside the live files,

* every load's valid rows by (dataset, event day), and its rejected rows;
* its counts per station and day;
* the metrics of the stations that it changes, as they are after it: additive
  (every load counted once, replays counted again) and replay-safe (a reloaded
  day replaces its earlier counts);
* its watermarks and its report.

Then the loads take effect one at a time, in load order. One switch makes all of
a load's files live together, over exactly the days that it delivers.

Recovery. A load either has taken effect whole, and then has a report, or has
changed nothing. What was prepared before a stop is noted in the store, so a
restarted job goes on from there. Loads may also be logged late: they leave the
days alone that later loads hold.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugeflow.functions.columns import MISSING_SENTINEL, guarded_percent
from gaugeflow.functions.rules import Rule
from gaugeflow.jobs.store import DAY_COUNTS, LOAD_REPORT, METRICS_RUN, TableStore
from gaugeflow.operators.changes import DAY, day_turns
from gaugeflow.operators.common import small
from gaugeflow.operators.feed import RAW_COLUMNS, classify_parsed, conform_raw, leave_out_dates, normalize, put_back_dates
from gaugeflow.schemas import GOOD, STATE
from gaugeflow.session import configure, new_run_dir
from gaugeflow.sources.pages import decode_responses, page_responses

log = logging.getLogger(__name__)

ADDITIVE = "missing_metrics_additive"
REPLAY_SAFE = "missing_metrics"
# What the job has prepared for loads that have not all taken effect.
PREPARED = "prepared"


class Stop(Exception):
    """Raised by a stop hook to end the job at a chosen point (recovery drills)."""


class ObservationJob:
    """Ingest loads into a ``TableStore`` and keep missing-data metrics up to date.

    ``readings`` and ``feed_pages`` are the raw inputs (``feed_pages`` may be
    None when no load arrives as pages); ``load_runs`` is the load log.
    ``clock`` returns epoch milliseconds; ``stop`` is called with a label
    before every write and may raise ``Stop``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        readings: DataFrame,
        load_runs: DataFrame,
        feed_pages: DataFrame | None = None,
        rules: Sequence[Rule] | None = None,
        clock: Callable[[], int] | None = None,
        stop: Callable[[str], None] | None = None,
        sentinel: int = MISSING_SENTINEL,
    ):
        self.spark = configure(spark)
        self.store = store
        self.readings = readings
        self.load_runs = load_runs
        self.feed_pages = feed_pages
        self.rules = rules
        self.clock = clock or (lambda: int(time.time() * 1000))
        self.stop = stop or (lambda label: None)
        self.sentinel = sentinel
        self._staged: DataFrame | None = None
        self._fetched: dict[int, tuple[int, bool]] = {}

    # Stages ------------------------------------------------------------------

    def init(self, consumers: Sequence[str] = (REPLAY_SAFE, ADDITIVE)) -> None:
        """Create missing tables and seed a zero watermark for new consumers."""
        self.store.init()
        state = self.store.state()
        known = {r["pipeline_name"] for r in state.select("pipeline_name").collect()}
        missing = [c for c in dict.fromkeys(consumers) if c not in known]
        if missing:
            now = self.clock()
            seed = self.spark.createDataFrame([(c, 0, now) for c in missing], STATE)
            self.stop("state")
            self.store.write_run(state.unionByName(seed), "pipeline_state", self.store.next_run("pipeline_state"))

    def load_order(self) -> list[Row]:
        """The load log in load order; repeated log rows are copies of one load."""
        loads = self.load_runs.distinct().orderBy("ingestion_ts", "load_id")
        return loads.collect()

    def stage(self, loads: Sequence[Row]) -> str:
        """Deal the raw rows of ``loads``, classified, into one folder per load, in one pass over the inputs.

        Pages are decoded on the way; loads whose pages did not all arrive whole
        bring no rows. Returns what ``open_staged`` takes.
        """
        known = self.spark.createDataFrame(
            [(load["load_id"], load["dataset"], load["ingestion_ts"]) for load in loads], "load_id long, dataset string, ingestion_ts long"
        )
        rows, fetched = conform_raw(self.readings.select("load_id", *RAW_COLUMNS)), {}
        if self.feed_pages is not None:
            pages = page_responses(self.feed_pages.join(small(known), "load_id", "left_semi")).checkpoint(eager=True)
            found = pages.groupBy("load_id").agg(F.count("*").alias("n"), F.bool_and("ok").alias("ok")).collect()
            fetched = {r["load_id"]: (r["n"], r["ok"]) for r in found}
            failed = [lid for lid, (_, ok) in fetched.items() if not ok]
            rows = rows.unionByName(conform_raw(decode_responses(pages, failed).drop("page_offset")))
            if failed:
                rows = rows.where(~F.col("load_id").isin(failed))
        rows = leave_out_dates(classify_parsed(rows.join(small(known), "load_id"), self.rules))
        path = new_run_dir(self.spark, "staged")
        rows.hint("rebalance", "load_id").write.partitionBy("load_id").parquet(path)
        staged = json.dumps({"path": path, "schema": rows.schema.json(), "fetched": list(fetched.items())})
        self.open_staged(staged)
        return staged

    def open_staged(self, staged: str) -> None:
        """Go on with rows that ``stage`` has dealt."""
        staged = json.loads(staged)
        self._staged = put_back_dates(self.spark.read.schema(StructType.fromJson(json.loads(staged["schema"]))).parquet(staged["path"]))
        self._fetched = {lid: tuple(pages) for lid, pages in staged["fetched"]}

    def _pages(self, load: Row) -> tuple[int | None, int | None]:
        """The pages expected and fetched for a load; nulls for one without pages."""
        fetched = self._fetched.get(load["load_id"], (None, True))[0]
        if not fetched:
            return None, fetched
        limit, count = load["page_limit"], load["reported_count"]
        expected = 0 if not count else (-(-count // limit) if limit and limit > 0 else None)
        log.info("load %s: pages fetched %s of %s expected", load["load_id"], fetched, expected)
        return expected, fetched

    def raw_rows(self, load: Row) -> tuple[DataFrame | None, int | None, int | None]:
        """A staged load's raw rows, or None when its pages did not all arrive whole.

        Also returns the pages expected and fetched, for the load report.
        """
        whole = self._fetched.get(load["load_id"], (None, True))[1]
        rows = self._staged.where(F.col("load_id") == F.lit(load["load_id"])).select("load_id", *RAW_COLUMNS)
        return (rows if whole else None), *self._pages(load)

    # Preparing loads -------------------------------------------------------------

    def _once(self, step: str, write: Callable[[], str]) -> str:
        """What ``write`` returns, or returned before a stop."""
        done = self.store.live(PREPARED).get(f"step={step}")
        if done is None:
            self.stop(step)
            done = write()
            self.store.switch({PREPARED: {f"step={step}": done}})
        return done

    def _kept(self, step: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """``rows``, written once and read back, also after a stop."""

        def write() -> str:
            df, path = rows(), new_run_dir(self.spark, step)
            df.write.parquet(path)
            return json.dumps({"path": path, "schema": df.schema.json()})

        kept = json.loads(self._once(step, write))
        return self.spark.read.schema(StructType.fromJson(json.loads(kept["schema"]))).parquet(kept["path"])

    def prepare(self, loads: Sequence[Row], consumers: Sequence[str], again: bool = False) -> dict[int, dict[str, dict[str, str | None]]]:
        """Write all that ``loads`` bring beside the live files; returns per load what ``switch`` takes.

        Continues what a stopped job had prepared for the same loads, unless
        more of their rows may have arrived (``again``).
        """
        store, ids = self.store, [load["load_id"] for load in loads]
        wanted = json.dumps([ids, list(consumers)])
        before = json.loads(store.live(PREPARED).get("step=loads") or "[[], []]")
        if again or before[1] != list(consumers) or [i for i in before[0] if i not in self._finished()] != ids:
            store.switch({PREPARED: dict.fromkeys(store.live(PREPARED)) | {"step=loads": wanted}})
        self.open_staged(self._once("rows", lambda: self.stage(loads)))
        valid = normalize(self._staged.where(F.col("bad_reason").isNull()))
        missing = F.count_if(F.col("value") == F.lit(self.sentinel))
        counts = self._kept("counts", lambda: valid.groupBy("load_id", "ingestion_ts", *DAY, "station").agg(
            F.count("*").alias("total"), missing.alias("missing")
        ))
        turns = small(self._kept("turns", lambda: self._turns(counts)))

        held = valid.join(turns, [*DAY, "load_id"], "left_semi").select(*GOOD.fieldNames())
        good = self._once("good", lambda: store.put_loads(held, "good", *DAY))
        rejects = self._staged.where(F.col("bad_reason").isNotNull())
        bad = json.loads(self._once("bad", lambda: json.dumps(store.put_rejects(rejects))))
        now = F.lit(self.clock()).cast("long").alias("updated_at_ms")
        per_day = counts.join(turns, [*DAY, "load_id"], "left_semi").select("*", now).select("load_id", *DAY_COUNTS.fieldNames())
        day_counts = self._once("station_day_counts", lambda: store.put_loads(per_day, "station_day_counts", *DAY, keep_id=False, spread=True))
        changes: dict[int, dict[str, dict[str, str | None]]] = {lid: {} for lid in ids}
        for name, write in (("good", good), ("station_day_counts", day_counts)):
            for lid, parts in store.parts_of_loads(name, write, *DAY).items():
                changes.setdefault(lid, {})[name] = parts
        for lid in ids:
            changes[lid]["bad"] = {part: bad.pop(part) for part in [f"part={lid}"] if part in bad}
        # Older rejects of the same loads that compaction had put together with others.
        changes[ids[0]]["bad"] |= bad

        folded: dict[str, dict[int, int]] = {}
        for consumer in consumers:
            moves = self._batch_counts(counts) if consumer == ADDITIVE else self._replaced_counts(counts, turns)
            runs = json.loads(self._once(f"{consumer}:metrics", lambda: self._put_metrics(consumer, loads, moves)))
            folded[consumer] = dict(runs)
            for lid, run in runs:
                changes[lid][consumer] = {f"load={lid}": f"run={run}"}
        for lid, run in json.loads(self._once("state", lambda: self._put_states(loads, folded))):
            changes[lid]["pipeline_state"] = {"": f"run={run}"}
        reports = json.loads(self._once("report", lambda: json.dumps(self._put_reports(loads, turns))))
        for lid in ids:
            changes[lid]["load_reports"] = {f"load_id={lid}": reports[f"load_id={lid}"]}
        return changes

    def _turns(self, counts: DataFrame) -> DataFrame:
        """Which loads take each day, in turn."""
        touched = small(counts.select(*DAY).distinct())
        return day_turns(counts, self.store.good().join(touched, DAY, "left_semi"))

    # Metrics ------------------------------------------------------------------------

    def _metrics(self, consumer: str) -> DataFrame:
        prev = self.store.latest(consumer, METRICS_RUN)
        return prev if prev is not None else self.spark.createDataFrame([], METRICS_RUN)

    def _batch_counts(self, counts: DataFrame) -> DataFrame:
        """Per load and station: all its valid rows, which a running count adds."""
        return counts.groupBy("load_id", "station").agg(F.sum("total").alias("more"), F.sum("missing").alias("more_missing"))

    def _replaced_counts(self, counts: DataFrame, turns: DataFrame) -> DataFrame:
        """Per load and station: new less old counts of the days that the load takes.

        A reloaded day so replaces its earlier counts instead of adding to them,
        and a station whose every day was replaced by loads lacking it vanishes.
        """
        signed = lambda load, sign: F.struct(
            F.col(load).alias("load_id"), (F.col("total") * sign).alias("more"), (F.col("missing") * sign).alias("more_missing")
        )
        brought = counts.join(turns, [*DAY, "load_id"]).select("station", F.inline(F.array(signed("load_id", 1), signed("next_load_id", -1))))
        first = turns.where("turn = 1").select(*DAY, "load_id")
        taken = self.store.day_counts().join(first, DAY).select("station", signed("load_id", -1).alias("s")).select("station", "s.*")
        moves = brought.where(F.col("load_id").isNotNull()).unionByName(taken)
        return moves.groupBy("load_id", "station").agg(F.sum("more").alias("more"), F.sum("more_missing").alias("more_missing"))

    def _put_metrics(self, consumer: str, loads: Sequence[Row], moves: DataFrame) -> str:
        """Write, per load, the metrics of the stations it changes as they are after it; returns each load's run."""
        first = self.store.next_run(consumer)
        runs = [(load["load_id"], load["ingestion_ts"], first + i) for i, load in enumerate(loads)]
        order = self.spark.createDataFrame(runs, "load_id long, covered_ingestion_ts long, run long")
        so_far = Window.partitionBy("station").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
        kept = self._metrics(consumer).select("station", F.col("total_observations").alias("total"), F.col("missing_observations").alias("missing"))
        after = moves.join(small(order), "load_id").join(kept, "station", "left").select(
            "station", "run", "covered_ingestion_ts", F.col("load_id").alias("covered_load_id"),
            (F.coalesce("total", F.lit(0)) + F.sum("more").over(so_far)).alias("total_observations"),
            (F.coalesce("missing", F.lit(0)) + F.sum("more_missing").over(so_far)).alias("missing_observations"),
            F.lit(self.clock()).cast("long").alias("updated_at_ms"),
        )
        after = after.withColumn("missing_pct", guarded_percent("missing_observations", "total_observations"))
        written = set(self.store.put_runs(after.select("run", *METRICS_RUN.fieldNames()), consumer, first))
        return json.dumps([(lid, run) for lid, _, run in runs if run in written])

    def _put_states(self, loads: Sequence[Row], folded: dict[str, dict[int, int]]) -> str:
        """Write the state table as it is after each load that changes metrics; returns each load's run."""
        now, first = self.clock(), self.store.next_run("pipeline_state")
        state = {r["pipeline_name"]: tuple(r) for r in self.store.state().collect()}
        rows, runs = [], []
        for i, load in enumerate(loads):
            moved = [consumer for consumer, changed in folded.items() if load["load_id"] in changed]
            for consumer in moved:
                known = state.get(consumer, (consumer, 0, now))[1] or 0
                state[consumer] = (consumer, max(known, load["ingestion_ts"]), now)
            if moved:
                rows += [(first + i, *row) for row in state.values()]
                runs.append((load["load_id"], first + i))
        if rows:
            self.store.put_runs(self.spark.createDataFrame(rows, StructType([StructField("run", LongType()), *STATE.fields])), "pipeline_state", first)
        return json.dumps(runs)

    def settle(self, consumer: str) -> None:
        """Write a consumer's metrics as one run, once several loads have changed some stations each."""
        if len(self.store.live(consumer)) < 2:
            return
        merged = self._metrics(consumer)
        newest = merged.agg(F.max(F.struct("covered_ingestion_ts", "covered_load_id")).alias("m")).first()["m"] or (0, 0)
        merged = merged.withColumns({
            "covered_ingestion_ts": F.lit(newest[0]).cast("long"), "covered_load_id": F.lit(newest[1]).cast("long")
        })
        self.stop(f"{consumer}:run")
        self.store.switch({consumer: dict.fromkeys(self.store.live(consumer)) | self.store.put_run(merged, consumer, self.store.next_run(consumer))})

    # Reports ---------------------------------------------------------------------

    def reports(self) -> DataFrame:
        return self.store.read("load_reports", LOAD_REPORT)

    def _finished(self) -> set[int]:
        return {int(part.split("=")[1]) for part in self.store.live("load_reports")}

    def _put_reports(self, loads: Sequence[Row], turns: DataFrame) -> dict[str, str]:
        bad = F.count_if(F.col("bad_reason").isNotNull())
        found = self._staged.groupBy("load_id").agg(F.count("*").alias("raw"), bad.alias("bad")).collect()
        found = {r["load_id"]: (r["raw"] - r["bad"], r["bad"]) for r in found}
        days = {r["load_id"]: r["count"] for r in turns.groupBy("load_id").count().collect()}
        watermark = self.reports().agg(F.max("watermark_after").alias("m")).first()["m"] or 0
        rows = []
        for load in loads:
            lid, ts = load["load_id"], load["ingestion_ts"]
            good, rejected = found.get(lid, (0, 0))
            status = "failed" if not self._fetched.get(lid, (None, True))[1] else "ok" if good + rejected else "empty"
            watermark = max(watermark, ts) if good else watermark
            rows.append((lid, ts, status, good, rejected, days.get(lid, 0), watermark, *self._pages(load)))
        return self.store.put(self.spark.createDataFrame(rows, LOAD_REPORT), "load_reports", "load_id")

    # Whole job ------------------------------------------------------------------------

    def maintain(self, target_bytes: int | None = None, keep_runs: int = 3) -> DataFrame:
        """Compact fragmented partitions and expire old runs; one report row per table.

        Covers the fact table, the quarantine table, the day partials and the
        keyed tables (metrics and state). Rows never change.
        """
        from gaugeflow.jobs import maintenance as m

        compacted = m.compact(self.store, target_bytes=target_bytes or m.TARGET_FILE_BYTES, stop=self.stop)
        files = compacted.groupBy("table_name").agg(F.sum("files_before").alias("files_before"), F.sum("files_after").alias("files_after"))
        report = [(*row, None, None) for row in files.collect()]
        m.expire_writes(self.store)
        for name in (REPLAY_SAFE, ADDITIVE, "pipeline_state"):
            report.append((name, None, None, *m.expire_runs(self.store, name, keep_runs)))
        return self.spark.createDataFrame(
            report,
            "table_name string, files_before long, files_after long, runs_before long, runs_kept long",
        )

    def run(self, additive: bool = True, replay_safe: bool = True, maintain: bool = False, again: bool = False) -> DataFrame:
        """Init, then ingest and fold every unfinished load in order; returns the reports.

        ``again`` also ingests finished loads, as when more of their rows have arrived.
        Maintenance (compaction and run expiry) runs at the end only when asked.
        """
        consumers = [c for c, on in ((ADDITIVE, additive), (REPLAY_SAFE, replay_safe)) if on]
        self.init(consumers)
        finished = self._finished()
        loads = [load for load in self.load_order() if again or load["load_id"] not in finished]
        if loads:
            changes = self.prepare(loads, consumers, again)
            for load in loads:
                self.stop("switch")
                self.store.switch(changes[load["load_id"]])
        for consumer in consumers:
            self.settle(consumer)
        if maintain:
            self.maintain()
        return self.reports()
