"""Batch questions over the input tables, each a function of (spark, folder)."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import approx, audits, backfill, models, rainfall, series, state, summaries
from gaugeflow.operators import feed as feed_ops
from gaugeflow.operators.common import distinct_loads
from gaugeflow.plans.inputs import SPAN_END, SPAN_START, feed, stored, table
from gaugeflow.schemas import BAD_COLUMNS, GOOD_COLUMNS
from gaugeflow.session import new_run_dir
from gaugeflow.sources import pages

READ_COLUMNS = ["load_id", "page_offset", "date", "datatype", "station", "attributes", "value"]


# Validation -----------------------------------------------------------------


def classify_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every raw reading with the first validation rule it fails, or null."""
    return feed_ops.classify_rows(table(spark, base, "readings").select(*READ_COLUMNS))


def valid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every valid raw reading in normalised form, without day replacement."""
    rows = feed_ops.valid_rows(feed_ops.classify_parsed(table(spark, base, "readings")))
    return rows.select(
        "load_id", "eventtime", "datatype", "station", "attributes_arr", "value", "date_epoch_ms", "event_date"
    )


def station_missing_pct(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of each station's valid readings that are missing, over all readings."""
    rows = feed_ops.classify_rows(table(spark, base, "readings")).where(F.col("bad_reason").isNull())
    return summaries.station_metrics(rows)


# Pages ----------------------------------------------------------------------


def page_plan(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_plan(table(spark, base, "load_runs"))


def decode_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.decode_pages(table(spark, base, "feed_pages"))


def page_fetch_report(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_fetch_report(table(spark, base, "feed_pages"), table(spark, base, "load_runs"))


# Stored table summaries ------------------------------------------------------


def stored_good(spark: SparkSession, base: str) -> DataFrame:
    """The stored good table after every load, computed in one pass."""
    return stored(spark, base).select(*GOOD_COLUMNS)


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected raw row of every load, with reason and load stamp."""
    return feed(spark, base).quarantine().select(*BAD_COLUMNS)


def station_day_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.station_day_summary(stored(spark, base))


def monthly_station_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.monthly_station_summary(stored(spark, base))


def station_coverage(spark: SparkSession, base: str) -> DataFrame:
    return summaries.station_coverage(stored(spark, base), SPAN_START, SPAN_END)


def missing_pct_by_day(spark: SparkSession, base: str) -> DataFrame:
    return summaries.missing_pct_by_day(stored(spark, base))


def rolling_missing_pct(spark: SparkSession, base: str) -> DataFrame:
    return summaries.rolling_missing_pct(stored(spark, base), days=7)


def partition_skew_report(spark: SparkSession, base: str) -> DataFrame:
    return summaries.partition_skew_report(stored(spark, base))


def attribute_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    return summaries.attribute_flag_counts(stored(spark, base))


def replay_safe_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-station metrics recomputed over the stored table."""
    return summaries.station_metrics(stored(spark, base))


def top_missing_stations(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_missing_stations(replay_safe_totals(spark, base), k=20, min_total=100)


def outage_runs(spark: SparkSession, base: str) -> DataFrame:
    return series.outage_runs(stored(spark, base), min_len=4)


def conflicting_readings(spark: SparkSession, base: str) -> DataFrame:
    return series.conflicting_readings(stored(spark, base))


def station_reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Each station's longest silence between consecutive stored readings."""
    return series.station_reporting_gaps(stored(spark, base))


def latest_reading_per_key(spark: SparkSession, base: str) -> DataFrame:
    return series.latest_reading_per_key(feed(spark, base).valid())


def storm_events(spark: SparkSession, base: str) -> DataFrame:
    """Each gauge's storms, parted by more than six dry hours."""
    return rainfall.storm_events(stored(spark, base))


def rainfall_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Each gauge's heaviest rainfall over 1, 3, 6, 12 and 24 hours."""
    return rainfall.rainfall_extremes(stored(spark, base))


# Approximate answers and models -----------------------------------------------


def approx_distinct_stations_by_day(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_stations_by_day(stored(spark, base))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_value_quantiles(stored(spark, base))


def approx_top_missing_stations(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_missing_stations(stored(spark, base))


def sampled_missing_pct(spark: SparkSession, base: str) -> DataFrame:
    return approx.sampled_missing_pct(stored(spark, base), fraction=0.01)


def learned_value_bounds(spark: SparkSession, base: str) -> DataFrame:
    return models.learned_value_bounds(stored(spark, base), split_day="2010-08-01")


def station_missing_forecast(spark: SparkSession, base: str) -> DataFrame:
    return models.station_missing_forecast(stored(spark, base))


def reading_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return models.reading_anomaly_scores(stored(spark, base))


# Per-load audits ----------------------------------------------------------------


def repeated_rows_by_load(spark: SparkSession, base: str) -> DataFrame:
    return audits.repeated_rows_by_load(feed(spark, base).classified())


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    f = feed(spark, base)
    return audits.late_rows_report(f.classified(), f.loads)


def replay_day_diff(spark: SparkSession, base: str) -> DataFrame:
    return audits.replay_day_diff(feed(spark, base).valid())


def load_day_owner(spark: SparkSession, base: str) -> DataFrame:
    return audits.load_day_owner(feed(spark, base).valid())


def reject_rates_by_load(spark: SparkSession, base: str) -> DataFrame:
    return audits.reject_rates_by_load(feed(spark, base).classified())


def station_id_variants(spark: SparkSession, base: str) -> DataFrame:
    return audits.station_id_variants(table(spark, base, "readings"))


def load_latency(spark: SparkSession, base: str) -> DataFrame:
    return audits.load_latency(feed(spark, base).valid())


def missing_by_load_station(spark: SparkSession, base: str) -> DataFrame:
    return audits.missing_by_load_station(feed(spark, base).valid())


# State --------------------------------------------------------------------------


def upsert_state(spark: SparkSession, base: str) -> DataFrame:
    return state.upsert_state(table(spark, base, "state_updates"))


def read_watermark(spark: SparkSession, base: str, name: str = "missing_metrics") -> DataFrame:
    return state.read_watermark(spark, upsert_state(spark, base), name)


DEFAULT_CONSUMERS = ("missing_metrics", "daily_audit_00", "backfill")


def insert_if_absent(spark: SparkSession, base: str, names=DEFAULT_CONSUMERS, now_ms: int | None = None) -> DataFrame:
    now = int(time.time() * 1000) if now_ms is None else now_ms
    return state.insert_if_absent(upsert_state(spark, base), state.seed_rows(spark, names, now))


def state_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return state.state_anomalies(table(spark, base, "state_updates"))


def rows_since_watermark(spark: SparkSession, base: str, watermark: int = 0) -> DataFrame:
    """Stored rows loaded strictly after ``watermark``: one incremental run's input."""
    return stored(spark, base).where(F.col("ingestion_ts") > F.lit(watermark)).select("station", "value", "ingestion_ts")


# Checks ---------------------------------------------------------------------------


# Fixed instant and allowed age of the freshness check.
FRESHNESS_NOW_MS = 1293840000000
FRESHNESS_MAX_AGE_MS = 86_400_000


def newest_stored_stamp(spark: SparkSession, base: str) -> int | None:
    """Largest stamp of a load with at least one valid row (a scalar)."""
    row = feed(spark, base).valid().agg(F.max("ingestion_ts").alias("m")).first()
    return None if row is None else row["m"]


def additive_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-station counts over every valid row of every load, replays counted again."""
    return summaries.station_metrics(feed(spark, base).valid())


# Backfill -------------------------------------------------------------------------


def date_chunks(spark: SparkSession, base: str) -> DataFrame:
    return backfill.date_chunks(table(spark, base, "backfill_requests"))


def reload_inputs(spark: SparkSession, base: str) -> tuple:
    """What finding the days to reload takes: loads, their rows and days, the source's counts and the span."""
    f = feed(spark, base)
    stored_days = f.owners().select("dataset", "event_date")
    counts = table(spark, base, "source_day_counts")
    return distinct_loads(f.load_runs), f.classified(), stored_days, counts, f.failed, SPAN_START, SPAN_END


def backfill_plan(spark: SparkSession, base: str) -> DataFrame:
    return backfill.backfill_plan(*reload_inputs(spark, base), max_chunk=31)


# Storage listing ------------------------------------------------------------------


# Streams over the readings table ------------------------------------------------------
