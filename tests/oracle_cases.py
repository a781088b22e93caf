"""Pairs of a Spark query and its DuckDB statement, compared row for row in tests."""

from gaugeflow.plans import duckdb_sql as sql
from gaugeflow.plans import jobs, queries

# Queries whose answer the DuckDB statements state exactly, over the input tables.
BATCH_CASES = {
    "classify_rows": (queries.classify_rows, sql.CLASSIFY_ROWS_SQL),
    "valid_rows": (queries.valid_rows, sql.VALID_ROWS_SQL),
    "station_missing_pct": (queries.station_missing_pct, sql.STATION_MISSING_PCT_SQL),
    "page_plan": (queries.page_plan, sql.PAGE_PLAN_SQL),
    "decode_pages": (queries.decode_pages, sql.DECODE_PAGES_SQL),
    "page_fetch_report": (queries.page_fetch_report, sql.PAGE_FETCH_REPORT_SQL),
    "station_day_summary": (queries.station_day_summary, sql.STATION_DAY_SUMMARY_SQL),
    "monthly_station_summary": (queries.monthly_station_summary, sql.MONTHLY_STATION_SUMMARY_SQL),
    "station_coverage": (queries.station_coverage, sql.STATION_COVERAGE_SQL),
    "outage_runs": (queries.outage_runs, sql.OUTAGE_RUNS_SQL),
    "conflicting_readings": (queries.conflicting_readings, sql.CONFLICTING_READINGS_SQL),
    "latest_reading_per_key": (queries.latest_reading_per_key, sql.LATEST_READING_PER_KEY_SQL),
    "station_reporting_gaps": (queries.station_reporting_gaps, sql.STATION_REPORTING_GAPS_SQL),
    "storm_events": (queries.storm_events, sql.STORM_EVENTS_SQL),
    "rainfall_extremes": (queries.rainfall_extremes, sql.RAINFALL_EXTREMES_SQL),
    "reprocess_quarantine": (jobs.reprocess_quarantine, sql.REPROCESS_QUARANTINE_SQL),
    "change_feed": (jobs.change_feed, sql.CHANGE_FEED_SQL),
    "station_metrics_changes": (jobs.station_metrics_changes, sql.STATION_METRICS_CHANGES_SQL),
    "restore_overwritten_days": (jobs.restore_overwritten_days, sql.RESTORE_OVERWRITTEN_DAYS_SQL),
    "fill_missing_readings": (jobs.fill_missing_readings, sql.FILL_MISSING_READINGS_SQL),
    # When a station's metrics were last updated depends on when the job ran.
    "follow_feed": (lambda spark, base: jobs.follow_feed(spark, base).drop("updated_at_ms"), sql.FOLLOW_FEED_SQL),
    "missing_pct_by_day": (queries.missing_pct_by_day, sql.MISSING_PCT_BY_DAY_SQL),
    "rolling_missing_pct": (queries.rolling_missing_pct, sql.ROLLING_MISSING_PCT_SQL),
    "top_missing_stations": (queries.top_missing_stations, sql.TOP_MISSING_STATIONS_SQL),
    "attribute_flag_counts": (queries.attribute_flag_counts, sql.ATTRIBUTE_FLAG_COUNTS_SQL),
    "learned_value_bounds": (queries.learned_value_bounds, sql.LEARNED_VALUE_BOUNDS_SQL),
    "repeated_rows_by_load": (queries.repeated_rows_by_load, sql.REPEATED_ROWS_BY_LOAD_SQL),
    "late_rows_report": (queries.late_rows_report, sql.LATE_ROWS_REPORT_SQL),
    "replay_day_diff": (queries.replay_day_diff, sql.REPLAY_DAY_DIFF_SQL),
    "load_day_owner": (queries.load_day_owner, sql.LOAD_DAY_OWNER_SQL),
    "reject_rates_by_load": (queries.reject_rates_by_load, sql.REJECT_RATES_BY_LOAD_SQL),
    "partition_skew_report": (queries.partition_skew_report, sql.PARTITION_SKEW_REPORT_SQL),
    "station_id_variants": (queries.station_id_variants, sql.STATION_ID_VARIANTS_SQL),
    "load_latency": (queries.load_latency, sql.LOAD_LATENCY_SQL),
    "state_anomalies": (queries.state_anomalies, sql.STATE_ANOMALIES_SQL),
    "backfill_plan": (queries.backfill_plan, sql.BACKFILL_PLAN_SQL),
    "check_metrics": (jobs.check_metrics, sql.CHECK_METRICS_SQL),
    "missing_by_load_station": (queries.missing_by_load_station, sql.MISSING_BY_LOAD_STATION_SQL),
    "rows_since_watermark": (queries.rows_since_watermark, sql.ROWS_SINCE_WATERMARK_SQL),
    "upsert_state": (queries.upsert_state, sql.UPSERT_STATE_SQL),
    "read_watermark": (queries.read_watermark, sql.READ_WATERMARK_SQL),
    "date_chunks": (queries.date_chunks, sql.DATE_CHUNKS_SQL),
    "stored_good": (queries.stored_good, sql.STORED_GOOD_SQL),
    "quarantine": (queries.quarantine, sql.INGEST_QUARANTINE_SQL),
    "load_date_range": (jobs.load_date_range, sql.LOAD_DATE_RANGE_SQL),
}

# Queries that run the load-by-load job; slower, so tests use the smallest tables.
JOB_CASES = {
    "ingest_loads": (jobs.ingest_loads, sql.INGEST_LOADS_SQL),
    "ingest_quarantine": (jobs.ingest_quarantine, sql.INGEST_QUARANTINE_SQL),
    "run_stages": (jobs.run_stages, sql.RUN_STAGES_SQL),
}
