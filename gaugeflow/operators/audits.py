"""Per-load audits of what each load delivered, replaced and rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import MISSING_SENTINEL, event_day, event_time_of, percent
from gaugeflow.operators.common import load_key, together



def repeated_rows_by_load(raw: DataFrame) -> DataFrame:
    """Per load: raw rows, distinct rows (nulls equal) and exact repeats.

    An event time stands for its date text, which can only be spelled one way.
    """
    time = event_time_of(raw)
    dates = [time.alias("eventtime"), F.when(time.isNull(), F.col("date")).alias("date")]
    rows = together(raw.select("load_id", *dates, "datatype", "station", "attributes", "value"), "load_id", "eventtime", "date")
    per_row = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    return (
        per_row.groupBy("load_id")
        .agg(F.sum("n").alias("raw_rows"), F.count("*").alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("raw_rows") - F.col("distinct_rows"))
    )


def late_rows_report(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Loads that delivered parseable rows dated outside their requested day range."""
    day = event_day(event_time_of(raw))
    dated = raw.select("load_id", day.alias("d")).where(F.col("d").isNotNull())
    ranges = loads.select(
        "load_id",
        F.try_to_date("start_day", "yyyy-MM-dd").alias("lo"),
        F.try_to_date("end_day", "yyyy-MM-dd").alias("hi"),
    )
    outside = dated.join(ranges, "load_id").where((F.col("d") < F.col("lo")) | (F.col("d") > F.col("hi")))
    return outside.groupBy("load_id").agg(
        F.count_if(F.col("d") < F.col("lo")).alias("before_range"),
        F.count_if(F.col("d") > F.col("hi")).alias("after_range"),
        F.min("d").alias("min_event_date"),
        F.max("d").alias("max_event_date"),
    )


def load_days(valid: DataFrame) -> DataFrame:
    """Valid rows per (dataset, event day, load): the days each load replaces."""
    return valid.groupBy("dataset", "event_date", "load_id", "ingestion_ts").agg(F.count("*").alias("rows"))


def replay_day_diff(valid: DataFrame) -> DataFrame:
    """For each day a load replaces that already held rows: before, after, and whose."""
    days = load_days(valid)
    w = Window.partitionBy("dataset", "event_date").orderBy("ingestion_ts", "load_id")
    return (
        days.select(
            "load_id",
            "dataset",
            "event_date",
            F.lag("load_id").over(w).alias("previous_load_id"),
            F.lag("rows").over(w).alias("rows_before"),
            F.col("rows").alias("rows_after"),
        )
        .where(F.col("previous_load_id").isNotNull())
    )


def load_day_owner(valid: DataFrame) -> DataFrame:
    """Per stored (dataset, day): the owning load, its stamp and rows, and loads delivering."""
    days = load_days(valid)
    last = F.max(F.struct(load_key().alias("k"), F.col("rows").alias("rows")))
    return days.groupBy("dataset", "event_date").agg(last.alias("last"), F.count("*").alias("loads_delivering")).select(
        "dataset",
        "event_date",
        F.col("last.k.load_id").alias("owner_load_id"),
        F.col("last.k.ingestion_ts").alias("owner_ingestion_ts"),
        F.col("last.rows").alias("rows"),
        "loads_delivering",
    )


def reject_rates_by_load(classified: DataFrame) -> DataFrame:
    """Per load and reason: rejected rows and their share of the load's raw rows."""
    per_reason = classified.groupBy("load_id", "bad_reason").agg(F.count("*").alias("rows"))
    load_rows = F.sum("rows").over(Window.partitionBy("load_id"))
    return (
        per_reason.withColumn("_raw", load_rows)
        .where(F.col("bad_reason").isNotNull())
        .select("load_id", "bad_reason", "rows", percent("rows", "_raw").alias("pct_of_load"))
    )


def station_id_variants(readings: DataFrame) -> DataFrame:
    """Raw station ids that differ only in case or surrounding white space."""
    per_text = readings.where(F.col("station").isNotNull()).groupBy("station").agg(F.count("*").alias("rows"))
    canonical = F.lower(F.regexp_replace("station", r"(?U)^\s+|\s+$", ""))
    per_text = per_text.withColumn("canonical", canonical)
    shared = F.count("*").over(Window.partitionBy("canonical"))
    return per_text.withColumn("_n", shared).where(F.col("_n") >= 2).select("canonical", "station", "rows")


def load_latency(valid: DataFrame) -> DataFrame:
    """Per load: newest and oldest valid event time, and how long after the newest it ran."""
    return (
        valid.groupBy("load_id")
        .agg(
            F.max("eventtime").alias("newest_eventtime"),
            F.min("eventtime").alias("oldest_eventtime"),
            F.max("ingestion_ts").alias("_ts"),
        )
        .select(
            "load_id",
            "newest_eventtime",
            "oldest_eventtime",
            (F.col("_ts") - F.unix_millis("newest_eventtime")).alias("latency_ms"),
        )
    )


def missing_by_load_station(valid: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per (load, station): valid rows, missing rows and the load stamp."""
    return valid.groupBy("load_id", "station").agg(
        F.count("*").alias("batch_total"),
        F.count_if(F.col("value") == F.lit(sentinel)).alias("batch_missing"),
        F.max("ingestion_ts").alias("batch_max_ingestion_ts_ms"),
    )
