"""Summaries of the stored readings per station, day and month.

Most summaries first reduce the stored rows to one partial per (station, day)
with a map-side combined aggregate. Everything after that works on partials,
whose number grows with stations times days rather than with readings, so a
station that reports far more often than the others does not skew later steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import MISSING_SENTINEL, guarded_percent, percent

def _missing(sentinel: int) -> F.Column:
    return F.col("value") == F.lit(sentinel)


def station_day_partials(stored: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per (station, event_date): rows, missing rows, precipitation total and largest reading."""
    present = F.when(~_missing(sentinel), F.col("value"))
    return stored.groupBy("station", "event_date").agg(
        F.count("*").alias("readings"),
        F.count_if(_missing(sentinel)).alias("missing"),
        F.coalesce(F.sum(present), F.lit(0)).cast("long").alias("precip_total"),
        F.max(present).alias("max_value"),
    )


def station_day_summary(stored: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    return station_day_partials(stored, sentinel)


def monthly_station_summary(stored: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per (station, 'yyyy-MM'): rows, missing, missing %, precipitation and active days."""
    daily = station_day_partials(stored, sentinel).withColumn("month", F.date_format("event_date", "yyyy-MM"))
    return daily.groupBy("station", "month").agg(
        F.sum("readings").alias("readings"),
        F.sum("missing").alias("missing"),
        percent(F.sum("missing"), F.sum("readings")).alias("missing_pct"),
        F.sum("precip_total").cast("long").alias("precip_total"),
        F.count("*").cast("int").alias("days_with_readings"),
    )


def station_coverage(stored: DataFrame, span_start: str, span_end: str) -> DataFrame:
    """Per station: first and last reading, and the share of span days with a reading."""
    start, end = dt.date.fromisoformat(span_start), dt.date.fromisoformat(span_end)
    span_days = (end - start).days + 1
    in_span = F.col("event_date").between(F.lit(start), F.lit(end))
    daily = stored.groupBy("station", "event_date").agg(
        F.min("eventtime").alias("first"), F.max("eventtime").alias("last")
    )
    days = F.count_if(in_span)
    return daily.groupBy("station").agg(
        F.min("first").alias("first_eventtime"),
        F.max("last").alias("last_eventtime"),
        days.cast("int").alias("days_with_readings"),
        (days.cast("double") * F.lit(100.0) / F.lit(float(span_days))).alias("coverage_pct"),
    )


def missing_pct_by_day(stored: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Network-wide rows, missing rows, missing % and reporting stations per day."""
    daily = station_day_partials(stored, sentinel)
    return daily.groupBy("event_date").agg(
        F.sum("readings").alias("readings"),
        F.sum("missing").alias("missing"),
        percent(F.sum("missing"), F.sum("readings")).alias("missing_pct"),
        F.count("*").alias("stations"),
    )


def rolling_missing_pct(stored: DataFrame, days: int = 7, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per station and day with rows: missing % over the trailing ``days`` calendar days."""
    daily = station_day_partials(stored, sentinel).withColumn("_d", F.unix_date("event_date"))
    w = Window.partitionBy("station").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "station",
        "event_date",
        F.sum("readings").over(w).alias("total_7d"),
        F.sum("missing").over(w).alias("missing_7d"),
    ).withColumn("missing_pct_7d", percent("missing_7d", "total_7d"))


def partition_skew_report(stored: DataFrame) -> DataFrame:
    """Per event day: rows, stations, and the busiest station's rows and share."""
    per_station = stored.groupBy("event_date", "station").agg(F.count("*").alias("n"))
    # Smallest (-rows, station) is the busiest station, ties to the smallest text.
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("station").alias("station")))
    return (
        per_station.groupBy("event_date")
        .agg(F.sum("n").alias("rows"), F.count("*").alias("stations"), top.alias("top"))
        .select(
            "event_date",
            "rows",
            "stations",
            F.col("top.station").alias("top_station"),
            (-F.col("top.neg")).alias("top_rows"),
        )
        .withColumn("top_share_pct", percent("top_rows", "rows"))
    )


def attribute_flag_counts(stored: DataFrame) -> DataFrame:
    """Rows per (1-based flag position, flag text)."""
    flags = stored.where(F.col("attributes_arr").isNotNull()).select(
        F.posexplode("attributes_arr").alias("pos", "flag")
    )
    return flags.groupBy((F.col("pos") + 1).cast("int").alias("position"), "flag").agg(F.count("*").alias("rows"))


def station_metrics(rows: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per station: rows, missing rows and missing % (0.0 for no rows)."""
    return (
        rows.groupBy("station")
        .agg(F.count("*").alias("total_observations"), F.count_if(_missing(sentinel)).alias("missing_observations"))
        .withColumn("missing_pct", guarded_percent("missing_observations", "total_observations"))
    )


def top_missing_stations(metrics: DataFrame, k: int = 20, min_total: int = 100) -> DataFrame:
    """The k stations with the highest missing % among those with enough rows.

    Each partition keeps its own top k before a single merge, so only k rows
    per partition cross the network; ranks are numbered on those k rows.
    """
    order = [F.col("missing_pct").desc(), F.col("total_observations").desc(), F.col("station").asc()]
    top = metrics.where(F.col("total_observations") >= min_total).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "station",
        "total_observations",
        "missing_observations",
        "missing_pct",
    )
