"""Time-series views of the readings: outages, conflicts and a de-duplicated series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import MISSING_SENTINEL
from gaugeflow.operators.common import load_key, together

_KEY = ["station", "datatype"]


def outage_runs(stored: DataFrame, min_len: int = 4, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Maximal runs of consecutive missing times per (station, datatype).

    A time is missing when every stored row at that station, type and time
    holds the sentinel; clock gaps between times do not break a run.

    The work is split by day so that no task holds a whole station history:
    runs are first found inside each (station, type, day); runs that touch
    neither end of their day are final. Runs touching a day boundary (at most
    two per key and day) are then chained across consecutive days that have
    times, with a window whose size grows with days, not readings.
    """
    times = stored.groupBy(*_KEY, "eventtime").agg(F.bool_and(F.col("value") == F.lit(sentinel)).alias("miss"))
    times = times.withColumn("day", F.to_date("eventtime"))
    by_day = Window.partitionBy(*_KEY, "day")
    local = times.select(
        *_KEY,
        "day",
        "eventtime",
        "miss",
        F.min("eventtime").over(by_day).alias("day_first"),
        F.max("eventtime").over(by_day).alias("day_last"),
        (
            F.row_number().over(by_day.orderBy("eventtime"))
            - F.row_number().over(Window.partitionBy(*_KEY, "day", "miss").orderBy("eventtime"))
        ).alias("grp"),
    )
    runs = (
        local.where("miss")
        .groupBy(*_KEY, "day", "grp")
        .agg(
            F.min("eventtime").alias("run_start"),
            F.max("eventtime").alias("run_end"),
            F.count("*").alias("times"),
            F.first("day_first").alias("day_first"),
            F.first("day_last").alias("day_last"),
        )
        .withColumn("at_start", F.col("run_start") == F.col("day_first"))
        .withColumn("at_end", F.col("run_end") == F.col("day_last"))
    )
    interior = runs.where(~F.col("at_start") & ~F.col("at_end")).select(*_KEY, "run_start", "run_end", "times")

    # Whether the previous day with any time ends in a missing run.
    days = times.select(*_KEY, "day").distinct()
    tails = runs.where("at_end").select(*_KEY, "day", F.lit(True).alias("has_tail"))
    days = days.join(tails, [*_KEY, "day"], "left").withColumn(
        "prev_has_tail",
        F.coalesce(F.lag("has_tail").over(Window.partitionBy(*_KEY).orderBy("day")), F.lit(False)),
    )
    edge = runs.where(F.col("at_start") | F.col("at_end")).join(
        days.select(*_KEY, "day", "prev_has_tail"), [*_KEY, "day"]
    )
    starts_chain = ~(F.col("at_start") & F.col("prev_has_tail"))
    chain = F.sum(starts_chain.cast("long")).over(
        Window.partitionBy(*_KEY).orderBy("run_start").rowsBetween(Window.unboundedPreceding, 0)
    )
    stitched = (
        edge.withColumn("chain", chain)
        .groupBy(*_KEY, "chain")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("times").alias("times"))
        .drop("chain")
    )
    return interior.unionByName(stitched).where(F.col("times") >= min_len).withColumn("times", F.col("times").cast("long"))


def conflicting_readings(stored: DataFrame) -> DataFrame:
    """(station, datatype, eventtime) groups holding two or more distinct values."""
    per_value = stored.groupBy(*_KEY, "eventtime", "value").agg(F.count("*").alias("n"))
    return (
        per_value.groupBy(*_KEY, "eventtime")
        .agg(
            F.sum("n").alias("rows"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def latest_reading_per_key(valid: DataFrame) -> DataFrame:
    """One value per (station, datatype, eventtime) from the last load delivering it.

    ``valid`` holds every load's valid rows with ``load_id`` and ``ingestion_ts``.
    """
    valid = together(valid.select(*_KEY, "eventtime", "ingestion_ts", "load_id", "value"), "eventtime")
    per_load = valid.groupBy(*_KEY, "eventtime", "ingestion_ts", "load_id").agg(F.max("value").alias("v"))
    last = F.max(F.struct(load_key().alias("k"), F.col("v").alias("v")))
    return per_load.groupBy(*_KEY, "eventtime").agg(last.alias("last"), F.count("*").alias("loads")).select(
        *_KEY,
        "eventtime",
        F.col("last.v").alias("value"),
        F.col("last.k.load_id").alias("load_id"),
        "loads",
    )


def station_reporting_gaps(stored: DataFrame) -> DataFrame:
    """Per station, the longest interval between consecutive distinct reading times.

    Copies are collapsed first. Gaps inside a day come from a window over
    (station, day); gaps across days from each day's first and last time, with
    a window over days. No task holds more than one station-day of times.
    Ties go to the earliest gap. Stations with a single distinct time are absent.
    """
    times = stored.select("station", "eventtime").distinct().withColumn("day", F.to_date("eventtime"))
    in_day = times.select(
        "station",
        F.lag("eventtime").over(Window.partitionBy("station", "day").orderBy("eventtime")).alias("gap_start"),
        F.col("eventtime").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    days = times.groupBy("station", "day").agg(
        F.min("eventtime").alias("first"), F.max("eventtime").alias("last"), F.count("*").alias("n")
    )
    across = days.select(
        "station",
        F.lag("last").over(Window.partitionBy("station").orderBy("day")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    gaps = in_day.unionByName(across).withColumn(
        "gap_seconds", F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    )
    longest = gaps.groupBy("station").agg(
        F.min(F.struct((-F.col("gap_seconds")).alias("neg"), "gap_start", "gap_end")).alias("g")
    )
    counts = days.groupBy("station").agg(F.sum("n").alias("distinct_times"))
    return longest.join(counts, "station").select(
        "station",
        F.col("g.gap_start").alias("gap_start"),
        F.col("g.gap_end").alias("gap_end"),
        (-F.col("g.neg")).alias("gap_seconds"),
        "distinct_times",
    )
