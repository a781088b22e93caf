"""Storms and rainfall extremes per gauge.

Both start from one reading per gauge and time: the largest value that is not
the missing-data sentinel, so repeated rows change nothing. A gauge is a
(station, datatype) pair. The work is split by day; no task holds a gauge's
whole history of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import MISSING_SENTINEL

GAUGE = ["station", "datatype"]
HOUR = 3_600_000_000  # microseconds
WINDOW_HOURS = (1, 3, 6, 12, 24)
DRY_HOURS = 6


def gauge_readings(stored: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """One ``value`` per gauge and time ``at``, in microseconds since 1970."""
    present = stored.where(F.col("value") != F.lit(sentinel))
    return present.groupBy(*GAUGE, F.unix_micros("eventtime").alias("at")).agg(F.max("value").alias("value"))


def earliest_largest(value: Column, at: Column) -> Column:
    """Aggregate: the largest value and, as ``back``, minus the earliest time that has it."""
    return F.max(F.struct(value.alias("value"), (-at).alias("back")))


def storm_events(stored: DataFrame, dry_hours: int = DRY_HOURS) -> DataFrame:
    """Runs of wet times without a gap of more than ``dry_hours`` between them.

    Runs are found within each day first. A day has few of them, as dry spells
    part them, and those that go on over midnight are then joined.
    """
    day, dry = F.floor(F.col("at") / (24 * HOUR)), F.lit(dry_hours * HOUR)
    wet = gauge_readings(stored).where("value > 0").withColumn("day", day)
    in_day = Window.partitionBy(*GAUGE, "day").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_day) > dry, F.lit(True))
    parts = (
        wet.withColumn("starts", starts.cast("int"))
        .withColumn("part", F.sum("starts").over(in_day))
        .groupBy(*GAUGE, "day", "part")
        .agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("times"), F.sum("value").alias("total"),
            earliest_largest(F.col("value"), F.col("at")).alias("peak"),
        )
    )
    in_order = Window.partitionBy(*GAUGE).orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > dry, F.lit(True))
    storms = parts.withColumn("begins", begins.cast("int")).withColumn("storm", F.sum("begins").over(in_order))
    storms = storms.groupBy(*GAUGE, "storm").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("times").alias("wet_times"), F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    return storms.select(
        *GAUGE, F.timestamp_micros("first").alias("storm_start"), F.timestamp_micros("last").alias("storm_end"), "wet_times", "total",
        F.col("peak.value").alias("peak"), F.timestamp_micros(-F.col("peak.back")).alias("peak_time"),
    )


def rainfall_extremes(stored: DataFrame, hours: tuple[int, ...] = WINDOW_HOURS) -> DataFrame:
    """Each gauge's largest total over windows of every length in ``hours``, and when it was first reached.

    A window ends at a reading and leaves out the time exactly its length
    before. Blocks as long as the longest window hold their own readings and
    those of the block before, which is all that their windows can reach.
    """
    block = F.floor(F.col("at") / (max(hours) * HOUR))
    rows = gauge_readings(stored).withColumn("own", block)
    rows = rows.withColumn("block", F.explode(F.array("own", F.col("own") + 1)))
    in_block = Window.partitionBy(*GAUGE, "block").orderBy("at")
    totals = rows.select(*GAUGE, "at", "own", "block", *[F.sum("value").over(in_block.rangeBetween(1 - h * HOUR, 0)).alias(f"h{h}") for h in hours])
    largest = totals.where("own = block").groupBy(*GAUGE).agg(*[earliest_largest(F.col(f"h{h}"), F.col("at")).alias(f"h{h}") for h in hours])
    per_length = F.array(*[F.struct(F.lit(h).alias("hours"), F.col(f"h{h}").alias("most")) for h in hours])
    return largest.select(*GAUGE, F.inline(per_length)).select(
        *GAUGE, "hours", F.col("most.value").alias("max_total"), F.timestamp_micros(-F.col("most.back")).alias("window_end")
    )
