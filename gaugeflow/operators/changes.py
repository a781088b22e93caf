"""What successive loads change: stored rows added and removed, and the stations whose metrics move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import MISSING_SENTINEL, guarded_percent
from gaugeflow.operators.audits import load_days
from gaugeflow.operators.common import load_key

DAY = ["dataset", "event_date"]
# What makes two stored rows the same reading; the load that brought them does not count.
ROW = ["eventtime", "datatype", "station", "attributes_arr", "value"]
# What identifies a reading whatever its value.
READING_KEY = ["dataset", "station", "datatype", "eventtime"]
# Rows that a task compares in memory. Sorted readings compress so well that their shuffled size says little.
ROWS_PER_TASK = 300_000


def day_turns(new: DataFrame, held: DataFrame) -> DataFrame:
    """The new loads that take a stored day, in turn.

    ``new`` holds valid rows of loads, ``held`` the rows stored so far. Rows:
    dataset, event_date, load_id, turn (1 for the first), next_load_id (the load
    that takes the day after it, if any). A load that comes before those whose
    rows a day holds does not take that day; the holder itself may take it again. There is one row per day and load.
    """
    holders = held.groupBy(*DAY).agg(F.max(load_key()).alias("holder"))
    later = load_days(new).join(holders, DAY, "left").where(F.col("holder").isNull() | (load_key() >= F.col("holder")))
    order = Window.partitionBy(*DAY).orderBy("ingestion_ts", "load_id")
    return later.select(*DAY, "load_id", F.row_number().over(order).alias("turn"), F.lead("load_id").over(order).alias("next_load_id"))


def row_changes(new: DataFrame, held: DataFrame, turns: DataFrame) -> DataFrame:
    """Per load and distinct row: by how many copies the load changed the stored table.

    Each row counts once for the load that brings it and once, negatively, for
    the load that takes its day next. All loads are compared in one aggregation.
    A row is shuffled once, before it is counted twice, into ranges of days that
    are small enough for one task. Few loads bring rows for the same days, so the
    result can be written by load as it is.
    """
    moves = F.inline(F.array(
        F.struct(F.col("load_id"), F.lit(1).cast("long").alias("copies")),
        F.struct(F.col("next_load_id").alias("load_id"), F.lit(-1).cast("long").alias("copies")),
    ))
    brought = new.join(turns, [*DAY, "load_id"]).select(*DAY, *ROW, "load_id", "next_load_id")
    first = turns.where("turn = 1").select(*DAY, F.lit(None).cast("long").alias("load_id"), F.col("load_id").alias("next_load_id"))
    taken = held.drop("load_id").join(first, DAY).select(*DAY, *ROW, "load_id", "next_load_id")
    tasks = 1 + (new.count() + held.count()) // ROWS_PER_TASK
    rows = brought.unionByName(taken).repartitionByRange(tasks, *DAY, "station")
    counted = rows.select(*DAY, *ROW, moves).where(F.col("load_id").isNotNull())
    return counted.groupBy("load_id", *DAY, *ROW).agg(F.sum("copies").alias("copies")).where("copies != 0")


def station_changes(changes: DataFrame, loads: DataFrame, kept: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Per load and station whose counts it changed: the metrics after it, and the percentage before.

    ``changes`` are those of ``row_changes``, ``kept`` the metrics before the
    first of the loads. ``previous_pct`` is null for a station without stored rows.
    """
    missing = F.sum(F.when(F.col("value") == sentinel, F.col("copies")).otherwise(0))
    deltas = changes.groupBy("load_id", "station").agg(F.sum("copies").alias("more"), missing.alias("more_missing"))
    deltas = deltas.where("more != 0 OR more_missing != 0").join(loads.select("load_id", "ingestion_ts"), "load_id")
    so_far = Window.partitionBy("station").orderBy("ingestion_ts", "load_id").rowsBetween(Window.unboundedPreceding, 0)
    kept = kept.select("station", F.col("total_observations").alias("total"), F.col("missing_observations").alias("missing"))
    after = deltas.join(kept, "station", "left").select(
        "load_id", "ingestion_ts", "station", "more", "more_missing",
        (F.coalesce("total", F.lit(0)) + F.sum("more").over(so_far)).alias("total_observations"),
        (F.coalesce("missing", F.lit(0)) + F.sum("more_missing").over(so_far)).alias("missing_observations"),
    )
    before = F.col("total_observations") - F.col("more")
    return after.select(
        "load_id", "ingestion_ts", "station", "total_observations", "missing_observations",
        guarded_percent("missing_observations", "total_observations").alias("missing_pct"),
        F.when(before > 0, guarded_percent(F.col("missing_observations") - F.col("more_missing"), before)).alias("previous_pct"),
    )


def late_days(valid: DataFrame, loads: DataFrame) -> DataFrame:
    """Stored days last taken by a load that was not asked for them.

    ``whole`` is the last load that was asked for the day and brought rows for it, if any.
    """
    asked = loads.select("load_id", F.try_to_date("start_day", "yyyy-MM-dd").alias("lo"), F.try_to_date("end_day", "yyyy-MM-dd").alias("hi"))
    days = load_days(valid).join(asked, "load_id")
    whole = F.max(F.when(F.col("event_date").between(F.col("lo"), F.col("hi")), load_key()))
    days = days.groupBy(*DAY).agg(F.max(load_key()).alias("last"), whole.alias("whole"))
    return days.where(F.col("whole").isNull() | (F.col("whole") < F.col("last"))).select(*DAY, "whole")


def restored_rows(stored: DataFrame, valid: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of ``days`` (see ``late_days``) if late rows had replaced only the readings that they repeat.

    ``lost`` marks rows that the stored table lacks. Of rows with the same
    dataset, station, datatype and time, those of the last load stay.
    """
    held = stored.join(days.select(*DAY), DAY, "left_semi")
    present = held.select(*DAY, "load_id").distinct()
    since = valid.join(days, DAY).where(F.col("whole").isNull() | (load_key() >= F.col("whole")))
    lost = since.join(present, [*DAY, "load_id"], "left_anti").select(*stored.columns, F.lit(True).alias("lost"))
    rows = held.withColumn("lost", F.lit(False)).unionByName(lost)
    newest = F.max(load_key()).over(Window.partitionBy(*READING_KEY))
    return rows.withColumn("newest", newest).where(load_key() == F.col("newest")).drop("newest")
