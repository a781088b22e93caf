"""Reload planning: cut day ranges into source requests and find days to reload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import event_day, event_time_of
from gaugeflow.operators.common import load_key

DAY_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day(c: str | Column) -> Column:
    """Exact ``yyyy-MM-dd`` text of a real date as a DATE, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DAY_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def chunk_range(start: Column, end: Column, chunk_days: Column) -> Column:
    """Array of (chunk_start, chunk_end) covering [start, end] in chunks of at most ``chunk_days``."""
    n = F.floor(F.datediff(end, start) / chunk_days).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n),
        lambda k: F.struct(
            F.date_add(start, k * chunk_days).alias("chunk_start"),
            F.least(F.date_add(start, k * chunk_days + chunk_days - 1), end).alias("chunk_end"),
        ),
    )


def date_chunks(requests: DataFrame) -> DataFrame:
    """Split each request's inclusive range into consecutive non-overlapping chunks.

    Requests with an unparseable or null day, a reversed range or a chunk
    length below 1 give no rows.
    """
    parsed = requests.dropDuplicates().select(
        "request_id",
        "dataset",
        parse_day("start_day").alias("s"),
        parse_day("end_day").alias("e"),
        F.col("chunk_days").alias("c"),
    )
    ok = parsed.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") >= F.col("s")) & (F.col("c") >= 1))
    return ok.select("request_id", "dataset", F.inline(chunk_range(F.col("s"), F.col("e"), F.col("c"))))


def runs_to_chunks(days: DataFrame, key: str, max_chunk: int) -> DataFrame:
    """Merge (key, day) rows into maximal runs of consecutive days, then cut runs into chunks.

    A run's id is its first day minus the day's position in the key's order
    (gaps and islands); the window holds one row per key and day.
    """
    w = Window.partitionBy(key).orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    runs = days.withColumn("_island", island).groupBy(key, "_island").agg(
        F.min("day").alias("s"), F.max("day").alias("e")
    )
    return runs.select(key, F.inline(chunk_range(F.col("s"), F.col("e"), F.lit(max_chunk))))


def days_to_reload(
    loads: DataFrame,
    raw: DataFrame,
    stored_days: DataFrame,
    source_day_counts: DataFrame,
    failed_loads: DataFrame | None,
    span_start: str,
    span_end: str,
) -> DataFrame:
    """Dataset days (dataset, day) that are missing or short.

    A day needs reloading when the stored table has no row for it, or when the
    last non-failed load whose requested range covers it delivered fewer rows
    dated that day than the source reported to that load.

    ``stored_days`` holds the distinct (dataset, event_date) of the stored table;
    ``raw`` holds the raw rows of the logged, non-failed loads.
    """
    lo, hi = dt.date.fromisoformat(span_start), dt.date.fromisoformat(span_end)
    span = F.sequence(F.lit(lo), F.lit(hi))
    datasets = loads.select("dataset").distinct()
    grid = datasets.select("dataset", F.explode(span).alias("day"))

    live = loads if failed_loads is None else loads.join(failed_loads, "load_id", "left_anti")
    ranges = live.select(
        "load_id", "dataset", "ingestion_ts", parse_day("start_day").alias("s"), parse_day("end_day").alias("e")
    ).where(F.col("s") <= F.col("e"))
    covering = ranges.select(
        "load_id", "dataset", "ingestion_ts", F.explode(F.sequence("s", "e")).alias("day")
    ).where(F.col("day").between(F.lit(lo), F.lit(hi)))
    owner = covering.groupBy("dataset", "day").agg(F.max(load_key()).alias("k")).select(
        "dataset", "day", F.col("k.load_id").alias("load_id")
    )
    delivered = raw.select("load_id", event_day(event_time_of(raw)).alias("day")).where(
        F.col("day").isNotNull()
    ).groupBy("load_id", "day").agg(F.count("*").alias("delivered"))
    reported = source_day_counts.select("load_id", "day", "reported_rows").distinct()
    short = (
        owner.join(reported, ["load_id", "day"])
        .join(delivered, ["load_id", "day"], "left")
        .where(F.col("reported_rows").isNotNull())
        .where(F.coalesce("delivered", F.lit(0)) < F.col("reported_rows"))
        .select("dataset", "day")
    )
    empty = grid.join(stored_days.select("dataset", F.col("event_date").alias("day")), ["dataset", "day"], "left_anti")
    return empty.unionByName(short).distinct()


def backfill_plan(*inputs, max_chunk: int = 31) -> DataFrame:
    """The days that ``days_to_reload(*inputs)`` finds, merged into runs and cut into chunks of at most ``max_chunk`` days."""
    return runs_to_chunks(days_to_reload(*inputs), "dataset", max_chunk)
