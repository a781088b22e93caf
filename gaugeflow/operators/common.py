"""Helpers shared by the operators: load order, keyed reads and small-side joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables such as the load log stay far below this many rows; a side
# this small is broadcast, anything larger goes through a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
# Rows that a task groups in memory when nearly every row is a group of its own.
GROUPED_ROWS = 500_000


def ceil_div(n: Column, d: Column) -> Column:
    """Exact integer ceil(n / d) for positive d; null when d is not positive."""
    return F.when(d > 0, F.floor((n + d - F.lit(1)) / d).cast("long"))


def distinct_loads(load_runs: DataFrame) -> DataFrame:
    """One row per load: repeated log rows of a load are identical copies."""
    return load_runs.distinct()


def load_key(ts: str = "ingestion_ts", load_id: str = "load_id") -> Column:
    """Load order as a comparable struct: by stamp, then by id for tied stamps."""
    return F.struct(F.col(ts).alias("ingestion_ts"), F.col(load_id).alias("load_id"))


def together(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together in one shuffle, for any number of groupings that include those keys.

    Only call this on rows that are cheap to count. Grouping alone would shuffle
    them once per grouping. Of keys that follow each other in the input, as times
    do, the shuffled rows also compress best.
    """
    return df.repartition(1 + df.count() // GROUPED_ROWS, *keys)


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension side for broadcast after checking its row count.

    Only call this on sides that are cheap to count (a small input table or a
    cached aggregate); a side above ``max_rows`` is joined by shuffle instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
