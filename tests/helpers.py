"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from gaugeflow.schemas import FEED_PAGES, LOAD_RUNS, READINGS


def readings(spark, rows):
    """rows: (load_id, date, datatype, station, attributes, value); page_offset is 1."""
    return spark.createDataFrame([(r[0], 1, *r[1:]) for r in rows], READINGS)


def load_runs(spark, rows):
    """rows: (load_id, dataset, start_day, end_day, ingestion_ts); page size 1000, count 0."""
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], 1000, 0, r[4]) for r in rows], LOAD_RUNS)


def feed_pages(spark, rows):
    """rows: (load_id, page_offset, attempt, http_status, body)."""
    t = dt.datetime(2010, 10, 1)
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], t, r[4]) for r in rows], FEED_PAGES)


def bag(df, cols=None):
    def norm(v):
        return tuple(v) if isinstance(v, list) else v

    return Counter(tuple(norm(v) for v in r) for r in (df.select(*cols) if cols else df).collect())


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def plan(df):
    """The physical plan, one step a line."""
    return df._jdf.queryExecution().executedPlan().toString()
