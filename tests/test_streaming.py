"""Streaming jobs over arriving files, with restarts, against batch answers."""

import os

from pyspark.sql import functions as F

from gaugeflow.operators.feed import classify_rows
from helpers import load_runs, readings, scratch

# Invented loads arriving in order; load 3 is two days late for one row.
ROWS = [
    (1, "2010-05-10T00:00:00", "RATE", "S1", None, 1), (1, "2010-05-10T00:00:00", "RATE", "S2", None, 99999),
    (2, "2010-05-08T00:00:00", "RATE", "S1", None, 2), (2, "2010-05-07T23:59:59", "RATE", "S1", None, 3),
    (2, "2010-05-12T00:00:00", "RATE", "S1", None, 4), (2, "bad", "RATE", "S1", None, 4),
    (3, "2010-05-09T23:59:59", "RATE", "S2", None, 5), (3, "2010-05-10T00:00:00", "RATE", None, None, 5),
    (3, "2010-05-10T00:00:00", "RATE", "S2", None, -1), (3, "2010-05-10T00:00:00", "RATE", "S2", None, 6),
]


def arrive(spark, folder, load_ids):
    df = readings(spark, ROWS)
    for lid in load_ids:
        df.where(F.col("load_id") == lid).coalesce(1).write.mode("append").parquet(folder)


def test_the_run_before_a_batch_is_found_without_looking_at_all_runs(spark, monkeypatch):
    from gaugeflow.jobs.store import TableStore

    store, looked = TableStore(spark, scratch()), []
    for run in range(5):
        store.write_run(spark.createDataFrame([("S1", run)], "station string, n long"), "counts", run)
    exists = store.exists
    monkeypatch.setattr(store, "exists", lambda path: looked.append(path) or exists(path))
    assert store.latest("counts", spark.read.parquet(store.path("counts")).drop("run").schema, before=4).first()["n"] == 3
    assert len([path for path in looked if path.endswith("_SUCCESS")]) == 1
