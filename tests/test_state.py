"""The consumer state table and its write log."""

from gaugeflow.operators.state import insert_if_absent, read_watermark, seed_rows, state_anomalies, upsert_state
from gaugeflow.schemas import STATE
from helpers import bag

# An invented write log: a failed write, a regression, a repeat, a name with a trailing blank.
LOG = [
    ("m", 0, 10), ("m", 100, 20), ("m", None, 25), ("m", 50, 30), ("m", 50, 30), ("m ", 70, 40), ("x", 5, 1), ("x", 7, 1),
]


def test_upsert_replays_the_log(spark):
    state = upsert_state(spark.createDataFrame(LOG, STATE))
    assert bag(state) == {("m", 50, 30): 1, ("m ", 70, 40): 1, ("x", 7, 1): 1}


def test_read_watermark_and_insert_if_absent(spark):
    state = upsert_state(spark.createDataFrame(LOG, STATE))
    assert read_watermark(spark, state, "m").collect()[0][1] == 50
    assert read_watermark(spark, state, "nobody").collect()[0][1] == 0
    once = insert_if_absent(state, seed_rows(spark, ["m", "new", "new"], 99))
    twice = insert_if_absent(once, seed_rows(spark, ["m", "new", "new"], 123))
    assert bag(once) == bag(twice)
    assert bag(once.where("pipeline_name = 'new'")) == {("new", 0, 99): 1}


def test_state_anomalies(spark):
    got = bag(state_anomalies(spark.createDataFrame(LOG, STATE)))
    assert got == {("m", 25, None, "null"): 1, ("m", 30, 50, "regression"): 1, ("m", 30, 50, "repeat"): 1}
