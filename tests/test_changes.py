"""What loads change, and days restored after late rows. All loads and readings here are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from gaugeflow.operators import changes
from gaugeflow.operators.feed import Feed
from helpers import load_runs, plan, readings

D1, D2 = "2010-05-01T{:02d}:00:00", "2010-05-02T{:02d}:00:00"
ROWS = [
    (1, D1.format(1), "RATE", "S1", "a,b", 10), (1, D1.format(1), "RATE", "S1", "a,b", 10), (1, D1.format(2), "RATE", "S2", None, 99999),
    # The second load brings its own day, and one late row that repeats a reading of the first day with another value.
    (2, D2.format(1), "RATE", "S1", None, 5), (2, D1.format(2), "RATE", "S2", None, 7), (2, "no date", "RATE", "S2", None, 7),
    # The third load brings the second day again unchanged.
    (3, D2.format(1), "RATE", "S1", None, 5),
    # The fourth load adds a reading to it.
    (4, D2.format(1), "RATE", "S1", None, 5), (4, D2.format(3), "RATE", "S3", None, 99999),
]
LOADS = [(1, "A", "2010-05-01", "2010-05-01", 1000), (2, "A", "2010-05-02", "2010-05-02", 2000),
         (3, "A", "2010-05-02", "2010-05-02", 3000), (4, "A", "2010-05-02", "2010-05-02", 4000)]


def feed(spark, loads=LOADS):
    return Feed(readings(spark, ROWS), load_runs(spark, loads))


def test_changed_rows_are_shuffled_once_before_they_are_counted_twice(spark, monkeypatch):
    monkeypatch.setattr(changes, "ROWS_PER_TASK", 2)
    new = feed(spark).valid()
    turns = F.broadcast(changes.day_turns(new, new.where("false")))
    found = plan(changes.row_changes(new, new.where("false"), turns))
    above = found[: found.index("Exchange rangepartitioning")]
    assert "Generate" in above and "Exchange" not in above


def test_lost_readings_are_found_without_a_join_of_all_rows(spark):
    f = feed(spark)
    found = plan(changes.restored_rows(f.stored(), f.valid(), F.broadcast(changes.late_days(f.valid(), f.loads))))
    above = found[: found.index("Exchange hashpartitioning")]
    assert "Window" in above and "Join" not in above
