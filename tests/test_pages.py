"""Page planning, strict decoding of recorded responses and fetch reporting."""

import json

from gaugeflow.sources.pages import decode_pages, page_fetch_report, page_plan
from helpers import feed_pages, load_runs

from gaugeflow.schemas import LOAD_RUNS


def test_page_plan_offsets(spark):
    counts = [(1, 0), (2, 1), (3, 1000), (4, 1001), (5, 2500)]
    runs = spark.createDataFrame([(i, "D", "2010-05-01", "2010-05-02", 1000, n, 1) for i, n in counts], LOAD_RUNS)
    plan = {}
    for r in page_plan(runs).collect():
        plan.setdefault(r["load_id"], []).append((r["page_index"], r["page_offset"]))
    assert plan.get(1) is None
    assert plan[2] == [(0, 1)]
    assert plan[3] == [(0, 1)]
    assert sorted(plan[4]) == [(0, 1), (1, 1001)]
    assert sorted(plan[5]) == [(0, 1), (1, 1001), (2, 2001)]


def body(records, count=None):
    return json.dumps({"metadata": {"resultset": {"count": count or len(records)}}, "results": records})


# Recorded responses invented for the test: retries, an empty body, a null
# results list, a truncated body, a 400, unknown fields and odd values.
PAGES = [
    (1, 1, 1, 503, '{"status":"503"}'),
    (1, 1, 2, 429, "<html>slow down</html>"),
    (1, 1, 3, 200, body([{"date": "2010-05-01T00:15:00", "datatype": "RATE", "station": "S1", "attributes": ",,x", "value": 10, "qc": 1},
                          {"date": "2010-05-01T00:30:00", "station": "S1", "value": 99999}])),
    (1, 1001, 1, 200, "{}"),
    (1, 2001, 1, 200, '{"results":null}'),
    (2, 1, 1, 200, body([{"date": "2010-05-02T00:00:00", "value": 1}])),
    (2, 1001, 1, 200, '{"results":[{"date":"2010-05-02T00:15:00"'),
    (3, 1, 1, 400, '{"message":"bad request"}'),
    (4, 1, 1, 200, body([{"value": 1.5}, {"value": 3000000000}, {"date": "x", "value": 7}, {"value": None}])),
    (5, 1, 1, 503, "unavailable"),
    (5, 1, 2, 200, body([{"value": 5}])),
]


def test_decode_takes_last_attempt_and_drops_failed_loads(spark):
    rows = decode_pages(feed_pages(spark, PAGES)).collect()
    by_load = {}
    for r in rows:
        by_load.setdefault(r["load_id"], []).append(r)
    assert set(by_load) == {1, 4, 5}
    first = sorted(by_load[1], key=lambda r: r["date"])
    assert [(r["date"], r["datatype"], r["station"], r["attributes"], r["value"]) for r in first] == [
        ("2010-05-01T00:15:00", "RATE", "S1", ",,x", 10),
        ("2010-05-01T00:30:00", None, "S1", None, 99999),
    ]
    assert sorted(((r["date"], r["value"]) for r in by_load[4]), key=str) == sorted([(None, None), (None, None), ("x", 7), (None, None)], key=str)
    assert [r["value"] for r in by_load[5]] == [5]


def test_fetch_report_counts_pages_attempts_and_failures(spark):
    runs = load_runs(spark, [(1, "D", "2010-05-01", "2010-05-01", 1), (2, "D", "2010-05-02", "2010-05-02", 2)])
    runs = runs.withColumn("reported_count", runs["load_id"] * 0 + 2500)
    report = {r["load_id"]: r for r in page_fetch_report(feed_pages(spark, PAGES), runs).collect()}
    assert report[1]["pages_expected"] == 3 and report[1]["pages_seen"] == 3
    assert report[1]["attempts"] == 5 and report[1]["retries"] == 2
    assert report[1]["failed"] is False and report[1]["records"] == 2
    assert report[2]["failed"] is True and report[2]["records"] == 0
    assert report[3]["failed"] is True and report[3]["pages_expected"] is None
    for r in report.values():
        assert r["pages_seen"] + r["retries"] == r["attempts"]


def test_bodies_that_are_not_complete_json_fail_their_load(spark):
    # Invented bodies: four broken in different ways, then two that are whole.
    good = '{"results":[{"date":"2010-05-01T00:15:00","station":"S1","value":1}]}'
    bodies = [good + " trailing", good.replace('"', "'"), good.replace("1}", "NaN}"), good[:-2],
              good.replace("1}", '"text"}'), good.replace("1}", "true}")]
    pages = feed_pages(spark, [(i, 1, 1, 200, b) for i, b in enumerate(bodies)])
    assert {(r["load_id"], r["value"]) for r in decode_pages(pages).collect()} == {(4, None), (5, None)}
