"""Validation rules, their order and the normalised columns, on hand-built rows."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions.columns import parse_event_time
from gaugeflow.operators.feed import classify_rows, normalize, valid_rows
from gaugeflow.schemas import RAW

# Invented readings covering every rule, the rule order and empty flag pieces.
EDGE = [
    ("2010-05-01T00:15:00", "RATE", "S1", ",,x", 10, None, 1272672900000, ["", "", "x"]),
    ("2010-05-01T00:30:00", "RATE", "S1", None, 0, None, 1272673800000, None),
    ("2010-05-01T23:45:00", "RATE", "S1", "", 99999, None, 1272757500000, [""]),
    ("2010-05-02T00:00:00", "GAUGE", "S2", "a,b,", 100000, None, 1272758400000, ["a", "b", ""]),
    ("1969-12-31T23:59:59", "", "", "a, b", 1, None, -1000, ["a", " b"]),
    ("not-a-date", None, None, None, -1, "eventtime not parseable", None, None),
    (None, "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    ("2010-02-30T00:00:00", "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    ("2010-05-01 00:15:00", "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    ("2010-05-01T00:15:00Z", "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    ("2010-05-01T1:15:00", "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    (" 2010-05-01T00:15:00", "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    ("2010-05-01T00:15:00.000", "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    ("2010-05-01T24:00:00", "RATE", "S1", None, 1, "eventtime not parseable", None, None),
    ("2010-05-01T00:15:00", None, None, None, 1, "datatype is null", None, None),
    ("2010-05-01T00:15:00", "RATE", None, None, None, "station is null", None, None),
    ("2010-05-01T00:15:00", "RATE", "S1", None, None, "value is null", None, None),
    ("2010-05-01T00:15:00", "RATE", "S1", None, -1, "value < 0", None, None),
]


def test_edge_rows_get_their_first_failing_rule(spark):
    raw = spark.createDataFrame([r[:5] for r in EDGE], RAW)
    got = [r["bad_reason"] for r in classify_rows(raw).collect()]
    assert got == [r[5] for r in EDGE]


def test_valid_rows_are_normalised(spark):
    raw = spark.createDataFrame([r[:5] for r in EDGE], RAW)
    rows = valid_rows(classify_rows(raw)).orderBy("date_epoch_ms").collect()
    expected = sorted([r for r in EDGE if r[5] is None], key=lambda r: r[6])
    assert [r["date_epoch_ms"] for r in rows] == [e[6] for e in expected]
    assert [r["attributes_arr"] for r in rows] == [e[7] for e in expected]
    assert rows[0]["event_date"] == dt.date(1969, 12, 31)


def test_every_row_gets_exactly_one_outcome(spark):
    raw = spark.createDataFrame([r[:5] for r in EDGE] * 3, RAW)
    c = classify_rows(raw)
    assert c.where("bad_reason is null").count() + c.where("bad_reason is not null").count() == raw.count()


SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")


def _python_parse(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


date_text = st.one_of(
    st.none(),
    st.text(max_size=22),
    st.builds(
        lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
        st.integers(1900, 2100),
        st.integers(0, 13),
        st.integers(0, 32),
        st.integers(0, 25),
        st.integers(0, 60),
        st.integers(0, 61),
        st.sampled_from(["T", "T", "T", " ", "t"]),
    ),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_event_time_parse_matches_a_strict_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r[0] for r in df.select(parse_event_time("date")).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_normalize_keeps_a_parsed_event_time(spark):
    df = spark.createDataFrame([("2010-05-01T00:15:00", "a")], "date string, attributes string").withColumn("eventtime", F.lit(None).cast("timestamp"))
    assert normalize(df).first()["eventtime"] is None
