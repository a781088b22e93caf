"""Compaction and retention planning over a storage listing, and checks."""

import datetime as dt

from gaugeflow.operators.backfill import date_chunks
from gaugeflow.schemas import BACKFILL_REQUESTS, TABLE_FILES

T = dt.datetime(2010, 10, 1)
D1, D2 = dt.date(2010, 5, 1), dt.date(2010, 5, 2)


def listing(spark):
    # An invented listing: day 1 has 8 tiny files from the newest run plus an
    # older run; metrics has five whole-table runs; bad is append-only.
    files = [(f"good/d1/r2/{i}", "good", "A", D1, 2, 10, 100, T) for i in range(8)]
    files += [("good/d1/r1/0", "good", "A", D1, 1, 80, 800, T), ("good/d2/r1/0", "good", "A", D2, 1, None, 0, T)]
    files += [(f"mm/r{r}", "missing_metrics", None, None, r, 3, 30, T) for r in range(1, 6)]
    files += [(f"bad/r{r}", "bad", None, None, r, 1, 10, T) for r in range(1, 6)]
    return spark.createDataFrame(files, TABLE_FILES)


def test_date_chunks_cover_ranges_exactly(spark):
    reqs = spark.createDataFrame(
        [(1, "A", "2010-05-01", "2010-05-10", 4, T), (1, "A", "2010-05-01", "2010-05-10", 4, T),
         (2, "A", "2010-05-09", "2010-05-01", 3, T), (3, "A", "2010/05/01", "2010-05-03", 3, T),
         (4, "A", "2010-05-01", None, 3, T), (5, "A", "2010-02-30", "2010-03-01", 3, T)],
        BACKFILL_REQUESTS,
    )
    chunks = sorted((r["request_id"], r["chunk_start"].day, r["chunk_end"].day) for r in date_chunks(reqs).collect())
    assert chunks == [(1, 1, 4), (1, 5, 8), (1, 9, 10)]
