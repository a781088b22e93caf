"""Assemble the feed and stored tables from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.feed import Feed
from gaugeflow.session import configure
from gaugeflow.sources.tables import read_input

# Event days the readings are expected to cover.
SPAN_START = "2010-04-01"
SPAN_END = "2010-09-30"


FEED_TABLES = ("readings", "load_runs", "feed_pages")

# Prepared feeds of this process, keyed by application, folder and the
# identity of the input files (path, size, modification time).
_PREPARED: dict[tuple, Feed] = {}


def input_signature(spark: SparkSession, base: str, names: tuple[str, ...]) -> tuple:
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            out.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


def feed(spark: SparkSession, base: str, paged: bool = True) -> Feed:
    """The raw feed of every logged load: table rows plus, if ``paged``, recorded pages.

    The feed is prepared once per Spark application and input state: its
    parsed pages and classified rows are materialised on first use, and later
    questions over the same unchanged input files reuse them.
    """
    configure(spark)
    names = FEED_TABLES if paged else FEED_TABLES[:2]
    key = (spark.sparkContext.applicationId, base.rstrip("/"), paged, input_signature(spark, base, names))
    if key not in _PREPARED:
        _PREPARED[key] = Feed(
            readings=read_input(spark, base, "readings"),
            load_runs=read_input(spark, base, "load_runs"),
            feed_pages=read_input(spark, base, "feed_pages") if paged else None,
        )
    return _PREPARED[key]


def stored(spark: SparkSession, base: str) -> DataFrame:
    """The stored good table after every load, ``load_id`` included."""
    return feed(spark, base).stored()


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return read_input(spark, base, name)
