"""Recorded paged responses: page planning, decoding and fetch reporting.

A feed delivers rows in pages of ``page_limit`` records at 1-based offsets.
Each fetch attempt is recorded with its HTTP status and body; the last attempt
of a page is its response. A load whose responses are not all complete JSON
with status 200 fails as a whole and contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from gaugeflow.operators.common import ceil_div, distinct_loads, small


def page_plan(load_runs: DataFrame) -> DataFrame:
    """One row per page to request: ceil(count / limit) pages at offsets 1, 1+L, ...

    A load with a reported count of 0 (or a non-positive page size) gets no pages.
    """
    loads = distinct_loads(load_runs).where((F.col("reported_count") > 0) & (F.col("page_limit") > 0))
    pages = ceil_div(F.col("reported_count"), F.col("page_limit"))
    return loads.select(
        "load_id",
        F.explode(F.sequence(F.lit(0).cast("long"), pages - 1)).alias("page_index"),
        "page_limit",
    ).select(
        "load_id",
        F.col("page_index").cast("int").alias("page_index"),
        (F.lit(1) + F.col("page_index") * F.col("page_limit")).cast("long").alias("page_offset"),
    )


# The parts of a page body that are read. ``value`` is read as a number: a
# string there (or a body that is not JSON at all) marks the page as corrupt.
PAGE_SCHEMA = StructType(
    [
        StructField("metadata", StructType([StructField("resultset", StructType([StructField("count", LongType())]))])),
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField("date", StringType()),
                        StructField("datatype", StringType()),
                        StructField("station", StringType()),
                        StructField("attributes", StringType()),
                        StructField("value", DoubleType()),
                    ]
                )
            ),
        ),
    ]
)
WRAPPED_PAGE = StructType([StructField("page", PAGE_SCHEMA), StructField("_corrupt_record", StringType())])
STRICT_JSON = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def latest_attempts(feed_pages: DataFrame) -> DataFrame:
    """The last attempt of each (load, page), found without moving bodies.

    The (load, page, attempt) aggregate reads three small columns. It has one
    row per page, so it is broadcast back to the scan only after its size is
    checked; a feed with more pages than that is joined by shuffle.
    """
    last = feed_pages.groupBy("load_id", "page_offset").agg(F.max("attempt").alias("attempt"))
    return feed_pages.join(small(last), ["load_id", "page_offset", "attempt"], "left_semi")


def parse_bodies(responses: DataFrame, *keep: str) -> DataFrame:
    """Parse the bodies of ``responses`` once; columns ``keep`` stay beside the result.

    ``ok`` is true when the status is 200 and the body is complete JSON;
    ``reported`` is the count of rows that it states for the whole request and
    ``records`` holds its ``results`` array (null when absent or not an array).
    Bodies are parsed with a fixed schema; only a body the schema parser flags
    is checked again with a strict JSON parser, so a page whose values merely
    have an unexpected type is not mistaken for a broken one.
    """
    # As the only member of an object, a body can't be followed by other text.
    whole = F.concat(F.lit('{"page":'), F.col("body"), F.lit("}"))
    parsed = responses.select(
        *keep,
        "http_status",
        whole.alias("whole"),
        F.from_json(whole, WRAPPED_PAGE, STRICT_JSON).alias("p"),
    )
    broken = F.col("p.page").isNull() | (
        F.col("p._corrupt_record").isNotNull() & F.try_parse_json(F.col("whole")).isNull()
    )
    return parsed.select(
        *keep,
        "http_status",
        ((F.col("http_status") == 200) & ~broken).alias("ok"),
        F.when(~broken, F.col("p.page.metadata.resultset.count")).alias("reported"),
        F.when(~broken, F.col("p.page.results")).alias("records"),
    )


def page_responses(feed_pages: DataFrame) -> DataFrame:
    """The response of each (load, page): its last attempt, parsed once."""
    return parse_bodies(latest_attempts(feed_pages), "load_id", "page_offset").drop("reported")


def failed_loads(responses: DataFrame) -> DataFrame:
    """Loads with at least one response that is not a complete 200 body."""
    return responses.groupBy("load_id").agg(F.bool_and("ok").alias("all_ok")).where(~F.col("all_ok")).select("load_id")


def record_value(v: F.Column) -> F.Column:
    """A JSON number as INT when it has no fractional part and fits, else null."""
    return F.when((v == F.floor(v)) & v.between(INT_MIN, INT_MAX), v.cast("int"))


def decode_responses(responses: DataFrame, failed_ids: list[int] | None = None) -> DataFrame:
    """Records of the successful loads, one raw row per element of ``results``.

    ``failed_ids`` lists the failed loads when the caller already knows them;
    otherwise they are found with an aggregate over the responses.
    """
    if failed_ids is None:
        good_loads = responses.groupBy("load_id").agg(F.bool_and("ok").alias("all_ok")).where("all_ok")
        ok = responses.join(good_loads.select("load_id"), "load_id", "left_semi")
    else:
        ok = responses.where(~F.col("load_id").isin(failed_ids)) if failed_ids else responses
    records = ok.select("load_id", "page_offset", F.explode("records").alias("rec"))
    return records.select(
        F.col("load_id").cast("long"),
        F.col("page_offset").cast("int"),
        F.col("rec.date").alias("date"),
        F.col("rec.datatype").alias("datatype"),
        F.col("rec.station").alias("station"),
        F.col("rec.attributes").alias("attributes"),
        record_value(F.col("rec.value")).alias("value"),
    )


def failed_load_ids(responses: DataFrame) -> list[int]:
    """Ids of the failed loads. The list is bounded by the number of loads."""
    return sorted(r["load_id"] for r in failed_loads(responses).collect())


def decode_pages(feed_pages: DataFrame) -> DataFrame:
    """Raw rows from recorded pages, each page once, failed loads dropped."""
    responses = page_responses(feed_pages).checkpoint(eager=True)
    return decode_responses(responses, failed_load_ids(responses))


def page_fetch_report(feed_pages: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per paged load: pages expected, seen and retried, failure and records."""
    responses = page_responses(feed_pages)
    per_page = responses.select(
        "load_id",
        "ok",
        F.greatest(F.coalesce(F.size("records"), F.lit(0)), F.lit(0)).alias("n"),
    )
    fetched = per_page.groupBy("load_id").agg(
        F.count("*").alias("pages_seen"),
        F.bool_and("ok").alias("all_ok"),
        F.sum("n").alias("records_if_ok"),
    )
    attempts = feed_pages.groupBy("load_id").agg(F.count("*").alias("attempts"))
    loads = distinct_loads(load_runs).select(
        "load_id",
        F.when(F.col("reported_count") == 0, F.lit(0).cast("long"))
        .otherwise(ceil_div(F.col("reported_count"), F.col("page_limit")))
        .alias("pages_expected"),
    )
    return (
        fetched.join(attempts, "load_id")
        .join(loads, "load_id", "left")
        .select(
            "load_id",
            "pages_expected",
            "pages_seen",
            "attempts",
            (F.col("attempts") - F.col("pages_seen")).alias("retries"),
            (~F.col("all_ok")).alias("failed"),
            F.when(F.col("all_ok"), F.col("records_if_ok")).otherwise(F.lit(0)).cast("long").alias("records"),
        )
    )
