"""WARC archives: writing pages with repeated payloads as revisits, and reading them back.

An archive is cut into blocks that are read in parallel, so no reader knows
where records begin. The start line of a record can be looked for, but a payload
may hold the same characters. Boundary chains settle it. Every occurrence is a
candidate, and its length header says where the next record would start. From
the start of the file, pointers of doubling length mark what can be reached.
Candidates inside payloads are never reached.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gaugeflow.llm.tables import BROADCAST_ROWS, read_corpus
from gaugeflow.operators.common import small
from gaugeflow.session import materialize, new_run_dir

MAGIC = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CAPTURED = "2024-01-01T00:00:00Z"
# Records and the candidates inside them are matched by stretches of so many bytes.
STRETCH = 1 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a string: five hexadecimal digits make four letters."""
    digest = F.sha1(payload)
    letters = []
    for at in range(1, 41, 5):
        bits = F.conv(F.substring(digest, at, 5), 16, 10).cast("int")
        letters += [F.substr(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_warc(pages: DataFrame, path: str, captured: str = CAPTURED) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to new archives in folder ``path``.

    Of equal payloads, the row with the largest page_id is stored as a response;
    the others are revisits that refer to it. A missing html is an empty
    payload. Rows that repeat the largest page_id are all responses, as are
    those of a group without ids. A missing page_id or url leaves its header
    empty. An empty table writes no record.
    """
    payload = F.coalesce(pages["html"], F.lit(""))
    digests = pages.select(pages["page_id"], base32_sha1(payload).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("first_id")).where("n > 1")
    repeated = small(materialize(repeated.select("digest", "first_id"), "warc-repeats"), BROADCAST_ROWS)
    rows = pages.select(pages["page_id"], pages["url"], payload.alias("payload"), base32_sha1(payload).alias("digest"))
    rows = rows.join(repeated, "digest", "left")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(True)) & F.col("first_id").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(again, "").otherwise(F.col("payload")))
    header = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": page_urn("page_id"),
        "WARC-Date": F.lit(captured),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "X-Payload-Length": F.octet_length("payload").cast("string"),
        "WARC-Refers-To": F.when(again, page_urn("first_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    # concat_ws leaves out missing headers.
    lines = F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in header.items()])
    record = F.concat(F.lit(MAGIC), lines, F.lit("\r\n\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def page_urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def describe(data: bytes) -> dict:
    """What a record's bytes after the start line say: its headers, and its payload's length and digest.

    ``size`` is the record's length up to the next one, missing if this isn't a
    record; ``whole`` says that ``data`` holds all of it.
    """
    end = data.find(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in data[: max(end, 0)].split(b"\r\n") if b": " in line)
    fields = {name.lower(): value.decode("utf-8", "replace") for name, value in fields.items()}
    length = fields.get(b"content-length", "")
    if end < 0 or not length.isdecimal():
        return {"size": None, "whole": False}
    block = data[end + 4 : end + 4 + int(length)]
    kind = fields.get(b"warc-type", "")
    head = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    payload = block[head:]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        digest = fields.get(b"warc-payload-digest", "").removeprefix("sha1:")
    return {
        "size": len(MAGIC) + end + 4 + int(length) + len(RECORD_END), "whole": len(block) == int(length), "record_type": kind,
        "record_id": fields.get(b"warc-record-id"), "refers_to": fields.get(b"warc-refers-to"), "payload_digest": digest,
        "payload_bytes": int(fields.get(b"x-payload-length", 0)) if kind == "revisit" else len(payload),
    }


DESCRIBED = "size long, whole boolean, record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long"
PLACE = "file string, block long, offset long"
RAW = "data binary"


def fragments(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The archives in ``path`` cut at every start line, in parallel.

    ``offset`` is where a fragment starts, counted from the first one of its
    block. ``columns`` (after file, block and offset) are either those that
    ``describe`` gives, and ``length``, or ``RAW``, the bytes themselves.
    """
    schema = f"{PLACE}, {columns}"
    arrow = to_arrow_schema(DataType.fromDDL(schema))
    raw = columns == RAW

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, offset = None, 0
        for batch in batches:
            rows = []
            for file, block, data in zip(*(column.to_pylist() for column in batch.columns)):
                if place != (file, block):
                    place, offset = (file, block), 0
                about = {"data": data} if raw else describe(data) | {"length": len(data) + len(MAGIC)}
                rows.append({"file": file, "block": block, "offset": offset} | about)
                offset += len(data) + len(MAGIC)
            yield pa.RecordBatch.from_pylist(rows, arrow)

    text = spark.read.option("lineSep", MAGIC).text(path)
    cut = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("data")
    )
    return cut.mapInArrow(per_partition, schema)


def reachable(links: DataFrame) -> DataFrame:
    """The rows (file, at) of ``links`` (file, at, next) on the chain that starts at 0 in each file.

    After n rounds, pointers are 2**n records long and the first 2**n records
    of every file are marked.
    """
    links = materialize(links.withColumn("reached", F.col("at") == 0), "warc-links")
    while not links.where("reached and next is not null").isEmpty():
        marks = links.where("reached and next is not null").select("file", F.col("next").alias("at"), F.lit(True).alias("mark")).distinct()
        onward = links.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        links = links.join(marks, ["file", "at"], "left").join(onward, ["file", "next"], "left")
        links = materialize(links.select("file", "at", F.col("after").alias("next"), (F.col("reached") | F.coalesce("mark", F.lit(False))).alias("reached")), "warc-links")
    return links.where("reached").select("file", "at")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The true records of all archives in folder ``path``.

    Rows: file, at, record_type, record_id, refers_to, payload_digest (base32
    SHA-1 of the payload as read), payload_bytes. Payloads may be any bytes. An
    archive that ends inside a record is an error.
    """
    # Files are read twice and must be cut at the same places, however many cores there are by then.
    splits = "spark.sql.files.minPartitionNum"
    if not spark.conf.get(splits, None):
        spark.conf.set(splits, str(spark.sparkContext.defaultParallelism))
    found = materialize(fragments(spark, path, f"length long, {DESCRIBED}"), "warc-fragments")
    blocks = found.groupBy("file", "block").agg(F.sum("length").alias("length"))
    before = F.sum("length").over(Window.partitionBy("file").orderBy("block")) - F.col("length")
    blocks = small(materialize(blocks.select("file", "block", before.alias("before")), "warc-blocks"), BROADCAST_ROWS)
    at = F.col("before") + F.col("offset") - len(MAGIC)
    placed = found.join(blocks, ["file", "block"]).withColumn("at", at).where("at >= 0")
    placed = placed.withColumn("next", F.col("at") + F.col("size"))
    records = placed.join(reachable(placed.select("file", "at", "next")), ["file", "at"], "left_semi")
    fields = ["file", "at", *[c.split()[0] for c in DESCRIBED.split(", ")][2:]]
    cut = materialize(records.where(~F.col("whole")).select("file", "at", "next"), "warc-cut")
    whole = records.where("whole").select(*fields)
    return whole if cut.isEmpty() else whole.unionByName(joined(spark, path, placed, cut).select(*fields))


def joined(spark: SparkSession, path: str, placed: DataFrame, cut: DataFrame) -> DataFrame:
    """The records ``cut`` (file, at, next), whose payloads hold start lines, put together again."""
    stretches = F.explode(F.sequence(F.floor(F.col("at") / STRETCH), F.floor((F.col("next") - 1) / STRETCH)))
    spans = cut.select("file", F.col("at").alias("start"), "next", stretches.alias("stretch"))
    parts = placed.select("file", "block", "offset", "at", F.floor(F.col("at") / STRETCH).alias("stretch"))
    parts = parts.join(spans, ["file", "stretch"]).where("at >= start and at < next")
    data = fragments(spark, path, RAW).join(parts.drop("next", "stretch"), ["file", "block", "offset"])

    def per_record(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        about = describe(MAGIC.encode().join(rows.sort_values("at")["data"]))
        if not about["whole"]:
            raise ValueError(f"parts of the record at {key[1]} in {key[0]} are missing")
        return pd.DataFrame([{"file": key[0], "at": key[1]} | about])

    found = data.select("file", "start", "at", "data").groupBy("file", "start").applyInPandas(per_record, f"file string, at long, {DESCRIBED}")
    found = materialize(found, "warc-joined")
    if found.count() != cut.count():
        raise ValueError(f"records in {path} are missing from the second read")
    return found


def warc_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every page's record after writing all pages to WARC archives and reading those back."""
    path = new_run_dir(spark, "warc")
    write_warc(read_corpus(spark, base, "pages"), path)
    number = lambda urn: F.regexp_extract(urn, "([0-9-]+)>$", 1).try_cast("long")
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
