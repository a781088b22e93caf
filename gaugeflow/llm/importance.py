"""Draws the documents that look most like a target collection, by importance resampling.

A text is described by its runs of one to three words, hashed into buckets. How
much commoner a bucket is in the target than in the documents is its gain, and a
document's weight is the sum of its buckets' gains, looked up in one array.
Gumbel noise made from the doc_id turns the highest scores into a random draw in
proportion to the weights, the same in every run.

The lowest score drawn is found without sorting the documents. A quantile sketch
gives a bracket that should hold it. Counting the scores above and inside the
bracket proves that it does, or a wider one is tried. Only the bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.tables import read_corpus
from gaugeflow.session import materialize

BUCKETS = 10_000
RUN_WORDS = 3
SEED = 42
DRAWN_PERCENT = 5
LEAST_WORDS = 20
# The sketch's rank error is at most one row in so many; the first bracket is four errors wide.
SKETCH_ACCURACY = 10_000
WIDENINGS = 12
# Texts are cut into words by blocks of about so many bytes.
BLOCK = 1 << 20
# ASCII letters in lower case and digits make words, as do all other characters; the rest of ASCII parts them.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def run_hashes(text: str | None, longest: int = RUN_WORDS) -> Iterator[list[int]]:
    """The CRC-32 of every run of 1 to ``longest`` words, a block of words and a length at a time.

    A run's hash goes on from that of the run one word shorter, so no run is put together.
    """
    data = (text or "").encode("utf-8", "replace").translate(WORD_BYTES)
    at, last = 0, [None] * longest
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        at = end
        if not words:
            continue
        onward = [b" " + word for word in words]
        hashes = list(map(crc32, words))
        yield hashes
        for i in range(longest - 1):
            before = hashes[:-1] if last[i] is None else [last[i], *hashes[:-1]]
            last[i] = hashes[-1] if hashes else last[i]
            hashes = list(map(crc32, onward[len(onward) - len(before) :], before))
            yield hashes


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts in ``docs`` fall into each bucket. Tasks add up their own texts first."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for hashes in run_hashes(text.as_py()):
                    counts += np.bincount(np.array(hashes, np.int64) % buckets, minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": counts[found]})

    counts = np.zeros(buckets, np.int64)
    rows = docs.select(docs["text"].cast("string").alias("text")).mapInArrow(per_partition, "bucket long, n long")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much commoner it is in the target, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def described(text: Column, gain: np.ndarray) -> Column:
    """Per text: its words, its runs, and the sum of their gains."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.zeros((3, len(texts)), np.int64)
            for i, text in enumerate(texts):
                for turn, hashes in enumerate(run_hashes(text.as_py())):
                    weight = gain[np.array(hashes, np.int64) % len(gain)].sum()
                    found[:, i] += (0 if turn % RUN_WORDS else len(hashes), len(hashes), weight)
            yield pa.StructArray.from_arrays(list(map(pa.array, found)), ["n_words", "n_features", "weight"])

    return describe(text)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times Gumbel noise made from a hash of the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def placed(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` (from 1) in the given order, sorted over many tasks."""
    within = F.monotonically_increasing_id()
    runs = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", within), "sorted")
    task = F.shiftright("at", 33)
    sizes = runs.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return runs.withColumn("task", task).join(F.broadcast(before), "task").select(*rows.columns, place.alias("place"))


def score_order() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last("doc_id")]


def cutoff(scored: DataFrame, drawn: int, total: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, int | None]:
    """Score and doc_id of the row that is number ``drawn`` (from 1) of ``total`` by falling score."""
    sought = 1 - drawn / total
    margins = [2.0 * 2**i / accuracy for i in range(WIDENINGS)]
    shares = [min(1.0, max(0.0, sought + sign * m)) for m in margins for sign in (-1, 1)]
    sketch = scored.agg(F.percentile_approx("score", shares, accuracy).alias("at"), F.min("score").alias("low"), F.max("score").alias("high")).first()
    brackets = [*zip(sketch["at"][::2], sketch["at"][1::2]), (sketch["low"], sketch["high"])]
    for low, high in brackets:
        counts = scored.agg(F.count_if(F.col("score") > high).alias("above"), F.count_if(F.col("score").between(low, high)).alias("inside")).first()
        if counts["above"] < drawn <= counts["above"] + counts["inside"]:
            break
    inside = placed(scored.where(F.col("score").between(low, high)).select("score", "doc_id"), *score_order())
    found = inside.where(F.col("place") == drawn - counts["above"]).first()
    return found["score"], found["doc_id"]


def rank_by_importance(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank), one per row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn and ranked by score; the others have no rank. Ties go to
    the smaller doc_id. A missing text is empty and weighs 0; a row without
    doc_id has the noise of an empty id and comes last among equal scores. Rows
    that repeat count each time. An empty table gives an empty result, and an
    empty target leaves only the rarity of a document's runs to tell.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), described(docs["text"].cast("string"), gain).alias("found"))
    rows = rows.select("doc_id", "found.*").withColumn("score", F.col("weight") + noise(F.col("doc_id")))
    rows = materialize(rows, "importance")
    long_enough = rows.where(F.col("n_words") >= least_words)
    total = long_enough.count()
    drawn = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = cutoff(long_enough, drawn, total, accuracy)
    up_to = F.lit(True) if doc_id is None else F.coalesce(F.col("doc_id") <= doc_id, F.lit(False))
    taken = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & up_to))
    ranked = placed(rows.where(taken).select(*columns), *score_order())
    # Rows that repeat the last id drawn may go beyond the number to draw.
    ranks = ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    return rows.where(~taken).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(ranks)


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns. Rows without doc_id are left out."""
    drawn = rank_by_importance(docs, target, percent).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"] == F.col("drawn_id"), "left_semi")


def importance_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return rank_by_importance(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))
