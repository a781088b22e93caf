"""Mixing sources to target weights, each source repeated a bounded number of times.

Targets come from capped water-filling: the words to take are shared by weight,
a source whose share exceeds its maximum number of epochs is clamped there, and
the excess is shared again by weight among the rest until no share is too large.

A target of 2.4 epochs takes every document of the source twice, and some once
more: those that come first in a seeded random order, as many as fit the
remaining 0.4. That order is a hash, so reruns draw the same documents. Where
the order is cut is found from totals per slice of the hash range, then from
the documents of one slice, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.tables import BROADCAST_ROWS, WORD, packed, read_corpus
from gaugeflow.operators.common import small
from gaugeflow.session import materialize

MAX_EPOCHS = 3
SEED = 20
# The hash range is cut into 2**SLICE_BITS slices per source.
SLICE_BITS = 12
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_order(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight``: by name in code point order, null last, repeating.

    One row per source passes through this window, never a document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(weights))).cast("int")
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS, share: float = 1.0) -> DataFrame:
    """Adds ``target`` to rows (source, source_size, weight) by capped water-filling.

    ``share`` is the part of all sizes to take. Each round is one aggregate over
    the sources: it sums what the clamped ones give and spreads the rest over
    the others. Clamping only ever grows, so the rounds end.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        got = sources.agg(
            F.count_if(full).alias("n"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if got.n == clamped or not got.open:
            break
        clamped, level = got.n, max(level, (wanted - got.given) / got.open)
    target = cap if not got.open else F.least(cap, F.col("weight") * F.lit(level))
    return sources.withColumn("target", target)


def plan_mix(sized: DataFrame, weights=cycled_weights, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source: size, target, whole repetitions, and where the random order is cut.

    ``sized`` has rows (source, size, drawn), ``drawn`` being the place in the
    random order. A document is taken ``epochs`` times, and once more if
    ``drawn < cut``.
    """
    piece = F.shiftright("drawn", 64 - SLICE_BITS)
    slices = materialize(sized.groupBy("source", piece.alias("slice")).agg(F.sum("size").alias("size")), "mix-slices")
    totals = materialize(slices.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    filled = materialize(fill_targets(weights(totals), max_epochs), "mix-targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    goal = filled.withColumn("epochs", epochs.cast("int"))
    goal = goal.withColumn("extra", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))

    # The slice in which the words still wanted run out, and how many are wanted from it.
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    running = slices.withColumn("before", so_far - F.col("size"))
    last = (
        same_source(running, goal.select("source", "extra"))
        .where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("size")))
        .select("source", "slice", (F.col("extra") - F.col("before")).alias("left"))
    )
    # Within that slice, cut after the document that comes nearest to it.
    inside = same_source(sized.withColumn("slice", piece), last.withColumnRenamed("slice", "last"))
    inside = inside.where(F.col("slice") == F.col("last")).groupBy("source", "left", "last", "drawn").agg(F.sum("size").alias("size"))
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("drawn"))
    fits = taken - F.col("size") / 2 <= F.col("left")
    start = F.shiftleft(F.col("last").cast("long"), 64 - SLICE_BITS)
    cuts = inside.withColumn("fits", fits).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("drawn") + 1)), F.min(start)).alias("cut")
    )
    plan = same_source(goal, cuts, "left").select("source", "source_size", "target", "epochs", "cut")
    return materialize(plan, "mix-plan")


def same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins on the source, a missing source being one of its own."""
    right = right.withColumnRenamed("source", "other")
    return left.join(small(right, BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("other")), how).drop("other")


def repeats() -> Column:
    """How often a document is taken, from its place in the order and its source's plan."""
    return F.col("epochs") + F.coalesce((F.col("drawn") < F.col("cut")).cast("int"), F.lit(0))


def mix_documents(docs: DataFrame, weights=cycled_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` (doc_id, source, text, any others), repeated or left out.

    Documents without a source are a source of their own. A source without
    words has the target 0. Rows equal in doc_id and text are drawn together.
    An empty table gives an empty mix.
    """
    drawn = random_order(docs["doc_id"], docs["text"], seed).alias("drawn")
    sized = materialize(docs.select(docs["source"], word_count(docs["text"]).alias("size"), drawn), "mix-sizes")
    placed = same_source(packed(docs, docs["source"].alias("source"), drawn), plan_mix(sized, weights, max_epochs))
    copies = F.explode(F.array_repeat(F.lit(0), repeats()))
    return placed.select("row", copies.alias("copy")).select("row.*")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Every document's size and the words that the mix takes of it, repeats counted."""
    docs = read_corpus(spark, base, "documents")
    drawn = random_order(docs["doc_id"], docs["text"], SEED).alias("drawn")
    sized = materialize(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), drawn), "mix-sizes")
    return same_source(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repeats()).alias("taken"), "source", repeats().alias("repeats")
    )
