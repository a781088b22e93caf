"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, *features: Column, where: Column | None = None) -> pd.DataFrame:
    """Up to ``most`` labelled documents: ``doc_id``, ``label`` and ``features`` of their whole texts.

    The sample takes the ids whose hashes are lowest, so it is the same in every
    run. Ids with missing or contradicting labels are left out. Only the chosen
    ids are broadcast, and features are computed for their documents alone.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if where is not None:
        known = known.where(where)
    known = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select(F.col("doc_id").alias("labelled_id"), "label")
    texts = docs.select(docs["doc_id"], docs["text"])
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    found = found.select("doc_id", "label", *features).orderBy("doc_id")
    return found.limit(2 * most).toPandas()
