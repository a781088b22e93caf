"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes (spark, documents, folder of input tables) and returns a
DataFrame; all but the last keep the columns of ``documents``. ``run`` writes
every stage's result before the next one reads it, so a lost executor costs one
stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.mixing import mix_documents
from gaugeflow.llm.near_duplicates import keep_one_per_group
from gaugeflow.llm.personal_data import mask_personal_data
from gaugeflow.llm.pieces import encoded, model_bytes
from gaugeflow.llm.quality_rules import judge_quality
from gaugeflow.llm.tables import read_corpus
from gaugeflow.session import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents that the learned quality rules reject."""
    return judge_quality(docs, read_corpus(spark, base, "labels")).where("kept").select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return keep_one_per_group(docs)


def mask_private_spans(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return mask_personal_data(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share of words."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Turns the texts into piece ids, one row per document of the mix."""
    ids = docs.select("doc_id", "source", encoded(docs["text"], model_bytes()).alias("piece_ids"))
    return ids.withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near copies", remove_near_copies),
    ("personal data", mask_private_spans),
    ("source mix", mix_by_weight),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``<base>/documents.parquet``."""
    docs = read_corpus(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
