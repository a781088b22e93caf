"""Reading the corpus tables, and helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a maximal run of characters other than ASCII white space. Python's
# bytes.split() cuts at exactly the same six characters.
WORD = r"[^\x20\x09-\x0D]+"

# Sides of at most this many narrow rows (tens of megabytes) are broadcast.
BROADCAST_ROWS = 200_000


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def packed(df: DataFrame, *computed: Column) -> DataFrame:
    """Every column of ``df`` inside one struct named ``row``, beside ``computed``.

    What an operator computes can then not clash with a column that the caller's
    table already has; ``unpacked`` restores the caller's columns.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *computed)


def unpacked(df: DataFrame) -> DataFrame:
    return df.select("row.*")
