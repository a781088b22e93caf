"""The consumer state table: watermarks keyed by consumer name, and its write log.

Merges are expressed as joins: a target row without a match passes through
unchanged, which is what MERGE INTO does on a table format.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.schemas import STATE, STATE_COLUMNS

DAY_MS = 24 * 60 * 60 * 1000


def upsert_state(updates: DataFrame) -> DataFrame:
    """Replay a log of state writes as upserts keyed by exact consumer name.

    Writes with a null watermark failed and are ignored. The surviving write
    per name has the largest ``updated_at_ms``, then the larger watermark.
    """
    ok = updates.where(F.col("last_ingestion_ts_ms").isNotNull())
    last = F.max(F.struct("updated_at_ms", "last_ingestion_ts_ms")).alias("w")
    return ok.groupBy("pipeline_name").agg(last).select(
        "pipeline_name", F.col("w.last_ingestion_ts_ms").alias("last_ingestion_ts_ms"), F.col("w.updated_at_ms").alias("updated_at_ms")
    )


def upsert(target: DataFrame, source: DataFrame, key: str = "pipeline_name") -> DataFrame:
    """Replace matched rows with the source's and insert new keys.

    The source must hold each key once; a repeated key is a caller error.
    """
    return target.join(source.select(key), key, "left_anti").unionByName(source.select(*target.columns))


def insert_if_absent(target: DataFrame, source: DataFrame, key: str = "pipeline_name") -> DataFrame:
    """Insert source rows whose key the target lacks; existing rows stay untouched."""
    new = source.dropDuplicates([key]).join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def seed_rows(spark: SparkSession, names: Iterable[str], now_ms: int) -> DataFrame:
    """One state row per distinct name with watermark 0, stamped ``now_ms``."""
    rows = [(n, 0, now_ms) for n in dict.fromkeys(names)]
    return spark.createDataFrame(rows, STATE)


def read_watermark(spark: SparkSession, state: DataFrame, name: str) -> DataFrame:
    """Exactly one row: the consumer's watermark, 0 when it has none."""
    wanted = spark.createDataFrame([(name,)], "pipeline_name string")
    found = (
        state.where(F.col("pipeline_name") == F.lit(name))
        .groupBy("pipeline_name")
        .agg(F.max("last_ingestion_ts_ms").alias("wm"))
    )
    return wanted.join(found, "pipeline_name", "left").select(
        "pipeline_name", F.coalesce("wm", F.lit(0)).cast("long").alias("last_ingestion_ts_ms")
    )


def state_anomalies(updates: DataFrame) -> DataFrame:
    """Flag repeated writes, null watermarks and watermarks going backwards.

    Each occurrence gets the first issue that applies: 'repeat' for an extra
    copy of an identical row, 'null' for a null watermark, 'regression' when
    the watermark is below the largest earlier watermark of the same name
    (earlier meaning a strictly smaller ``updated_at_ms``).

    Copies are counted with a map-side combined aggregate first, so a row
    written many times is one row from then on; the extra copies come back as
    'repeat' rows. The running maximum is taken over days first and then within
    a day, so the writes of a busy consumer are spread over many tasks.
    """
    writes = updates.groupBy(*STATE_COLUMNS).agg(F.count("*").alias("copies"))
    writes = writes.withColumn("_day", F.floor(F.col("updated_at_ms") / DAY_MS))
    days = writes.groupBy("pipeline_name", "_day").agg(F.max("last_ingestion_ts_ms").alias("_top"))
    days_before = Window.partitionBy("pipeline_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("pipeline_name", "_day", F.max("_top").over(days_before).alias("_before"))
    in_day = Window.partitionBy("pipeline_name", "_day").orderBy("updated_at_ms").rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.greatest("_before", F.max("last_ingestion_ts_ms").over(in_day))
    judged = writes.join(days, ["pipeline_name", "_day"]).withColumn("_prev_max", earlier).withColumn(
        "_first",
        F.when(F.col("last_ingestion_ts_ms").isNull(), F.lit("null")).when(
            F.col("last_ingestion_ts_ms") < F.col("_prev_max"), F.lit("regression")
        ),
    )
    firsts = judged.where(F.col("_first").isNotNull()).select(*STATE_COLUMNS, F.col("_first").alias("issue"))
    repeats = judged.where(F.col("copies") > 1).select(
        *STATE_COLUMNS,
        F.explode(F.array_repeat(F.lit("repeat"), (F.col("copies") - 1).cast("int"))).alias("issue"),
    )
    return firsts.unionByName(repeats).select("pipeline_name", "updated_at_ms", "last_ingestion_ts_ms", "issue")
