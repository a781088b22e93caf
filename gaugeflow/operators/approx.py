"""Approximate answers with stated error bounds, computed from mergeable sketches.

Each estimate is built from a sketch that Spark combines map-side and merges
after the shuffle, so memory per group stays bounded however hot a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import MISSING_SENTINEL


def approx_distinct_stations_by_day(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day, a HyperLogLog++ estimate of distinct stations.

    With relative standard deviation ``rsd`` = 1%, a 5% relative error is a
    five-sigma event.
    """
    return stored.groupBy("event_date").agg(
        F.approx_count_distinct("station", rsd).cast("double").alias("est_stations")
    )


def approx_value_quantiles(
    stored: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
    sentinel: int = MISSING_SENTINEL,
) -> DataFrame:
    """Per station, approximate quantiles of the non-missing readings.

    ``percentile_approx`` with accuracy A has a rank error of at most n / A,
    i.e. 0.01% of n for the default, well inside a 1% rank tolerance.
    """
    present = stored.where(F.col("value") != F.lit(sentinel))
    qs = F.percentile_approx("value", list(quantiles), accuracy)
    out = present.groupBy("station").agg(qs.alias("q"))
    return out.select("station", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_top_missing_stations(
    stored: DataFrame,
    report_share: float = 0.0075,
    max_tracked: int = 65_536,
    sentinel: int = MISSING_SENTINEL,
) -> DataFrame:
    """Stations holding a large share of all missing readings, with estimated counts.

    A frequent-items sketch tracking ``max_tracked`` items estimates every
    count within about 3.5 / max_tracked of the total (0.005% by default).
    Stations whose estimate reaches ``report_share`` of the total are reported:
    with that error, every station above 1% is found and none below 0.5% is.
    """
    missing = stored.where(F.col("value") == F.lit(sentinel)).select("station")
    sketch = missing.agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k(station, {max_tracked}, {max_tracked})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("total") * F.lit(report_share)).select(
        F.col("t.item").alias("station"), F.col("t.count").cast("long").alias("est_missing")
    )


def sampled_missing_pct(
    stored: DataFrame, fraction: float = 0.01, seed: int = 20101231, sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Per dataset, the missing % of a Bernoulli sample of the stored rows.

    Every row is kept independently with probability ``fraction``; the sample
    is drawn inside each task, so nothing but the per-dataset counts moves.
    """
    sample = stored.select("dataset", "value").sample(withReplacement=False, fraction=fraction, seed=seed)
    datasets = stored.select("dataset").distinct()
    counts = sample.groupBy("dataset").agg(
        F.count("*").alias("sample_rows"), F.count_if(F.col("value") == F.lit(sentinel)).alias("m")
    )
    return (
        datasets.join(counts, "dataset", "left")
        .select(
            "dataset",
            F.coalesce(F.col("sample_rows"), F.lit(0)).cast("long").alias("sample_rows"),
            F.try_divide(F.col("m").cast("double") * F.lit(100.0), F.col("sample_rows")).alias("est_missing_pct"),
        )
    )
