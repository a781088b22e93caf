"""Learned bounds, forecasts and anomaly scores over the stored readings.

Each model is fitted with ordinary aggregates per station (or per station,
hour and season), so fitting is one map-side combined aggregation and scoring
is a join of the rows with a table whose size grows with stations only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import MISSING_SENTINEL, guarded_percent


def learned_value_bounds(
    stored: DataFrame, split_day: str = "2010-08-01", coverage_percent: int = 99, sentinel: int = MISSING_SENTINEL
) -> DataFrame:
    """Flag readings from ``split_day`` on that exceed the station's learned bound.

    The bound is the smallest training value v with at least ``coverage_percent``
    of the station's training values at most v (a discrete percentile). It is
    found exactly with integer arithmetic on per-(station, value) counts, so a
    station's work grows with its distinct values, not with its readings.
    """
    present = stored.where(F.col("value") != F.lit(sentinel))
    split = F.lit(dt.date.fromisoformat(split_day))
    counts = present.where(F.col("event_date") < split).groupBy("station", "value").agg(F.count("*").alias("n"))
    by_value = Window.partitionBy("station").orderBy("value")
    ranked = counts.select(
        "station",
        "value",
        F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(Window.partitionBy("station")).alias("total"),
    )
    bounds = (
        ranked.where(F.col("cum") * 100 >= F.col("total") * coverage_percent)
        .groupBy("station")
        .agg(F.min("value").alias("bound"))
    )
    scored = present.where(F.col("event_date") >= split).join(bounds, "station")
    return scored.where(F.col("value") > F.col("bound")).select("station", "eventtime", "value", "bound")


def station_missing_forecast(stored: DataFrame, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Forecast each station's missing % for the month after its last month.

    Per station, a least-squares line through its monthly missing % is read off
    one month ahead and clipped to [0, 100]. Of all lines that fit a single
    month, the flat one is taken. Also reports the history length, last month's
    % and the slope.
    """
    monthly = (
        stored.groupBy("station", F.trunc("event_date", "month").alias("month"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("value") == F.lit(sentinel)).alias("m"))
        .withColumn("pct", guarded_percent("m", "n"))
        .withColumn("x", (F.year("month") * 12 + F.month("month")).cast("double"))
    )
    fit = monthly.groupBy("station").agg(
        F.count("*").alias("months_of_history"),
        F.avg("pct").alias("mean_pct"),
        F.avg("x").alias("mean_x"),
        F.coalesce(F.regr_slope("pct", "x"), F.lit(0.0)).alias("slope"),
        F.max(F.struct("x", "month", "pct")).alias("last"),
    )
    ahead = F.col("mean_pct") + F.col("slope") * (F.col("last.x") + 1 - F.col("mean_x"))
    return fit.select(
        "station",
        F.add_months(F.col("last.month"), 1).alias("forecast_month"),
        F.col("months_of_history").cast("int").alias("months_of_history"),
        F.col("last.pct").alias("last_month_pct"),
        F.col("slope").alias("slope_pct_per_month"),
        F.least(F.greatest(ahead, F.lit(0.0)), F.lit(100.0)).alias("forecast_missing_pct"),
    )


def season(c: str = "eventtime") -> F.Column:
    """Meteorological season of a timestamp: DJF, MAM, JJA or SON."""
    m = F.month(c)
    return (
        F.when(m.isin(12, 1, 2), F.lit("DJF"))
        .when(m.isin(3, 4, 5), F.lit("MAM"))
        .when(m.isin(6, 7, 8), F.lit("JJA"))
        .otherwise(F.lit("SON"))
    )


def reading_anomaly_scores(stored: DataFrame, prior_rows: int = 8, sentinel: int = MISSING_SENTINEL) -> DataFrame:
    """Score each stored reading against its station's usual readings at that hour and season.

    The score is the distance from the usual mean in usual standard deviations;
    higher is more unusual. The usual readings are those of (station, hour,
    season) and, counted as ``prior_rows`` more, those of the whole station, so
    a small group leans on the station. One unit of variance is added, as
    readings are whole numbers. Only sentinel readings have no score.
    """
    rows = stored.withColumn("hour", F.hour("eventtime")).withColumn("season", season())
    value = F.col("value").cast("double")
    sums = [F.count("*").alias("profile_rows"), F.sum(value).alias("s1"), F.sum(value * value).alias("s2")]
    profile = rows.where(F.col("value") != F.lit(sentinel)).groupBy("station", "hour", "season").agg(*sums)
    n = F.sum("profile_rows")
    station = profile.groupBy("station").agg((F.sum("s1") / n).alias("m1"), (F.sum("s2") / n).alias("m2"))
    weight = F.col("profile_rows") + F.lit(prior_rows)
    usual = profile.join(station, "station").select(
        "station", "hour", "season", "profile_rows",
        ((F.col("s1") + prior_rows * F.col("m1")) / weight).alias("profile_mean"),
        ((F.col("s2") + prior_rows * F.col("m2")) / weight).alias("square"),
    )
    variance = F.greatest(F.col("square") - F.col("profile_mean") * F.col("profile_mean"), F.lit(0.0)) + 1
    usual = usual.withColumn("profile_std", F.sqrt(variance)).drop("square")
    score = F.when(F.col("value") != F.lit(sentinel), F.abs(F.col("value") - F.col("profile_mean")) / F.col("profile_std"))
    return rows.join(usual, ["station", "hour", "season"], "left").select(
        "dataset", "station", "datatype", "eventtime", "value", "hour", "season", "profile_rows", "profile_mean", "profile_std", score.alias("score")
    )
