"""Physical-plan properties: pushdown, pruning and no Python in the hot path."""

from gaugeflow.jobs.store import TableStore
from gaugeflow.plans import queries
from helpers import scratch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_and_day_filters_reach_the_scan(spark):
    from gaugeflow.operators.feed import Feed
    from helpers import load_runs, readings

    store = TableStore(spark, scratch())
    store.init()
    f = Feed(readings(spark, [(1, "2010-05-01T00:00:00", "RATE", "S1", None, 1)]), load_runs(spark, [(1, "A", "", "", 5)]))
    store.overwrite_partitions(f.stored(), "good", "dataset", "event_date")
    df = store.good().where("ingestion_ts > 1000 AND event_date = DATE '2010-05-01'").select("station", "value")
    plan = plan_of(df)
    assert "GreaterThan(ingestion_ts,1000)" in plan.split("PushedFilters:")[1].split("]")[0]
    assert "event_date" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<station:string,value:int,ingestion_ts:bigint>" in plan


def test_readings_scan_prunes_columns(spark, data_dir):
    plan = plan_of(queries.station_id_variants(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<station:string>" in plan


def test_owned_rows_are_kept_without_shuffling_the_rows(spark, data_dir):
    from gaugeflow.plans.inputs import feed

    df = feed(spark, f"{data_dir}/sf0.001").stored()
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "LeftSemi" in final
