"""Session settings that keep a task's share bounded."""

from gaugeflow.session import configure


def test_a_task_reads_a_bounded_share_of_small_rows(spark):
    # Readings take about 3 bytes each in Parquet, so this many bytes are some five million rows.
    assert configure(spark).conf.get("spark.sql.files.maxPartitionBytes") == str(16 * 1024 * 1024)
