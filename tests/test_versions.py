"""Retention of table versions across runs, stopped ones among them."""

import pytest
from pyspark.sql import functions as F

from railtally.sources import versions


def test_ten_runs_leave_three_versions_and_a_reader_of_the_one_before(spark, tmp_path):
    table = f"{tmp_path}/table"
    versions.write_version(spark.range(1), table)
    retention = versions.Retention(spark, table, keep=3)
    for run in range(2, 12):
        before = versions.read_version(spark, table)
        retention.replace(spark.range(run))
        assert before.count() == run - 1
    assert [spark.read.parquet(path).count() for path in retention.kept()] == [9, 10, 11]
    # Versions that another process wrote are not its to remove.
    assert len(versions._numbers(spark, table)) == 4
    assert versions.read_version(spark, table).count() == 11


def test_a_stopped_run_leaves_nothing_that_counts(spark, tmp_path):
    table = f"{tmp_path}/table"
    retention = versions.Retention(spark, table, keep=2)
    retention.replace(spark.range(3))
    with pytest.raises(Exception, match="made up"):
        retention.replace(spark.range(4).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id")))
    assert versions.read_version(spark, table).count() == 3
    retention.replace(spark.range(5))
    assert len(versions._numbers(spark, table)) == 2 == len(retention.kept())
    assert versions.read_version(spark, table).count() == 5
