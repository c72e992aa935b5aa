"""Jobs that write tables: output layout, reruns and round trips."""

import os

import pytest
from pyspark.sql import functions as F

from railtally import datasets
from railtally.plans import preprocess
from railtally.session import run_folder
from railtally.sources.tables import read_raw
from tests.conftest import assert_same_rows, spark_rows
from tests.fixtures import example_rides, stops_df


def test_preprocess_writes_dataset_partitions_and_replaces_output(spark):
    out = run_folder(spark, "test-processed")
    first = preprocess.run(spark, example_rides(spark), stops_df(spark), out)
    assert {r.dataset for r in first.collect()} == {"train", "validation"}
    path = os.path.join(out.replace("file:", ""), "version-0000000001")
    assert sorted(p for p in os.listdir(path) if p.startswith("dataset=")) == [
        "dataset=train", "dataset=validation"]
    only_train = example_rides(spark).where(F.col("date") == "12/31/2018")
    second = preprocess.run(spark, only_train, stops_df(spark), out)
    assert {r.dataset for r in second.collect()} == {"train"}


def test_required_columns_check_dataset(spark, sf0001):
    got = {r.column: r.present for r in datasets.required_columns_check(spark, sf0001).collect()}
    assert got == {"station_id": True, "date": True, "daytype": True}


def test_parse_dates_dataset_covers_every_text(spark, sf0001):
    dates = datasets.parse_dates(spark, sf0001)
    n_texts = (read_raw(spark, sf0001, "station_rides").select("date")
               .where(F.col("date").isNotNull()).distinct().count())
    assert dates.count() == n_texts
    assert dates.where(F.col("date").isNull()).count() == 0


def test_flagship_plan_shape(spark, sf0001):
    plan = datasets.line_daily_ridership(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "EvalPython" not in plan and "SortMergeJoin" not in plan
    explained = datasets.line_daily_ridership(spark, sf0001)
    text = explained._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(date), IsNotNull(daytype)" in text


@pytest.mark.parametrize("name", ["fit_job", "future_forecast", "station_series_fit"])
def test_model_jobs_produce_rows(spark, sf0001, name):
    rows = getattr(datasets, name)(spark, sf0001).collect()
    assert rows
    if name == "fit_job":
        assert len({(r.q_level, r.rho) for r in rows}) == 1
        assert all(0 < r.rho < 1 and r.sd > 0 for r in rows)
    if name == "future_forecast":
        assert {r.horizon for r in rows} == set(range(1, 29))


def test_predict_job_reload_predicts_same(spark, sf0001):
    a = datasets.predict_job(spark, sf0001)
    b = datasets.predict_job(spark, sf0001)
    assert_same_rows(spark_rows(a), spark_rows(b))
    assert a.where(F.col("actual").isNull()).count() == 0


def test_training_read_prunes_validation_partition(spark):
    out = run_folder(spark, "test-pruning")
    processed = preprocess.run(spark, example_rides(spark), stops_df(spark), out)
    train = processed.where(F.col("dataset") == "train")
    plan = train._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dataset" in plan
    assert {r.dataset for r in train.collect()} == {"train"}


def test_station_validation_accuracy_is_held_out(spark, sf0001):
    rows = datasets.station_validation_accuracy(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert 0 < r.n <= 365
        assert 0.0 <= r.coverage <= 1.0 and r.mae >= 0 and r.rmse >= r.mae
