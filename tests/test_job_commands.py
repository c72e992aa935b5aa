"""The jobs as commands, forecasts against naive ones, and quick looks at the newest fetch."""

import pytest
from pyspark.sql import functions as F

from railtally import datasets, jobs
from railtally.plans import backtest
from railtally.session import run_folder
from railtally.sources import feed
from railtally.sources.tables import read_feed_pages, table_path
from railtally.sources.versions import read_version
from tests.conftest import assert_same_rows, spark_rows


def _mean_error(rows, forecast):
    return rows.agg(F.avg(F.abs(F.col("actual") - F.col(forecast)))).first()[0]


def test_each_job_runs_alone_and_replaces_its_tables(spark, sf0001):
    out = run_folder(spark, "test-commands")
    rides, pages = table_path(sf0001, "station_rides"), table_path(sf0001, "feed_pages")
    jobs.main(["ingest", "--ridership", rides, "--feed", pages, "--output", out])
    ridership = spark_rows(read_version(spark, f"{out}/ridership"))
    jobs.main(["ingest", "--ridership", f"{out}/ridership", "--feed", pages, "--output", out])
    assert_same_rows(read_version(spark, f"{out}/ridership"), ridership)
    jobs.main(["preprocess", "--ridership", f"{out}/ridership", "--stops", f"{out}/stops", "--output", f"{out}/processed"])
    jobs.main(["fit", "--processed", f"{out}/processed", "--output", f"{out}/model"])
    jobs.main(["predict", "--processed", f"{out}/processed", "--model", f"{out}/model", "--output", f"{out}/predictions"])

    got = read_version(spark, f"{out}/predictions")
    assert got.count() == got.select("line", "date").distinct().count() > 0
    assert got.where("not (lower <= pred_mean and pred_mean <= upper)").count() == 0
    week_before = got.select("line", F.date_add("date", 7).alias("date"), F.col("actual").alias("naive"))
    held_out = got.where("date >= '2019-01-01'").join(week_before, ["line", "date"])
    assert _mean_error(held_out, "pred_mean") <= 2 * _mean_error(held_out, "naive")


def test_backtest_knows_only_the_past(spark, sf0001):
    _, processed, model = datasets._fitted(spark, sf0001)
    rows = backtest.rolling_backtest(processed, model).cache()
    assert rows.count() == rows.select("line", "origin", "date").distinct().count() > 0
    assert rows.where("datediff(date, origin) + 1 <> horizon or horizon not between 1 and 28").count() == 0
    assert _mean_error(rows, "pred_mean") <= 1.5 * _mean_error(rows, "naive")

    changed = processed.withColumn("rides", F.when(F.col("date") >= "2019-06-01", 5 * F.col("rides")).otherwise(F.col("rides")))
    known = ["line", "origin", "date", "naive", "pred_mean", "lower", "upper"]
    until_june = F.col("origin") <= "2019-06-01"
    assert_same_rows(backtest.rolling_backtest(changed, model).where(until_june).select(*known),
                     spark_rows(rows.where(until_june).select(*known)))


@pytest.mark.parametrize("n", [0, 1, "10", 100])
def test_quick_look_at_the_newest_fetch(spark, sf0001, n):
    pages = read_feed_pages(spark, sf0001)
    rides, stops = feed.ridership_limit(pages, n=n), feed.stops_limit(pages, n=n)
    assert rides.columns == list(feed.RIDERSHIP_COLUMNS) and stops.columns == list(feed.STOP_COLUMNS)
    assert 0 <= rides.count() <= int(n) and 0 <= stops.count() <= int(n)
    if n == 1:
        assert rides.count() == stops.count() == 1
