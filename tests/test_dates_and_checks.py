import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railtally.functions.checks import MissingColumnsError, column_presence, require_columns
from railtally.functions.dates import parse_date, try_parse_date
from railtally.plans.preprocess import processed_rows
from tests.fixtures import example_rides, stops_df


def test_date_layouts(spark):
    texts = ["1/5/2019", "01/05/2019", "2019-01-05", "2019-01-05T00:00:00.000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2019, 1, 5)] * 4 + [None]


@pytest.mark.parametrize("text", ["02/30/2019", "09/31/2021", "1/5/19", " 1/5/2019",
                                  "2019-01-05T12:00:00.000", "N/A"])
def test_bad_dates_fail_or_null(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(try_parse_date(F.col("t")).alias("d")).collect()[0].d is None
    with pytest.raises(PySparkException):
        df.select(parse_date(F.col("t"))).collect()


def test_required_columns(spark):
    rides = example_rides(spark)
    assert column_presence(rides.toDF(*[c.upper() for c in rides.columns]),
                           ["station_id", "date", "daytype"]) == [
        ("station_id", True), ("date", True), ("daytype", True)]
    with pytest.raises(MissingColumnsError) as err:
        require_columns(rides.drop("date", "daytype"), ["station_id", "date", "daytype"])
    assert "date" in str(err.value) and "daytype" in str(err.value)


def test_preprocess_fails_before_work_naming_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="daytype"):
        processed_rows(example_rides(spark).drop("daytype"), stops_df(spark))
