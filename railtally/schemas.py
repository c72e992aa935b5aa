"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

from railtally.config import FLAG_TO_LINE, STOP_COLUMNS

STATION_RIDES = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("stationname", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("daytype", T.StringType()),
    T.StructField("rides", T.LongType()),
])

_STOP_TYPES = {
    "stop_id": T.LongType(),
    "map_id": T.LongType(),
    "ada": T.BooleanType(),
    **{flag: T.BooleanType() for flag in FLAG_TO_LINE},
}

STOPS = T.StructType([
    T.StructField(name, _STOP_TYPES.get(name, T.StringType())) for name in STOP_COLUMNS
])

FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("resource", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

# Ridership with parsed dates: the shape of the merged (upserted) table.
TYPED_RIDES = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("stationname", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daytype", T.StringType()),
    T.StructField("rides", T.LongType()),
])

LINE_DAYS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("daytype", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("rides", T.DoubleType()),
])

# Column order of the cleaned stop list: flag columns carry line names.
CLEAN_STOP_COLUMNS = tuple(FLAG_TO_LINE.get(c, c) for c in STOP_COLUMNS)
