"""Typed access to the stored tables.

Columns are matched by name ignoring case and cast once, at the source, to the
declared schema, so every operator downstream sees one flat, typed layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtally import schemas
from railtally.functions.checks import require_columns


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by case-insensitive name and cast them."""
    require_columns(df, schema.fieldNames())
    by_lower = {c.lower(): c for c in df.columns}
    return df.select([
        F.col(f"`{by_lower[field.name.lower()]}`").cast(field.dataType).alias(field.name)
        for field in schema.fields
    ])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` as stored, without conforming its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_station_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day ride counts with date still as text."""
    return conform(read_raw(spark, data_dir, "station_rides"), schemas.STATION_RIDES)


def read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list, one row per platform direction."""
    return conform(read_raw(spark, data_dir, "stops"), schemas.STOPS)


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the paged open-data feed."""
    return conform(read_raw(spark, data_dir, "feed_pages"), schemas.FEED_PAGES)
