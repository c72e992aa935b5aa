"""Tables between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from railtally.session import run_folder, ship_package

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_end_with_the_query(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside free their shuffle files at once, not when Python forgets them."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


class Steps:
    """Writes each step of one run as Parquet and reads it back.

    A written step cuts the lineage, so losing an executor later repeats one
    step and not the whole job; its shuffle files are freed once it is written.
    """

    def __init__(self, spark: SparkSession, name: str):
        ship_package(spark)
        self._spark, self._folder, self._count, self._paths = spark, run_folder(spark, name), 0, {}

    def store(self, step: DataFrame, *partition_by: str, compression: str = "snappy") -> DataFrame:
        self._count += 1
        path = f"{self._folder}/{self._count}"
        with shuffle_files_end_with_the_query(self._spark):
            step.write.partitionBy(*partition_by).parquet(path, compression=compression)
        stored = self._spark.read.schema(step.schema).parquet(path)
        self._paths[stored] = path
        return stored

    def remove(self, stored: DataFrame, partition: str) -> None:
        """Delete one partition, such as ``kind=words``, of a table that this run stored and needs no more."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._paths[stored]}/{partition}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
