"""Tables that are replaced whole by writing a new version beside the old one.

A version is a sub-folder of the table. Spark adds its ``_SUCCESS`` file when all rows
are committed; from then on it is the table, until a later one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_NAME = "version-{:010d}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _numbers(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all versions begun, complete or not."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []
    return sorted(int(name.removeprefix("version-")) for name in names if name.startswith("version-"))


def _new_version(spark: SparkSession, table: str) -> str:
    return f"{table}/{_NAME.format(max(_numbers(spark, table), default=0) + 1)}"


def write_version(rows: DataFrame, table: str, *partition_by: str) -> None:
    """Replace the table by ``rows``, which may be read from it. Older versions stay."""
    rows.write.partitionBy(*partition_by).parquet(_new_version(rows.sparkSession, table))


def read_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version."""
    for number in reversed(_numbers(spark, table)):
        path = f"{table}/{_NAME.format(number)}"
        if exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"no complete version of {table}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version at ``path``, or its plain Parquet files where it has no versions."""
    return read_version(spark, path) if _numbers(spark, path) else spark.read.parquet(path)


def replace(rows: DataFrame, table: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as the table's new version and return it read back."""
    write_version(rows, table, *partition_by)
    return read_version(rows.sparkSession, table)


class Retention:
    """Replaces a table again and again, and keeps only the newest ``keep`` of the versions it wrote.

    For a process that lives through many runs. It removes nothing but its own versions: those
    that were there before, or that other processes write, stay. While two or more are kept, a
    reader of the version before can finish during the next run.
    """

    def __init__(self, spark: SparkSession, table: str, keep: int = 3):
        if keep < 1:
            raise ValueError("at least one version must stay")
        self._spark, self._table, self._keep = spark, table, keep
        self._own: list[str] = []

    def kept(self) -> list[str]:
        """The complete versions that this process wrote and kept, oldest first."""
        return [path for path in self._own if exists(self._spark, f"{path}/_SUCCESS")]

    def replace(self, rows: DataFrame, *partition_by: str) -> str:
        """Write ``rows`` as the new version, then remove what is not kept; return the version's path."""
        path = _new_version(self._spark, self._table)
        self._own.append(path)
        rows.write.partitionBy(*partition_by).parquet(path)
        kept = self.kept()[-self._keep:]
        for old in self._own:
            if old not in kept:
                self._remove(old)
        self._own = kept
        return path

    def _remove(self, version: str) -> None:
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = hadoop(version).getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        # First its mark: a removal that stops halfway must not leave a version that counts.
        files.delete(hadoop(f"{version}/_SUCCESS"), False)
        files.delete(hadoop(version), True)
