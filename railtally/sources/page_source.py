"""Tables fetched page by page from a remote source, as a Spark data source.

What talks to the source is a ``PageClient``, which can be swapped: an HTTP client, a folder
of stored pages, a stub in a test. Spark asks it once for the number of rows and then fetches
the pages as separate tasks, so a lost executor repeats only its own pages. A limit is known
before anything is fetched, so only the pages that it needs are asked for.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from railtally import schemas
from railtally.functions.dates import parse_date
from railtally.session import ship_package

#: Data rows of one page.
PAGE_ROWS = 1_000_000
#: Rows handed to Spark at once.
BATCH_ROWS = 10_000


class PageClient(ABC):
    """Access to one remote table. Clients are sent to the tasks, so they must be picklable."""

    @abstractmethod
    def count(self) -> int:
        """The table's number of data rows."""

    @abstractmethod
    def fetch(self, offset: int, limit: int) -> Iterable[Sequence[str | None]]:
        """A header row, then up to ``limit`` rows from ``offset`` on, in an order that never changes."""


class _Page(InputPartition):
    def __init__(self, offset: int, limit: int):
        super().__init__((offset, limit))
        self.offset, self.limit = offset, limit


class _PageReader(DataSourceReader):
    def __init__(self, client: PageClient, columns: Sequence[str], page_rows: int, n: int | None):
        self.client, self.columns, self.page_rows, self.n = client, columns, page_rows, n

    def partitions(self) -> Sequence[InputPartition]:
        total = self.client.count()
        total = total if self.n is None else min(total, max(self.n, 0))
        return [_Page(start, min(self.page_rows, total - start)) for start in range(0, total, self.page_rows)]

    def read(self, partition: _Page | None) -> Iterator[pa.RecordBatch]:
        # Spark reads a source without pages as one task without a partition.
        if partition is None:
            return
        rows = iter(self.client.fetch(partition.offset, partition.limit))
        names = [str(name).lower() for name in next(rows)]
        places = [names.index(column) if column in names else None for column in self.columns]
        rows = islice(rows, partition.limit)
        while batch := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([(row[k] or None) if k is not None and k < len(row) else None for row in batch], pa.string())
                 for k in places], list(self.columns))


def read_pages(spark: SparkSession, client: PageClient, columns: Sequence[str], page_rows: int = PAGE_ROWS,
               n: int | str | float | None = None) -> DataFrame:
    """The source's data rows as text columns, bound by header name ignoring case; at most ``n`` of them if given.

    An empty field, or one that a row or the header lacks, is null. Header rows never come out.
    """
    limit = None if n is None else int(n)

    class PagedTable(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_table"

        def schema(self) -> T.StructType:
            return T.StructType([T.StructField(column, T.StringType()) for column in columns])

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _PageReader(client, columns, page_rows, limit)

    ship_package(spark)
    spark.dataSource.register(PagedTable)
    return spark.read.format("paged_table").load()


def read_ridership(spark: SparkSession, client: PageClient, page_rows: int = PAGE_ROWS, n: int | str | float | None = None) -> DataFrame:
    """The ridership history, typed: dates in any of their layouts, text as sent."""
    rows = read_pages(spark, client, schemas.TYPED_RIDES.fieldNames(), page_rows, n)
    return rows.select([
        (parse_date(F.col(field.name)) if field.name == "date" else F.col(field.name).cast(field.dataType)).alias(field.name)
        for field in schemas.TYPED_RIDES.fields])
