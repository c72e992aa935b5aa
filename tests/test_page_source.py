"""Fetching in pages from a made-up source that counts its requests."""

import glob

import pytest
from railtally.sources.page_source import PageClient, _Page, _PageReader, read_pages, read_ridership
from tests.conftest import spark_rows


class Counted(PageClient):
    """Twenty-three ridership rows, two of them equal; every request leaves a file behind."""

    header = ["RIDES", "Station_ID", "stationname", "date", "daytype"]

    def __init__(self, folder):
        self.folder = str(folder)
        self.rows = [[str(k), str(40000 + k), " Main ", "01/02/2018", "W"] for k in range(20)]
        self.rows += [["", "40001", "rides", "2018-01-03T00:00:00.000", ""]] * 2 + [["7", "40002", "Short"]]

    def count(self):
        return len(self.rows)

    def fetch(self, offset, limit):
        with open(f"{self.folder}/{offset}-{limit}", "a", encoding="utf-8") as log:
            log.write("x")
        return [self.header, *self.rows[offset:offset + limit]]

    def requests(self):
        return sorted(tuple(map(int, path.rsplit("/", 1)[1].split("-"))) for path in glob.glob(f"{self.folder}/*"))


def test_every_row_comes_once_whatever_the_page_size(spark, tmp_path):
    results = []
    for size in (5, 23, 1000):
        rows = read_ridership(spark, Counted(tmp_path), page_rows=size)
        assert rows.dtypes == [("station_id", "bigint"), ("stationname", "string"), ("date", "date"), ("daytype", "string"), ("rides", "bigint")]
        results.append(sorted(map(str, spark_rows(rows)[1])))
    assert results[0] == results[1] == results[2] and len(results[0]) == 23
    assert results[0].count("(40001, 'rides', datetime.date(2018, 1, 3), None, None)") == 2
    assert "(40002, 'Short', None, None, 7)" in results[0]


@pytest.mark.parametrize("n, asked", [(10, [(0, 10)]), ("12", [(0, 10), (10, 2)]), (0, []), (99, [(0, 10), (10, 10), (20, 3)])])
def test_a_limit_asks_for_the_pages_it_needs(spark, tmp_path, n, asked):
    client = Counted(tmp_path)
    assert len(read_pages(spark, client, ["rides"], page_rows=10, n=n).collect()) == min(int(n), 23)
    assert client.requests() == asked


def test_pages_reach_spark_as_columns(tmp_path):
    pages = list(_PageReader(Counted(tmp_path), ["rides", "daytype"], 23, None).read(_Page(0, 23)))
    assert [page.num_rows for page in pages] == [23]
    assert pages[0].column(0).to_pylist()[-4:] == ["19", None, None, "7"]
    assert pages[0].column(1).to_pylist()[-4:] == ["W", None, None, None]
