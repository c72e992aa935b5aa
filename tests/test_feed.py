"""Feed pages built by hand; station names and counts are made up for the tests."""

import datetime as dt

import pytest

from railtally import schemas
from railtally.sources import feed

HEADER = ["station_id", "stationname", "date", "daytype", "rides"]
T1 = dt.datetime(2021, 8, 2, 6, 0)
T2 = dt.datetime(2021, 8, 9, 6, 0)


def page_rows(fetch_id, at, pages, resource="q7rd-2xkd", header=HEADER):
    rows = []
    for page_no, data in enumerate(pages):
        rows.append((fetch_id, resource, at, page_no, 0, list(header)))
        for i, fields in enumerate(data, start=1):
            rows.append((fetch_id, resource, at, page_no, i, list(fields)))
    return rows


@pytest.fixture()
def pages(spark):
    rows = page_rows(1, T1, [
        [["1", "A", "07/20/2021", "W", "10"], ["2", "B", "07/20/2021", "W", ""]],
        [["1", "stationname", "07/21/2021", "W", "5"],          # matches header in one field
         ["x1", "A", "07/21/2021", "W", "5"], ["1", "A", "09/31/2021", "W", "5"],
         ["1", "A", "07/22/2021", "W", "1,000"], ["1", "A", "07/22/2021", "W"]],
    ])
    rows += rows[2:4]                                             # a re-sent page's rows
    rows += page_rows(2, T2, [[["1", "A", "07/20/2021", "W", "12"],
                               ["3", "C", "07/21/2021", "", "7"]]])
    rows += page_rows(3, T1 + dt.timedelta(days=1), [[]])        # headers only
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_paged_scan_drops_headers_and_resent_copies(pages):
    got = sorted((r.fetch_id, r.page_no, r.row_no) for r in feed.paged_scan(pages).collect())
    assert got == [(1, 0, 1), (1, 0, 2), (1, 1, 1), (1, 1, 2), (1, 1, 3), (1, 1, 4),
                   (1, 1, 5), (2, 0, 1), (2, 0, 2)]


@pytest.mark.parametrize("n, expected", [(1, 1), (10, 2), (100, 2), ("1", 1), (0, 0)])
def test_paged_scan_limit(pages, n, expected):
    rows = feed.paged_scan_limit(pages, n=n).collect()
    assert len(rows) == expected
    assert all(r.fetch_id == 2 for r in rows)


def test_headers_only_fetch_contributes_nothing(spark, pages):
    assert [r.fetch_id for r in feed.newest_fetch(pages, "q7rd-2xkd").collect()] == [2]
    only = pages.where(pages.fetch_id == 3)
    assert feed.paged_scan(only).count() == 0
    assert feed.paged_scan_limit(only, n=5).count() == 0


def test_validation_reasons(pages):
    reasons = {(r.page_no, r.row_no): r.reason for r in feed.feed_quarantine(pages).collect()
               if r.fetch_id == 1}
    assert reasons == {(1, 2): "station_id", (1, 3): "date", (1, 4): "rides",
                       (1, 5): "field_count"}
    valid = {(r.fetch_id, r.row_no): r for r in feed.fetch_ridership(pages).collect()}
    assert valid[(1, 2)].rides is None
    assert valid[(2, 2)].daytype is None


def test_tabulate_follows_header_names(spark):
    header = [h.upper() for h in reversed(HEADER)]
    rows = page_rows(7, T1, [[["4", "W", "07/20/2021", "Z", "9"], ["4", "W"]]], header=header)
    t = {r.row_no: r for r in feed.tabulate_ridership(
        spark.createDataFrame(rows, schemas.FEED_PAGES)).collect()}
    assert (t[1].rides, t[1].station_id, t[1].date) == ("4", "9", "07/20/2021")
    assert t[2].daytype == "W" and t[2].date is None and t[2].station_id is None


def test_fetch_summary_laws(pages):
    rows = {r.fetch_id: r for r in feed.fetch_summary(pages).collect()}
    one = rows[1]
    assert (one.n_pages, one.n_stored, one.n_resent, one.n_header) == (2, 11, 2, 2)
    assert one.n_data == 7 and one.n_valid == 3 and one.n_quarantined == 4
    for r in rows.values():
        assert r.n_stored == r.n_resent + r.n_header + r.n_data
        assert r.n_valid + r.n_quarantined == r.n_data
    assert rows[3].n_data == 0


def test_stops_refresh_casts_and_quarantines(spark):
    cols = [c.upper() for c in schemas.STOPS.fieldNames()]
    good = ["11", "N", "A (N)", "A", "A (Red)", "1", "true", "true", "false", "", "false",
            "false", "false", "false", "false", "false", ""]
    bad = list(good)
    bad[6] = "yes"
    rows = page_rows(9, T1, [[good, bad, good]], resource="m4st-9pwe", header=cols)
    out = feed.stops_refresh(spark.createDataFrame(rows, schemas.FEED_PAGES)).collect()
    assert len(out) == 2
    assert out[0].ada is True and out[0].g is None and out[0].location is None


def _typed(spark, rows):
    return spark.createDataFrame(
        [(fetch, 0, n, dt.datetime(2021, 9, fetch), station, "A", day and dt.date(2021, 8, day), "W", rides)
         for n, (fetch, station, day, rides) in enumerate(rows)],
        "fetch_id bigint, page_no int, row_no int, fetched_at timestamp, station_id bigint, stationname string, date date,"
        " daytype string, rides bigint")


def test_each_field_is_looked_up_once_for_a_row(pages, capsys):
    feed.fetch_ridership(pages).explain()
    # A lookup mentions the position three times.
    assert 0 < capsys.readouterr().out.count("array_position") <= 3 * 5
