from pyspark.sql import Row

from railtally.operators import stops as ops
from tests.fixtures import STATION, stop_rows, stops_df


def test_clean_stops_columns_and_repairs(spark):
    raw = stops_df(spark).toDF(*[c.upper() for c in stops_df(spark).columns])
    clean = ops.clean_stops(raw)
    assert clean.columns == [
        "stop_id", "direction_id", "stop_name", "station_name", "station_descriptive_name",
        "map_id", "ada", "red", "blue", "green", "brown", "purple", "purple_express", "yellow",
        "pink", "orange", "location"]
    kind0 = clean.where(clean.map_id == STATION).collect()
    assert {r.station_name for r in kind0} == {"Dan Ryan"}
    assert {r.station_descriptive_name for r in kind0} == {"Dan Ryan (Red Line)"}
    assert clean.count() == len(stop_rows())


def test_space_repair_is_one_pass_and_null_flags_are_false(spark):
    row = list(stop_rows()[0])
    row[4] = "A   B"           # three spaces become two
    row[7] = None              # null red flag
    clean = ops.clean_stops(stops_df(spark, [tuple(row)])).collect()[0]
    assert clean.station_descriptive_name == "A  B"
    assert clean.red is False


def test_station_flags_mask_express_per_stop(spark):
    flags = {r.map_id: r for r in ops.station_flags(ops.clean_stops(stops_df(spark))).collect()}
    assert not flags[STATION + 2].purple_express          # local purple stops
    assert flags[STATION + 7].purple and flags[STATION + 7].purple_express
    assert flags[STATION + 4].purple_express              # no purple flag at that stop
    assert not any(flags[STATION + 8][c] for c in ("red", "blue", "purple"))
    assert len(flags) == 9


def test_station_lines_bridge(spark):
    bridge = ops.station_lines(ops.clean_stops(stops_df(spark))).collect()
    by = {}
    for r in bridge:
        by.setdefault(r.map_id, set()).add(r.line)
        assert r.n_lines >= 1
    assert by[STATION + 4] == {"green", "brown", "purple_express", "pink", "orange"}
    assert STATION + 8 not in by
    n = {r.map_id: r.n_lines for r in bridge}
    assert n[STATION + 3] == 3 and n[STATION + 6] == 1
    assert len(bridge) == 18


def test_repeated_stop_rows_change_nothing(spark):
    rows = stop_rows()
    once = ops.station_lines(ops.clean_stops(stops_df(spark, rows))).collect()
    twice = ops.station_lines(ops.clean_stops(stops_df(spark, rows + rows[:5]))).collect()
    assert sorted(once) == sorted(twice)


def test_station_names_pick_least_pair_nulls_last(spark):
    rows = stop_rows()[:2]
    a, b = list(rows[0]), list(rows[1])
    a[3], b[3] = "ELMWOOD", "Elmwood"
    c = list(rows[1])
    c[3] = None
    names = ops.station_names(ops.clean_stops(stops_df(spark, [tuple(a), tuple(b), tuple(c)])))
    assert names.collect() == [Row(map_id=STATION, station_name="ELMWOOD",
                                   station_descriptive_name=a[4].replace("  ", " ").replace(
                                       "Ran Ryan", "Dan Ryan"))]


def test_station_line_counts(spark):
    counts = {r.map_id: (r.weekday_lines, r.offday_lines)
              for r in ops.station_line_counts(ops.clean_stops(stops_df(spark))).collect()}
    assert counts[STATION + 3] == (3, 2)
    assert counts[STATION + 4] == (5, 4)
    assert counts[STATION + 6] == (1, 0)
    assert counts[STATION + 5] == (3, 3)
    assert STATION + 8 not in counts
