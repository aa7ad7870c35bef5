"""Station log jobs against reference SQL, plus the small hand-made station log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.operators.neighbours import ordered_neighbours
from logweave.plans import cells
from tests.oracle import assert_same, duck, rows_of_sql

EXACT = [
    (cells.run_parse_cell_log, cells.CELL_EVENTS_SQL,
     ["user", "time_packed", "event_time", "station", "flag", "is_entry"]),
    (cells.run_station_dwell, cells.STATION_DWELL_SQL,
     ["user", "station", "dwell_seconds", "entries", "exits", "balanced"]),
    (cells.run_top_stations, cells.TOP_STATIONS_SQL, ["user", "station", "dwell_seconds", "rank"]),
    (cells.run_top_stations_packed, cells.TOP_STATIONS_PACKED_SQL,
     ["user", "station", "dwell_packed", "rank"]),
    (cells.run_station_visits, cells.STATION_VISITS_SQL,
     ["user", "station", "entered", "left", "seconds"]),
    (cells.run_station_moves, cells.STATION_MOVES_SQL, ["from_station", "to_station", "moves", "users", "share"]),
    (cells.run_station_peak_users, cells.STATION_PEAK_USERS_SQL,
     ["station", "day", "peak_users", "peak_at"]),
    (cells.run_unpaired_station_events, cells.UNPAIRED_STATION_EVENTS_SQL,
     ["user", "station", "event_time", "flag", "is_entry"]),
    (cells.run_station_user_counts, cells.STATION_USER_COUNTS_SQL,
     ["station", "users", "events", "entries"]),
    (cells.run_ingest_cell_log, cells.INGESTED_CELL_EVENTS_SQL,
     ["user", "event_time", "day", "station", "flag", "is_entry"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql,cols", EXACT, ids=[e[0].__name__ for e in EXACT])
def test_matches_sql(spark, request, which, run, sql, cols):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql, cols)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rejects_account_for_every_line(spark, request, which):
    folder = request.getfixturevalue(which)
    rejects = cells.run_cell_log_rejects(spark, folder)
    assert rejects.columns == ["line", "reason"]
    assert rejects.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    assert_same(rejects.select("line"), duck(folder), cells.CELL_REJECTS_SQL)
    total = spark.read.parquet(f"{folder}/cell_log.parquet").count()
    assert rejects.count() + cells.run_parse_cell_log(spark, folder).count() == total


def test_approx_station_users_within_error(spark, sf001):
    got = {(r.station, r.day): r.users_estimate
           for r in cells.run_approx_station_users(spark, sf001).collect()}
    want = {(s, d): n for s, d, n in rows_of_sql(duck(sf001), cells.STATION_USERS_BY_DAY_SQL)}
    assert set(got) == {(s, __import__("datetime").date.fromisoformat(d)) for s, d in want}
    for (s, d), n in want.items():
        est = got[(s, __import__("datetime").date.fromisoformat(d))]
        assert abs(est - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_visit_quantiles_are_real_values_near_rank(spark, sf001):
    import math
    visits = cells.run_station_visits(spark, sf001)
    by_station = {}
    for r in visits.select("station", "seconds").collect():
        by_station.setdefault(r.station, []).append(r.seconds)
    got = cells.run_approx_visit_quantiles(spark, sf001).collect()
    assert len(got) == len(by_station)
    for r in got:
        vals = sorted(by_station[r.station])
        assert r.visits == len(vals)
        slack = max(1, math.ceil(0.01 * len(vals)))
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _sample(spark, text):
    return spark.createDataFrame([(x,) for x in text.split("\n")], "line string")


# Made up for this test: three visits of one user and two of another.
VISITS = """\
501,20160510082400,P,1
501,20160510170000,P,0
501,20160511091500,Q,1
501,20160511094500,Q,0
501,20160512200000,Q,1
501,20160512201000,Q,0
502,20160510120000,Q,1
502,20160510123000,Q,0
502,20160513060000,R,1
502,20160513073000,R,0"""


def test_packed_dwell_subtracts_digits(spark):
    got = {(r.user, r.rank): (r.station, r.dwell_packed)
           for r in cells.top_stations_packed(cells.cell_events(_sample(spark, VISITS))).collect()}
    assert got == {("501", 1): ("P", 87600), ("501", 2): ("Q", 4000),
                   ("502", 1): ("R", 13000), ("502", 2): ("Q", 3000)}


def test_packed_dwell_of_very_many_entries(spark):
    events = spark.range(0, 1_200_000, 1, 1).selectExpr(
        "'8' AS user", "'S' AS station", "20160510082400 AS time_packed", "id < 600000 AS is_entry")
    assert [r.dwell_packed for r in cells.top_stations_packed(events).collect()] == [0]


def test_dwell_in_seconds(spark):
    got = {(r.user, r.station): r.dwell_seconds
           for r in cells.station_dwell(cells.cell_events(_sample(spark, VISITS))).collect()}
    assert got == {("501", "P"): 30960, ("501", "Q"): 2400, ("502", "Q"): 1800, ("502", "R"): 5400}


def test_units_rank_differently_and_edge_cases(spark):
    lines = "\n".join([
        "7,20160327085900,X,1", "7,20160327090100,X,0",     # 2 minutes, packed 4200
        "7,20160327080000,Y,1", "7,20160327083000,Y,2",     # 30 minutes, flag 2 is an exit
        "7,20160327233000,Z,1", "7,20160328003000,Z,0",     # across midnight
        "7,20160327233000,Z,1",                             # repeated line
        "8,20160327100000,X,1",                             # entry with no exit
        "8, 20160327100000,X,1", "8,2016032710,X,1", "8,20160230100000,X,1", "",
        "8,20160327100000,,1", "8,20160327100060,X,0", "9,20160327100000,X,0,extra"])
    events = cells.cell_events(_sample(spark, lines))
    sec = {r.station: r.rank for r in cells.top_stations(events).where("user = '7'").collect()}
    assert sec == {"Z": 1, "Y": 2}
    packed = {r.station: r.rank for r in cells.top_stations_packed(events).where("user = '7'").collect()}
    assert packed == {"X": 1, "Y": 2}   # packed digits: 4200 beats 3000; the repeat sinks Z
    rejects = cells.cell_rejects(_sample(spark, lines)).collect()
    assert len(rejects) == 6
    visits = cells.station_visits(events).where("user = '7'").orderBy("entered").collect()
    assert [(v.station, v.seconds) for v in visits] == [("Y", 1800), ("X", 120), ("Z", 3600)]
    unpaired = cells.unpaired_station_events(events).collect()
    assert {(u.user, u.station, u.flag) for u in unpaired} == {("8", "X", "1"), ("9", "X", "0")}


def test_neighbours_cross_time_buckets(spark):
    # entry and exit in different hour buckets, with an empty hour between them
    lines = "1,20160301080000,S,1\n1,20160301110000,S,0\n1,20160301120000,S,1\n1,20160302010000,S,0"
    visits = cells.station_visits(cells.cell_events(_sample(spark, lines)), bucket_seconds=3600)
    assert sorted(v.seconds for v in visits.collect()) == [3 * 3600, 13 * 3600]


def test_neighbours_of_long_pieces_and_missing_keys(spark):
    rows = spark.sql("""SELECT * FROM VALUES ('a', 1, 'p'), ('a', 2, 'q'), ('a', 3, null), ('a', 4, 's'), ('a', 25, 't'),
        ('b', 3, 'u'), ('b', null, 'v'), (null, 3, 'w'), (null, 4, 'x') AS v(k, at, name)""")
    nb = ordered_neighbours(rows, ["k"], ["at"], F.floor(F.col("at") / 10), ["name"])
    assert nb.columns == ["k", "at", "name", "prev", "next"]
    got = {(r.k, r.at): (r.prev and tuple(r.prev), r.next and tuple(r.next)) for r in nb.collect()}
    assert got == {("a", 1): (None, ("q",)), ("a", 2): (("p",), (None,)), ("a", 3): (("q",), ("s",)),
                   ("a", 4): ((None,), ("t",)), ("a", 25): (("s",), None), ("b", 3): (("v",), None)}


def test_moves_shuffle_the_log_once_per_step(spark, sf001):
    plan = cells.run_station_moves(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_peak_users_across_midnight(spark):
    visits = spark.sql("""
        SELECT 'a' AS station, timestamp '2016-05-01 23:00:00Z' AS entered, timestamp '2016-05-03 00:00:00Z' AS left
        UNION ALL SELECT 'a', timestamp '2016-05-01 22:00:00Z', timestamp '2016-05-01 23:00:00Z'
        UNION ALL SELECT 'a', timestamp '2016-05-02 10:00:00Z', timestamp '2016-05-02 10:00:00Z'
        UNION ALL SELECT 'b', timestamp '2016-05-02 10:00:00Z', timestamp '2016-05-02 10:00:00Z'""")
    got = cells.station_peak_users(visits).selectExpr(
        "station", "cast(day as string)", "peak_users", "cast(peak_at as string)").orderBy("day").collect()
    assert [tuple(row) for row in got] == [("a", "2016-05-01", 1, "2016-05-01 22:00:00"),
                                           ("a", "2016-05-02", 1, "2016-05-02 00:00:00")]


def test_trips_cross_time_buckets(spark):
    visits = spark.sql("""
        SELECT '1' AS user, station, timestamp(entered || 'Z') AS entered, timestamp(left || 'Z') AS left FROM VALUES
          ('A', '2016-05-01 07:50:00', '2016-05-01 11:00:00'), ('B', '2016-05-01 08:10:00', '2016-05-01 08:20:00'),
          ('A', '2016-05-01 11:30:00', '2016-05-01 11:40:00'), ('C', '2016-05-01 12:10:01', '2016-05-01 12:20:00')
          AS v(station, entered, left)""")
    got = sorted((r.seconds, r.visits, r.stations) for r in cells.station_trips(visits).collect())
    assert got == [(599, 1, 1), (230 * 60, 3, 2)]
