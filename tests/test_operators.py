"""Operators on small tables made for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logweave.operators import ranges
from logweave.operators.ranges import disjoint_runs, interval_index, range_lookup
from logweave.operators.sampling import sample, with_split_part
from logweave.plans import access, cells
from logweave.session import job_dir
from logweave.sources.files import read_csv, write_csv
from tests.oracle import assert_same, duck


def test_csv_keeps_every_string(spark, scratch_dir):
    values = ["\\N", "a\r\nb", "\\n", "\\s\\", "", None, ' "quoted", ', "\n"]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, text string")
    write_csv(rows, scratch_dir)
    back = read_csv(spark, scratch_dir, "id int, text string", escaped=True)
    assert [r.text for r in back.orderBy("id").collect()] == values


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(2_000).selectExpr("id % 900 AS id", "'x' AS name")
    for run in (lambda df: with_split_part(df, [0.3, 0.7], 7, "part", key="id"),
                lambda df: sample(df, 0.5, 7, key="id")):
        some, other = (sorted(map(tuple, run(rows.repartition(n)).collect())) for n in (3, 7))
        assert some == other and some


def test_overlapping_intervals_and_missing_points(spark):
    table = spark.createDataFrame(
        [(0, 100, "wide"), (10, 20, "a"), (15, 18, "b"), (40, 40, "c"), (90, 200_000, "d")],
        "lo long, hi long, name string")
    points = [(p,) for p in (0, 12, 16, 19, 30, 40, 41, 95, 101, 150_000, 200_001, None)]
    found = range_lookup(spark.createDataFrame(points, "at long"), "at",
                         interval_index(table, "lo", "hi", ["name"]))
    assert {r["at"]: r["name"] for r in found.collect()} == {
        0: "wide", 12: "a", 16: "b", 19: "a", 30: "wide", 40: "c", 41: "wide", 95: "d", 101: "d",
        150_000: "d", 200_001: None, None: None}


def made_up_intervals(seed: int, size: int) -> list[tuple]:
    """Nested, touching, equal and inverted intervals, one of them wider than any table of buckets could hold."""
    draw = random.Random(seed)
    rows = [(0, 2**62, "all"), (None, 5, "null"), (9, 3, "inverted"), (-50, -50, "one")]
    for n in range(size):
        lo = draw.randrange(400)
        rows.append((lo, lo + int(draw.expovariate(0.05)), f"r{n:03}"))
    return rows + rows[-3:]


def winner(rows: list[tuple], at: int) -> tuple | None:
    return max(((lo, hi, name) for lo, hi, name in rows if lo is not None and lo <= at <= hi), default=None)


@pytest.mark.parametrize("partitions", [1, 12])
def test_runs_and_lookup_equal_a_plain_search(spark, monkeypatch, partitions):
    rows = made_up_intervals(partitions, 120)
    points = [*range(-60, 560), 2**62, 2**62 + 1, None] + [7] * 50
    want = [(at, winner(rows, at) if at is not None else None) for at in points]
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        table = spark.createDataFrame(rows, "lo long, hi long, name string")
        runs = sorted(disjoint_runs(table, "lo", "hi", ["name"], [F.col("name")]).collect(), key=lambda r: r.run_lo)
        assert all(a.run_hi < b.run_lo for a, b in zip(runs, runs[1:]))
        assert all((a.run_hi + 1, a.name) != (b.run_lo, b.name) for a, b in zip(runs, runs[1:]))
        for at, best in want[:-52]:
            assert next(((r.lo, r.hi, r.name) for r in runs if r.run_lo <= at <= r.run_hi), None) == best
        index = interval_index(table, "lo", "hi", ["name"])
        asked = spark.createDataFrame([(p,) for p in points], "at long").repartition(5)
        for most in (10**6, 0):  # joined by bucket, and sorted together with the numbers
            monkeypatch.setattr(ranges, "BUCKET_RUNS", most)
            found = range_lookup(asked, "at", index)
            assert sorted(((r["at"], r.lo and (r.lo, r.hi)) for r in found.collect()), key=str) == sorted(
                ((at, best and best[0] and best[:2]) for at, best in want), key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_export_keeps_an_empty_country(spark, scratch_dir):
    lines = spark.createDataFrame([("20160510082400000|0.0.0.5|h|/|agent",)], "line string")
    ranges = spark.createDataFrame([(0, 9, "", "p", "c", "i", "cc")], "lo long, hi long, country string, "
                                   "province string, city string, isp string, country_code string")
    assert [r.country for r in access.export_geolocated_traffic(lines, ranges, scratch_dir).collect()] == [""]


def test_folders_of_different_inputs_differ(spark):
    assert job_dir(spark, "job", "/data/a/b") != job_dir(spark, "job", "/data/a_b")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trips_and_providers_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(cells.run_station_trips(spark, folder), duck(folder), cells.STATION_TRIPS_SQL,
                ["user", "started", "ended", "seconds", "visits", "stations"])
    assert_same(access.run_traffic_by_isp(spark, folder), duck(folder), access.TRAFFIC_BY_ISP_SQL,
                ["isp", "day", "requests"])
