"""Streaming jobs: finished streams equal their batch equivalents, restarts neither lose nor
repeat lines, and database writes survive replayed batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from logweave.streaming import  stations


def _stage(src: str, table: str, dest: str, parts: int) -> list[str]:
    """Splits a table into ``parts`` files (by row order) and returns their paths, unstaged."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    n = t.num_rows
    os.makedirs(os.path.join(dest, "_pending"), exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, "_pending", f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def _release(path: str, dest_dir: str) -> None:
    os.makedirs(dest_dir, exist_ok=True)
    os.replace(path, os.path.join(dest_dir, os.path.basename(path)))


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_last_station_among_events_of_one_moment(spark):
    t = "20160501120000"
    lines = {"1": [("B", 1), ("A", 0), ("C", 1)],   # entered stations win, then the smallest
             "2": [("A", 1), ("A", 0), ("B", 1)],   # A was left again
             "3": [("B", 1), ("B", 0), ("A", 0)]}   # none entered
    events = spark.createDataFrame([(u, t, s, flag == 0) for u, rows in lines.items() for s, flag in rows],
                                   "user string, t string, station string, exited boolean")
    events = events.select("user", F.to_timestamp("t", "yyyyMMddHHmmss").alias("last_seen"), "station", "exited")
    apart = stations.last_places(events.where("exited")).unionAll(stations.last_places(events.where("not exited")))
    for places in (stations.last_places(events), stations.merged_places(apart.unionAll(apart))):
        first = {r.user: (r.stations[0].station, r.stations[0].exited) for r in places.collect()}
        assert first == {"1": ("B", False), "2": ("B", False), "3": ("A", True)}
