"""Physical plan checks: filters reach the scan, per-row work stays in the JVM, range lookups
are hash joins, and top-k limits run before the shuffle."""

from __future__ import annotations

import pytest

from logweave.plans import access, cells, clicks, people, search_index


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(search_index.search_access_log(search_index._docs(spark, sf001)))
    assert "EqualTo(access.type,1)" in plan
    assert "ReadSchema: struct<id:string,access:struct<type:int,time:bigint>" in plan


def test_projection_is_pruned(spark, sf001):
    plan = _plan(people.adult_tall_people(spark.read.parquet(f"{sf001}/people.parquet")).select("id"))
    assert "ReadSchema: struct<id:bigint,age:int,height:int>" in plan


@pytest.mark.parametrize("run", [cells.run_top_stations, cells.run_station_visits,
                                 clicks.run_top_urls, access.run_geolocate,
                                 
                                 people.run_people_with_scores])
def test_no_python_evaluation(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(clicks.run_top_urls(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_geolocation_is_an_equi_join(spark, sf001):
    plan = _plan(access.run_geolocate(spark, sf001))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
