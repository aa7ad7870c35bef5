"""Click log and access log jobs against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logweave.functions import ipv4_number, url_host
from logweave.operators.ranges import interval_index, range_lookup
from logweave.plans import access, clicks
from tests.oracle import assert_same, duck, rows_of_sql

EXACT = [
    (clicks.run_parse_click_log, clicks.CLICKS_SQL, ["click_time", "url", "host"]),
    (clicks.run_click_log_rejects, clicks.CLICK_REJECTS_SQL, ["line"]),
    (clicks.run_url_hosts, clicks.URL_HOSTS_SQL, ["url", "host"]),
    (clicks.run_url_click_counts, clicks.URL_CLICK_COUNTS_SQL, ["url", "clicks"]),
    (clicks.run_host_click_counts, clicks.HOST_CLICK_COUNTS_SQL, ["host", "clicks", "urls"]),
    (clicks.run_top_urls, clicks.TOP_URLS_SQL, ["host", "url", "clicks", "rank"]),
    (clicks.run_export_top_urls, clicks.EXPORT_TOP_URLS_SQL, ["host", "url", "clicks", "rank"]),
    (clicks.run_host_click_hours, clicks.HOST_CLICK_HOURS_SQL, ["host", "hour", "clicks"]),
    (access.run_parse_access_log, access.REQUESTS_SQL,
     ["access_time", "ip", "ip_num", "host", "path", "agent"]),
    (access.run_ip_numbers, access.IP_NUMBERS_SQL, ["ip", "ip_num"]),
    (access.run_geolocate, access.GEOLOCATE_SQL,
     ["access_time", "ip", "ip_num", "host", "path", "range_lo", "country", "province", "city",
      "isp", "country_code"]),
    (access.run_traffic_by_province, access.TRAFFIC_BY_PROVINCE_SQL,
     ["country", "province", "requests", "ips"]),
    (access.run_top_hosts_per_country, access.TOP_HOSTS_PER_COUNTRY_SQL,
     ["country", "host", "requests", "rank"]),
    (access.run_export_geolocated_traffic, access.EXPORT_GEOLOCATED_TRAFFIC_SQL,
     access.EXPORT_COLUMNS),
    (access.run_disjoint_ip_ranges, access.DISJOINT_IP_RANGES_SQL,
     ["start_ip", "end_ip", "lo", "hi", *access.PLACE_COLUMNS]),
    (access.run_ip_range_overlaps, access.IP_RANGE_OVERLAPS_SQL,
     ["a_start_ip", "a_lo", "a_hi", "b_start_ip", "b_lo", "b_hi", "shared"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql,cols", EXACT, ids=[e[0].__name__ for e in EXACT])
def test_matches_sql(spark, request, which, run, sql, cols):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql, cols)


def test_approx_ips_by_country_within_error(spark, sf001):
    got = {(r.country, r.day.isoformat()): r.ips_estimate
           for r in access.run_approx_ips_by_country(spark, sf001).collect()}
    want = {(c, d): n for c, d, n in rows_of_sql(duck(sf001), access.IPS_BY_COUNTRY_SQL)}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_export_is_partitioned_and_rerunnable(spark, sf001):
    first = access.run_export_geolocated_traffic(spark, sf001).count()
    again = access.run_export_geolocated_traffic(spark, sf001)
    assert again.count() == first
    out = again.inputFiles()[0]
    assert "/country=" in out and "/day=" in out


def test_export_top_urls_has_a_folder_per_host(spark, sf001):
    rows = clicks.run_export_top_urls(spark, sf001)
    hosts = {r.host for r in rows.select("host").distinct().collect()}
    folders = {os.path.basename(os.path.dirname(f)) for f in rows.inputFiles()}
    assert len(folders) == len(hosts)


def test_url_host_cases(spark):
    urls = ["http://a.example/1", "http://b.example:8080/x?q=1", "http://c_d.example/x y",
            "HTTPS://User:pw@Host.Example:443#frag", "ftp://h?x", "//no.scheme/x", "http:///x",
            "1http://x/", "mailto:a@b", "http://h:/p"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(url_host(df.url)).collect()]
    assert got == ["a.example", "b.example", "c_d.example", "Host.Example", "h", None, None,
                   None, None, "h"]


def test_ipv4_number_cases(spark):
    ips = ["1.0.1.0", "1.0.3.255", "120.55.185.61", "255.255.255.255", "001.002.003.004",
           "1.2.3", "1.2.3.256", "", None, " 1.2.3.4", "::1", "a.b.c.d", "1.2.3.4.5"]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = [r[0] for r in df.select(ipv4_number(df.ip)).collect()]
    assert got == [16777472, 16778239, 2016917821, 4294967295, 16909060] + [None] * 8


def test_range_lookup_overlaps_and_bucket_edges(spark):
    # made-up ranges: one spanning several buckets, one nested inside it, one equal-lo longer one
    ranges = spark.createDataFrame([
        (16777472, 16778239, "sample"), (0, 300000, "wide"), (65530, 65540, "nested"),
        (65530, 65600, "longer"), (500, 400, "inverted")], "lo bigint, hi bigint, name string")
    pts = [16777471, 16777472, 16778239, 16778240, 65529, 65530, 65541, 65536, 65601, 300000,
           300001, 450, None]
    df = spark.createDataFrame([(p,) for p in pts], "p bigint")
    idx = interval_index(ranges, "lo", "hi", ["name"])
    got = {r.p: r.name for r in range_lookup(df, "p", idx).collect()}
    assert got == {16777471: None, 16777472: "sample", 16778239: "sample", 16778240: None,
                   65529: "wide", 65530: "longer", 65541: "longer", 65536: "longer",
                   65601: "wide", 300000: "wide", 300001: None, 450: "wide", None: None}
    plan = range_lookup(df, "p", idx)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
