"""Reports per web site that bring the click, search and access logs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import url_host, utc_date
from logweave.plans import access, clicks, weblogs
from logweave.sources.files import read_log, read_table

COUNTS = ["ad_clicks", "search_clicks", "requests", "visitors"]


def site_daily_report(ad_clicks: DataFrame, searches: DataFrame, requests: DataFrame) -> DataFrame:
    """Ad clicks, clicks on search results, requests and distinct client addresses per host and UTC day.

    Takes the valid rows of the three logs. Rows without a host or a time are left out; a count is 0
    where a log has nothing for that host and day. Each log is counted by itself before the counts
    are brought together, and addresses are made distinct before they are counted, so a host with
    a large share of the traffic is spread over many tasks.
    """
    def per_day(rows, host, time, *more):
        keyed = rows.select(host.alias("host"), utc_date(F.col(time)).alias("day"), *more)
        return keyed.where("host != '' and day is not null").groupBy("host", "day", *more)

    visits = per_day(requests, F.col("host"), "access_time", "ip_num").agg(F.count("*").alias("n"))
    counted = [
        per_day(ad_clicks, F.col("host"), "click_time").agg(F.count("*").alias("ad_clicks")),
        per_day(searches, url_host(F.col("cliurl")), "timestamp").agg(F.count("*").alias("search_clicks")),
        visits.groupBy("host", "day").agg(F.sum("n").alias("requests"), F.count("ip_num").alias("visitors")),
    ]
    together = counted[0]
    for counts in counted[1:]:
        together = together.unionByName(counts, allowMissingColumns=True)
    return together.groupBy("host", "day").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS])


def run_site_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    base = folder.rstrip("/")
    return site_daily_report(
        clicks.clicks(read_log(spark, f"{base}/click_log.parquet")),
        weblogs.weblog_records(weblogs.distinct_messages(read_table(spark, folder, "weblog_feed"))),
        access.requests(read_log(spark, f"{base}/access_log.parquet")))


# Reference SQL (DuckDB dialect) over click_log, weblog_feed and access_log.

_SEARCHED = f"""(SELECT regexp_replace(regexp_replace(regexp_extract(
    cliurl, '^[A-Za-z]+://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '') AS host,
  CAST("timestamp" AS DATE) AS day FROM ({weblogs.WEBLOG_RECORDS_SQL}))"""

SITE_DAILY_REPORT_SQL = f"""
WITH e AS (
  SELECT host, CAST(click_time AS DATE) AS day, 'ad' AS kind, NULL AS ip_num FROM ({clicks.CLICKS_SQL})
  UNION ALL SELECT host, day, 'search', NULL FROM {_SEARCHED}
  UNION ALL SELECT host, CAST(access_time AS DATE), 'request', ip_num FROM ({access.REQUESTS_SQL}))
SELECT host, day, count_if(kind = 'ad')::BIGINT AS ad_clicks,
       count_if(kind = 'search')::BIGINT AS search_clicks,
       count_if(kind = 'request')::BIGINT AS requests, count(DISTINCT ip_num) AS visitors
FROM e WHERE host <> '' AND day IS NOT NULL GROUP BY host, day
"""
