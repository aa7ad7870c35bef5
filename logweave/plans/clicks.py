"""Click log analytics: parsing, URL and host counts, most-clicked URLs per host, and an export
with one folder per host.

A click line is ``time<TAB>url``. URLs are compared verbatim. Counting happens on URL text first
and hosts are extracted afterwards, once per distinct URL instead of once per click.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import field, packed_time, split_fields, url_host, utc_hour
from logweave.operators.quarantine import rejected_rows, valid_rows, with_reason, write_quarantine
from logweave.operators.ranking import top_k_per_group
from logweave.session import job_dir
from logweave.sources.files import read_log, write_by_key

# hosts whose ads the original report tracked, matched as exact text
DEFAULT_HOSTS = ("java.learnhub.example", "php.learnhub.example", "net.learnhub.example")


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Clicks with a ``reason`` (null when valid): at least two tab fields and a non-empty url."""
    parts = split_fields("line", "\t")
    df = lines.select("line", packed_time(field(parts, 0)).alias("click_time"),
                      field(parts, 1).alias("url"), F.size(parts).alias("_n"))
    checks = [(F.col("line").isNotNull(), "null line"),
              (F.col("_n") >= 2, "no url field"),
              (F.col("url") != "", "empty url")]
    return with_reason(df, checks).drop("_n")


def clicks(lines: DataFrame) -> DataFrame:
    """One row per valid line: click time (null when not a real packed time), url and host."""
    return valid_rows(parse_click_lines(lines)).select(
        "click_time", "url", url_host(F.col("url")).alias("host"))


def click_rejects(lines: DataFrame) -> DataFrame:
    """Lines without a url field, verbatim, with the reason."""
    return rejected_rows(parse_click_lines(lines), "line")


def url_click_counts(lines: DataFrame) -> DataFrame:
    """Clicks per url (exact text)."""
    urls = valid_rows(parse_click_lines(lines)).select("url")
    return urls.groupBy("url").agg(F.count(F.lit(1)).alias("clicks"))


def url_hosts(lines: DataFrame) -> DataFrame:
    """Every distinct clicked url with its host."""
    urls = valid_rows(parse_click_lines(lines)).select("url").distinct()
    return urls.select("url", url_host(F.col("url")).alias("host"))


def _counted_with_host(lines: DataFrame) -> DataFrame:
    counts = url_click_counts(lines)
    return counts.withColumn("host", url_host(F.col("url"))).where(F.col("host").isNotNull())


def host_click_counts(lines: DataFrame) -> DataFrame:
    """Clicks and distinct urls per host; urls without a host are left out."""
    return (_counted_with_host(lines).groupBy("host")
            .agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("urls")))


def top_urls(lines: DataFrame, hosts: Sequence[str] | None = DEFAULT_HOSTS, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked urls of each host (of the allow-list ``hosts``; every host when
    None), ties by url; rank starts at 1."""
    counted = _counted_with_host(lines)
    if hosts is not None:
        counted = counted.where(F.col("host").isin(list(hosts)))
    ranked = top_k_per_group(counted, ["host"], [F.desc("clicks"), F.asc("url")], k)
    return ranked.select("host", "url", "clicks", "rank")


def host_click_hours(lines: DataFrame) -> DataFrame:
    """Clicks per host and UTC hour of click time, showing each host's traffic over the day.
    Lines without a host or without a real click time are left out."""
    counted = (valid_rows(parse_click_lines(lines))
               .where(F.col("click_time").isNotNull())
               .groupBy("url", utc_hour(F.col("click_time")).alias("hour"))
               .agg(F.count(F.lit(1)).alias("clicks")))
    with_host = counted.withColumn("host", url_host(F.col("url"))).where(F.col("host").isNotNull())
    return with_host.groupBy("host", "hour").agg(F.sum("clicks").alias("clicks"))


EXPORT_SCHEMA = "url string, clicks bigint, rank int, host string"


def export_top_urls(lines: DataFrame, path: str, k: int = 2) -> DataFrame:
    """Writes the ``k`` most-clicked urls of every host with one folder per host and returns the
    rows read back from the folders."""
    ranked = top_urls(lines, hosts=None, k=k)
    write_by_key(ranked, ["host"], path, ["rank"])
    back = lines.sparkSession.read.schema(EXPORT_SCHEMA).parquet(path)
    return back.select("host", "url", "clicks", "rank")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, f"{folder.rstrip('/')}/click_log.parquet")


def run_parse_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines, parsed; invalid lines are written to the job's quarantine folder."""
    lines = _lines(spark, folder)
    write_quarantine(click_rejects(lines), job_dir(spark, "parse_click_log_rejects", folder))
    return clicks(lines)


def run_click_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "click_log_rejects", folder)
    return write_quarantine(click_rejects(_lines(spark, folder)), out).select("line")


def run_url_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return url_hosts(_lines(spark, folder))


def run_url_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    return url_click_counts(_lines(spark, folder))


def run_host_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    return host_click_counts(_lines(spark, folder))


def run_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    return top_urls(_lines(spark, folder))


def run_host_click_hours(spark: SparkSession, folder: str) -> DataFrame:
    return host_click_hours(_lines(spark, folder))


def run_export_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    return export_top_urls(_lines(spark, folder), job_dir(spark, "export_top_urls", folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the table click_log(line).

_HOST = """CASE WHEN regexp_matches(url, '^[A-Za-z]+://') THEN nullif(regexp_replace(regexp_replace(
  regexp_extract(url, '^[A-Za-z]+://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '') END"""

_FIELDS = "(SELECT line, string_split(line, chr(9)) AS f FROM click_log)"

CLICKS_SQL = f"""
SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{{14}}') AND CAST(substr(f[1], 13, 2) AS INT) < 60
            THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS click_time,
       f[2] AS url, {_HOST} AS host
FROM (SELECT f, f[2] AS url FROM {_FIELDS}) WHERE len(f) >= 2 AND f[2] <> ''
"""

CLICK_REJECTS_SQL = f"""
SELECT line FROM {_FIELDS} WHERE line IS NULL OR len(f) < 2 OR f[2] = ''
"""

URL_CLICK_COUNTS_SQL = f"""
SELECT f[2] AS url, CAST(count(*) AS BIGINT) AS clicks FROM {_FIELDS}
WHERE len(f) >= 2 AND f[2] <> '' GROUP BY f[2]
"""

URL_HOSTS_SQL = f"""
SELECT url, {_HOST} AS host FROM (SELECT DISTINCT f[2] AS url FROM {_FIELDS}
WHERE len(f) >= 2 AND f[2] <> '')
"""

_COUNTED = f"""(SELECT url, clicks, {_HOST} AS host FROM ({URL_CLICK_COUNTS_SQL}))"""

HOST_CLICK_COUNTS_SQL = f"""
SELECT host, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(count(*) AS BIGINT) AS urls
FROM {_COUNTED} WHERE host IS NOT NULL GROUP BY host
"""

TOP_URLS_SQL = f"""
SELECT host, url, clicks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY clicks DESC, url) AS rank
  FROM {_COUNTED}
  WHERE host IN ('java.learnhub.example', 'php.learnhub.example', 'net.learnhub.example'))
WHERE rank <= 3
"""

EXPORT_TOP_URLS_SQL = f"""
SELECT host, url, clicks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY clicks DESC, url) AS rank
  FROM {_COUNTED} WHERE host IS NOT NULL)
WHERE rank <= 2
"""

HOST_CLICK_HOURS_SQL = f"""
SELECT host, hour, CAST(sum(clicks) AS BIGINT) AS clicks FROM (
  SELECT url, {_HOST} AS host, hour, count(*) AS clicks FROM (
    SELECT f[2] AS url, date_trunc('hour', try_strptime(f[1], '%Y%m%d%H%M%S')) AS hour FROM {_FIELDS}
    WHERE len(f) >= 2 AND f[2] <> '' AND regexp_full_match(f[1], '[0-9]{{14}}')
      AND CAST(substr(f[1], 13, 2) AS INT) < 60)
  WHERE hour IS NOT NULL GROUP BY url, hour)
WHERE host IS NOT NULL GROUP BY host, hour
"""
