"""Access log analytics with IP geolocation.

An access line is ``time|ip|host|path|agent`` with time packed as ``yyyyMMddHHmmssSSS`` (UTC).
Client addresses are geolocated against an IP range dictionary (``lo``/``hi`` inclusive bounds)
with an interval lookup; where ranges overlap, the one with the largest ``lo``, then the
largest ``hi``, wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import field, ipv4_number, ipv4_text, packed_time, split_fields, utc_date
from logweave.operators.materialize import cached
from logweave.operators.quarantine import rejected_rows, valid_rows, with_reason, write_quarantine
from logweave.operators.ranges import disjoint_runs, interval_index, range_lookup, range_overlaps
from logweave.operators.ranking import top_k_per_group
from logweave.session import job_dir
from logweave.sources.files import read_log, read_table, write_partitioned

GEO_COLUMNS = ["country", "province", "city", "isp", "country_code"]
REQUEST_COLUMNS = ["access_time", "ip", "ip_num", "host", "path", "agent"]


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Requests with a ``reason`` (null when valid): at least five '|' fields and a real 17-digit
    packed time. Fields are kept verbatim."""
    parts = split_fields("line", "|")
    t = field(parts, 0)
    df = lines.select("line", packed_time(t, millis=True).alias("access_time"),
                      field(parts, 1).alias("ip"), ipv4_number(field(parts, 1)).alias("ip_num"),
                      field(parts, 2).alias("host"), field(parts, 3).alias("path"),
                      field(parts, 4).alias("agent"), F.size(parts).alias("_n"), t.alias("_t"))
    checks = [(F.col("line").isNotNull(), "null line"),
              (F.col("_n") >= 5, "fewer than five fields"),
              (F.col("_t").rlike(r"^[0-9]{17}\z"), "time is not 17 digits"),
              (F.col("access_time").isNotNull(), "time is not a real time")]
    return with_reason(df, checks).drop("_n", "_t")


def requests(lines: DataFrame) -> DataFrame:
    """One row per valid access line, repeats kept."""
    return valid_rows(parse_access_lines(lines)).select(*REQUEST_COLUMNS)


def access_rejects(lines: DataFrame) -> DataFrame:
    return rejected_rows(parse_access_lines(lines), "line")


def ip_numbers(lines: DataFrame) -> DataFrame:
    """Every distinct client address (field 2 of lines with at least two fields) and its number."""
    parts = split_fields("line", "|")
    ips = lines.where(F.size(parts) >= 2).select(field(parts, 1).alias("ip")).distinct()
    return ips.select("ip", ipv4_number(F.col("ip")).alias("ip_num"))


def geo_index(ranges: DataFrame) -> DataFrame:
    """Disjoint address segments, each with its winning range's bounds and geography."""
    return interval_index(ranges, "lo", "hi", GEO_COLUMNS)


def geolocate(reqs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every request once, with ``range_lo`` and the geography of the containing range (nulls when
    no range contains the address or the address is invalid)."""
    found = range_lookup(reqs, "ip_num", geo_index(ranges))
    return found.select("access_time", "ip", "ip_num", "host", "path",
                        F.col("lo").alias("range_lo"), *GEO_COLUMNS)


def traffic_by_province(located: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per (country, province); unmatched requests form
    the (null, null) group."""
    return (located.groupBy("country", "province")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip_num").alias("ips")))


def traffic_by_isp(located: DataFrame) -> DataFrame:
    """Requests per internet provider and UTC day; those without a provider have a null ``isp``."""
    return (located.groupBy("isp", utc_date(F.col("access_time")).alias("day"))
            .agg(F.count("*").alias("requests")))


def top_hosts_per_country(located: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested hosts of each country, ties by host."""
    counts = (located.where(F.col("country").isNotNull())
              .groupBy("country", "host").agg(F.count(F.lit(1)).alias("requests")))
    ranked = top_k_per_group(counts, ["country"], [F.desc("requests"), F.asc("host")], k)
    return ranked.select("country", "host", "requests", "rank")


def approx_ips_by_country(located: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per country and UTC day (HyperLogLog++)."""
    return (located.where(F.col("country").isNotNull() & F.col("ip_num").isNotNull())
            .groupBy("country", utc_date(F.col("access_time")).alias("day"))
            .agg(F.approx_count_distinct("ip_num", rsd).alias("ips_estimate")))


EXPORT_COLUMNS = ["access_time", "day", "ip", "ip_num", "host", "path", "range_lo", "country",
                  "province", "city"]
EXPORT_SCHEMA = ("access_time timestamp, ip string, ip_num bigint, host string, path string, "
                 "range_lo bigint, province string, city string, country_name string, country string, "
                 "day date")


def export_geolocated_traffic(lines: DataFrame, ranges: DataFrame, folder: str) -> DataFrame:
    """Writes geolocated requests as a table partitioned by country and UTC day under
    ``folder/traffic`` (replacing the previous contents, so reruns never duplicate rows) and the
    invalid lines under ``folder/rejects``. Returns the table as read back.

    ``country_name`` in the files holds the country too, since a folder name cannot tell an empty
    country from none. The lines are parsed once."""
    spark = lines.sparkSession
    with cached(parse_access_lines(lines)) as parsed:
        located = geolocate(valid_rows(parsed).select(*REQUEST_COLUMNS), ranges)
        out = (located.withColumn("day", utc_date(F.col("access_time"))).select(*EXPORT_COLUMNS)
               .withColumn("country_name", F.col("country")))
        write_partitioned(out, f"{folder}/traffic", ["country", "day"], ["access_time", "ip"])
        write_quarantine(rejected_rows(parsed, "line"), f"{folder}/rejects")
    written = spark.read.schema(EXPORT_SCHEMA).parquet(f"{folder}/traffic")
    return written.withColumn("country", F.col("country_name")).select(*EXPORT_COLUMNS)


def ip_range_overlaps(ranges: DataFrame) -> DataFrame:
    """Pairs of ranges sharing addresses, and ranges with inverted bounds (b columns null)."""
    pairs = range_overlaps(ranges, "start_ip", "lo", "hi")
    return pairs.select(F.col("a_k").alias("a_start_ip"), "a_lo", "a_hi",
                        F.col("b_k").alias("b_start_ip"), "b_lo", "b_hi", "shared")


PLACE_COLUMNS = ["continent", "country", "province", "city", "district", "isp", "area_code", "country_en",
                 "country_code", "longitude", "latitude"]


def disjoint_ip_ranges(ranges: DataFrame) -> DataFrame:
    """The dictionary as ranges that never overlap, each with the geography that ``geolocate`` gives its
    addresses. A range that others cut into gives several rows, one that they cover none."""
    runs = disjoint_runs(ranges, "lo", "hi", PLACE_COLUMNS, [F.desc("start_ip")])
    return runs.select(ipv4_text(F.col("run_lo")).alias("start_ip"), ipv4_text(F.col("run_hi")).alias("end_ip"),
                       F.col("run_lo").alias("lo"), F.col("run_hi").alias("hi"), *PLACE_COLUMNS)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, f"{folder.rstrip('/')}/access_log.parquet")


def _located(spark: SparkSession, folder: str) -> DataFrame:
    return geolocate(requests(_lines(spark, folder)), read_table(spark, folder, "ip_ranges"))


def run_parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines, parsed; invalid lines are written to the job's quarantine folder."""
    lines = _lines(spark, folder)
    write_quarantine(access_rejects(lines), job_dir(spark, "parse_access_log_rejects", folder))
    return requests(lines)


def run_ip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return ip_numbers(_lines(spark, folder))


def run_geolocate(spark: SparkSession, folder: str) -> DataFrame:
    return _located(spark, folder)


def run_traffic_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_by_province(_located(spark, folder))


def run_traffic_by_isp(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_by_isp(_located(spark, folder))


def run_top_hosts_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return top_hosts_per_country(_located(spark, folder))


def run_approx_ips_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ips_by_country(_located(spark, folder))


def run_export_geolocated_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return export_geolocated_traffic(_lines(spark, folder), read_table(spark, folder, "ip_ranges"),
                                     job_dir(spark, "export_geolocated_traffic", folder))


def run_disjoint_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the new dictionary, sorted by ``lo``, and returns it."""
    out = f"{job_dir(spark, 'disjoint_ip_ranges', folder)}/ip_ranges"
    disjoint_ip_ranges(read_table(spark, folder, "ip_ranges")).sort("lo").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_ip_range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return ip_range_overlaps(read_table(spark, folder, "ip_ranges"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over access_log(line) and ip_ranges.

_IPNUM = """CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
  AND list_max(list_transform(string_split({ip}, '.'), lambda x: TRY_CAST(x AS INT))) <= 255
  THEN TRY_CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216
       + TRY_CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
       + TRY_CAST(split_part({ip}, '.', 3) AS BIGINT) * 256
       + TRY_CAST(split_part({ip}, '.', 4) AS BIGINT) END"""

_FIELDS = "(SELECT line, string_split(line, '|') AS f FROM access_log)"

REQUESTS_SQL = f"""
SELECT strptime(substr(f[1], 1, 14), '%Y%m%d%H%M%S')
         + to_milliseconds(CAST(substr(f[1], 15, 3) AS INT)) AS access_time,
       f[2] AS ip, {_IPNUM.format(ip='f[2]')} AS ip_num, f[3] AS host, f[4] AS path, f[5] AS agent
FROM {_FIELDS}
WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{{17}}') AND CAST(substr(f[1], 13, 2) AS INT) < 60
  AND try_strptime(substr(f[1], 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
"""

IP_NUMBERS_SQL = f"""
SELECT ip, {_IPNUM.format(ip='ip')} AS ip_num FROM (SELECT DISTINCT f[2] AS ip FROM {_FIELDS} WHERE len(f) >= 2)
"""

GEOLOCATE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM ({REQUESTS_SQL})),
m AS (
  SELECT r.*, g.lo AS range_lo, g.country, g.province, g.city, g.isp, g.country_code,
         row_number() OVER (PARTITION BY r.rid ORDER BY g.lo DESC NULLS LAST, g.hi DESC) AS rn
  FROM r LEFT JOIN ip_ranges g ON r.ip_num BETWEEN g.lo AND g.hi
)
SELECT access_time, ip, ip_num, host, path, range_lo, country, province, city, isp, country_code
FROM m WHERE rn = 1
"""

TRAFFIC_BY_PROVINCE_SQL = f"""
SELECT country, province, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT ip_num) AS BIGINT) AS ips
FROM ({GEOLOCATE_SQL}) GROUP BY country, province
"""

TRAFFIC_BY_ISP_SQL = f"""
SELECT isp, CAST(access_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests
FROM ({GEOLOCATE_SQL}) GROUP BY 1, 2
"""

TOP_HOSTS_PER_COUNTRY_SQL = f"""
SELECT country, host, requests, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY requests DESC, host) AS rank
  FROM (SELECT country, host, CAST(count(*) AS BIGINT) AS requests FROM ({GEOLOCATE_SQL})
        WHERE country IS NOT NULL GROUP BY country, host))
WHERE rank <= 3
"""

IPS_BY_COUNTRY_SQL = f"""
SELECT country, CAST(access_time AS DATE) AS day, CAST(count(DISTINCT ip_num) AS BIGINT) AS ips
FROM ({GEOLOCATE_SQL}) WHERE country IS NOT NULL AND ip_num IS NOT NULL
GROUP BY country, CAST(access_time AS DATE)
"""

EXPORT_GEOLOCATED_TRAFFIC_SQL = f"""
SELECT access_time, CAST(access_time AS DATE) AS day, ip, ip_num, host, path, range_lo,
       country, province, city
FROM ({GEOLOCATE_SQL})
"""

IP_RANGE_OVERLAPS_SQL = """
SELECT a.start_ip AS a_start_ip, a.lo AS a_lo, a.hi AS a_hi, b.start_ip AS b_start_ip,
       b.lo AS b_lo, b.hi AS b_hi, least(a.hi, b.hi) - b.lo + 1 AS shared
FROM ip_ranges a JOIN ip_ranges b
  ON a.lo <= b.lo AND b.lo <= a.hi AND b.lo <= b.hi AND (a.lo < b.lo OR (a.lo = b.lo AND a.start_ip < b.start_ip))
UNION ALL
SELECT start_ip, lo, hi, NULL, NULL, NULL, NULL FROM ip_ranges WHERE lo > hi
"""

_DOTTED = """CASE WHEN {0} BETWEEN 0 AND 4294967295
  THEN concat_ws('.', {0} >> 24, ({0} >> 16) & 255, ({0} >> 8) & 255, {0} & 255) END"""

DISJOINT_IP_RANGES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY lo, hi, start_ip DESC) AS n FROM ip_ranges WHERE lo <= hi),
edges AS (SELECT lo AS edge FROM r UNION SELECT hi + 1 FROM r),
owned AS (SELECT edge, max(n) AS n FROM edges LEFT JOIN r ON lo <= edge AND edge <= hi GROUP BY edge),
changed AS (SELECT * FROM owned QUALIFY n IS DISTINCT FROM lag(n) OVER (ORDER BY edge)),
runs AS (SELECT n, edge AS a, lead(edge) OVER (ORDER BY edge) - 1 AS b FROM changed)
SELECT {_DOTTED.format("a")} AS start_ip, {_DOTTED.format("b")} AS end_ip, a AS lo, b AS hi,
       {", ".join(PLACE_COLUMNS)}
FROM runs JOIN r USING (n)
"""
