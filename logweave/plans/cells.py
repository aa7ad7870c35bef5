"""Station (cell) log analytics: parsing and validation, dwell time per user and station, the
stations where each user stayed longest, visit pairing and station statistics.

A station log line is ``user,time,station,flag``: time is packed ``yyyyMMddHHmmss`` (UTC) and
flag ``1`` is an entry; every other flag is an exit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import field, packed_time, split_fields, utc_date
from logweave.operators.neighbours import ordered_neighbours
from logweave.operators.quarantine import rejected_rows, valid_rows, with_reason, write_quarantine
from logweave.operators.ranking import top_k_per_group
from logweave.session import job_dir
from logweave.sources.files import read_log, write_partitioned

EVENT_COLUMNS = ["user", "time_packed", "event_time", "station", "flag", "is_entry"]


def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with a ``reason`` column naming the first failed check (null when valid).

    Fields are split at every comma without quoting or trimming; extra fields are ignored.
    """
    parts = split_fields("line", ",")
    t = field(parts, 1)
    df = lines.select(
        "line",
        field(parts, 0).alias("user"),
        F.when(t.rlike(r"^[0-9]{14}\z"), t.try_cast("bigint")).alias("time_packed"),
        packed_time(t).alias("event_time"),
        field(parts, 2).alias("station"),
        field(parts, 3).alias("flag"),
        (field(parts, 3) == "1").alias("is_entry"),
        F.size(parts).alias("_n"), t.alias("_t"))
    checks = [
        (F.col("line").isNotNull(), "null line"),
        (F.col("_n") >= 4, "fewer than four fields"),
        (F.col("user").rlike(r"^[0-9]+\z"), "user is not digits"),
        (F.col("_t").rlike(r"^[0-9]{14}\z"), "time is not 14 digits"),
        (F.col("event_time").isNotNull(), "time is not a real time"),
        (F.col("station") != "", "empty station"),
        (F.col("flag") != "", "empty flag"),
    ]
    return with_reason(df, checks).drop("_n", "_t")


def cell_events(lines: DataFrame) -> DataFrame:
    """Valid station events, one per valid line (repeats kept)."""
    return valid_rows(parse_cell_lines(lines)).select(*EVENT_COLUMNS)


def cell_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines, verbatim, with the reason."""
    return rejected_rows(parse_cell_lines(lines), "line")


def distinct_events(events: DataFrame) -> DataFrame:
    """Events equal in user, time, station and flag counted once."""
    return events.select(*EVENT_COLUMNS).distinct()


def station_dwell(events: DataFrame) -> DataFrame:
    """Seconds per (user, station): exit times minus entry times, with entry and exit counts.

    Entries and exits are not paired, so a group with a missing event is far off; ``balanced``
    flags the groups with as many entries as exits.
    """
    secs = F.unix_seconds("event_time")
    return (distinct_events(events)
            .groupBy("user", "station")
            .agg(F.sum(F.when(F.col("is_entry"), -secs).otherwise(secs)).alias("dwell_seconds"),
                 F.count_if(F.col("is_entry")).alias("entries"),
                 F.count_if(~F.col("is_entry")).alias("exits"))
            .withColumn("balanced", F.col("entries") == F.col("exits")))


def top_stations(events: DataFrame, k: int = 2) -> DataFrame:
    """Per user, the ``k`` balanced stations with the longest dwell (ties by station)."""
    dwell = station_dwell(events).where("balanced")
    ranked = top_k_per_group(dwell, ["user"], [F.desc("dwell_seconds"), F.asc("station")], k)
    return ranked.select("user", "station", "dwell_seconds", "rank")


def top_stations_packed(events: DataFrame, k: int = 2) -> DataFrame:
    """Per user, the ``k`` stations with the largest dwell computed on packed time digits over
    every valid line, as older reports subtract ``yyyyMMddHHmmss`` numbers (08:24 to
    17:00 gives 87600). All groups take part, balanced or not."""
    # Date and time digits are summed apart: sums of whole numbers would soon leave the bigint range.
    sign = F.when(F.col("is_entry"), -1).otherwise(1)
    dates = F.sum(sign * F.expr("time_packed div 1000000"))
    dwell = (events.groupBy("user", "station")
             .agg((dates * 1_000_000 + F.sum(sign * (F.col("time_packed") % 1_000_000)))
                  .alias("dwell_packed")))
    ranked = top_k_per_group(dwell, ["user"], [F.desc("dwell_packed"), F.asc("station")], k)
    return ranked.select("user", "station", "dwell_packed", "rank")


def paired_events(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Distinct events with ``prev``/``next`` neighbours in (user, station) time order, entries
    before exits at equal times, and ``in_visit``: an entry directly followed by an exit forms a
    visit; every other event is unpaired."""
    ev = distinct_events(events).withColumn("_exit_first", ~F.col("is_entry"))
    bucket = F.floor(F.unix_seconds("event_time") / bucket_seconds)
    nb = ordered_neighbours(ev, ["user", "station"], ["event_time", "_exit_first", "flag"],
                            bucket, ["event_time", "is_entry", "flag"])
    opens = F.col("is_entry") & (F.col("next.is_entry") == F.lit(False))
    closes = ~F.col("is_entry") & (F.col("prev.is_entry") == F.lit(True))
    return (nb.withColumn("opens_visit", F.coalesce(opens, F.lit(False)))
              .withColumn("in_visit", F.col("opens_visit") | F.coalesce(closes, F.lit(False)))
              .drop("_exit_first"))


def station_visits(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """One row per visit: the entry time, the exit time that closes it and the seconds between."""
    p = paired_events(events, bucket_seconds).where("opens_visit")
    return p.select("user", "station", F.col("event_time").alias("entered"),
                    F.col("next.event_time").alias("left"),
                    (F.unix_seconds("next.event_time") - F.unix_seconds("event_time")).alias("seconds"))


def station_trips(visits: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Chains each user's visits into trips: a visit joins the running trip if it starts at most
    ``gap_seconds`` after the latest exit so far.

    Visits are chained within time buckets first, and what is left of each bucket is chained again, so a user with very
    many visits is spread over several tasks. Times are whole seconds, so half a second is added to the gap to
    include its end."""
    trips = visits.select("user", F.floor(F.unix_seconds("entered") / bucket_seconds).alias("bucket"),
                          F.col("entered").alias("started"), F.col("left").alias("ended"),
                          F.lit(1).cast("long").alias("visits"), F.array("station").alias("stations"))
    seconds = F.unix_seconds("ended") - F.unix_seconds("started")
    reach = F.concat(((seconds + gap_seconds) * 1000 + 500).cast("string"), F.lit(" milliseconds"))
    for keys in (["user", "bucket"], ["user"]):
        trips = (trips.groupBy(*keys, F.session_window("started", reach).alias("trip"))
                 .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("visits").alias("visits"),
                      F.array_distinct(F.flatten(F.collect_set("stations"))).alias("stations"))
                 .drop("trip"))
    return trips.select("user", "started", "ended", seconds.alias("seconds"), "visits",
                        F.size("stations").cast("long").alias("stations"))


def station_moves(visits: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How often users went from each station straight to each other one: ``moves``, distinct ``users``, and the
    ``share`` of all moves that leave ``from_station``. Visits count in the order of entry, then exit."""
    hour = F.floor(F.unix_seconds("entered") / bucket_seconds)
    moves = (ordered_neighbours(visits.select("user", "entered", "left", "station"), ["user"],
                                ["entered", "left", "station"], hour, ["station"])
             .select("user", F.col("station").alias("from_station"), F.col("next.station").alias("to_station"))
             .where("from_station != to_station"))
    pairs = (moves.groupBy("from_station", "to_station", "user").agg(F.count("*").alias("n"))
             .groupBy("from_station", "to_station").agg(F.sum("n").alias("moves"), F.count("*").alias("users")))
    leaving = F.sum("moves").over(Window.partitionBy("from_station"))
    return pairs.withColumn("share", F.col("moves") / leaving)


def station_peak_users(visits: DataFrame) -> DataFrame:
    """The most users present at once per station and UTC day, and the first moment of it.

    A user is present from the entry until just before the exit, on every day in between. Arrivals
    and departures are summed per second first, so a station and day has at most 86,401 rows to go
    through, however many visits there are.
    """
    day_seconds = 86_400
    stays = (visits.select("station", F.unix_seconds("entered").alias("a"), F.unix_seconds("left").alias("b"))
             .where("b > a")
             .withColumn("d", F.explode(F.expr(
                 f"sequence(floor(a / {day_seconds}), floor((b - 1) / {day_seconds}))"))))
    start = F.greatest("a", F.col("d") * day_seconds)
    end = F.least("b", (F.col("d") + 1) * day_seconds)
    changes = (stays.select("station", "d", F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("station", "d", "c.at").agg(F.sum("c.change").alias("change")))
    present = F.sum("change").over(Window.partitionBy("station", "d").orderBy("at"))
    return (changes.withColumn("present", present).groupBy("station", "d")
            .agg(F.max(F.struct("present", (-F.col("at")).alias("before"))).alias("peak"))
            .select("station", F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                    F.col("peak.present").alias("peak_users"),
                    F.timestamp_seconds(-F.col("peak.before")).alias("peak_at")))


def unpaired_station_events(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Entries without an exit and exits without an entry."""
    p = paired_events(events, bucket_seconds).where(~F.col("in_visit"))
    return p.select("user", "station", "event_time", "flag", "is_entry")


def station_user_counts(events: DataFrame) -> DataFrame:
    """Distinct users, distinct events and entries per station."""
    return (distinct_events(events).groupBy("station")
            .agg(F.count_distinct("user").alias("users"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("is_entry")).alias("entries")))


def approx_station_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per station and UTC day (HyperLogLog++, relative standard
    deviation ``rsd``; small counts are practically exact)."""
    return (events.groupBy("station", utc_date(F.col("event_time")).alias("day"))
            .agg(F.approx_count_distinct("user", rsd).alias("users_estimate")))


def approx_visit_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Visit count and approximate median and 90th percentile of visit seconds per station."""
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (visits.groupBy("station")
            .agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("station", "visits", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds")))


CLEAN_SCHEMA = ("user string, event_time timestamp, station string, flag string, "
                "is_entry boolean, day date")


def ingest_cell_log(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes distinct valid events partitioned by UTC day to ``folder/clean`` and invalid lines
    to ``folder/rejects``, replacing an earlier run. Returns both tables as read back."""
    spark = lines.sparkSession
    parsed = parse_cell_lines(lines)
    clean = (distinct_events(valid_rows(parsed).select(*EVENT_COLUMNS))
             .select("user", "event_time", "station", "flag", "is_entry",
                     utc_date(F.col("event_time")).alias("day")))
    write_partitioned(clean, f"{folder}/clean", ["day"], ["station", "user", "event_time"])
    rejects = write_quarantine(rejected_rows(parsed, "line"), f"{folder}/rejects")
    back = spark.read.schema(CLEAN_SCHEMA).parquet(f"{folder}/clean")
    return back.select("user", "event_time", "day", "station", "flag", "is_entry"), rejects


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, f"{folder.rstrip('/')}/cell_log.parquet")


def run_parse_cell_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines, parsed; invalid lines are written to the job's quarantine folder."""
    lines = _lines(spark, folder)
    write_quarantine(cell_rejects(lines), job_dir(spark, "parse_cell_log_rejects", folder))
    return cell_events(lines)


def run_cell_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "cell_log_rejects", folder)
    return write_quarantine(cell_rejects(_lines(spark, folder)), out)


def run_station_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return station_dwell(cell_events(_lines(spark, folder)))


def run_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    return top_stations(cell_events(_lines(spark, folder)))


def run_top_stations_packed(spark: SparkSession, folder: str) -> DataFrame:
    return top_stations_packed(cell_events(_lines(spark, folder)))


def run_station_visits(spark: SparkSession, folder: str) -> DataFrame:
    return station_visits(cell_events(_lines(spark, folder)))


def run_station_trips(spark: SparkSession, folder: str) -> DataFrame:
    return station_trips(run_station_visits(spark, folder))


def run_station_moves(spark: SparkSession, folder: str) -> DataFrame:
    return station_moves(station_visits(cell_events(_lines(spark, folder))))


def run_station_peak_users(spark: SparkSession, folder: str) -> DataFrame:
    return station_peak_users(run_station_visits(spark, folder))


def run_unpaired_station_events(spark: SparkSession, folder: str) -> DataFrame:
    return unpaired_station_events(cell_events(_lines(spark, folder)))


def run_station_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    return station_user_counts(cell_events(_lines(spark, folder)))


def run_approx_station_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx_station_users(cell_events(_lines(spark, folder)))


def run_approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_visit_quantiles(station_visits(cell_events(_lines(spark, folder))))


def run_ingest_cell_log(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = ingest_cell_log(_lines(spark, folder), job_dir(spark, "ingest_cell_log", folder))
    return clean


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the table cell_log(line).

_CELL_VALID = """
  len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]{14}')
  AND CAST(substr(f[2], 13, 2) AS INTEGER) < 60
  AND try_strptime(f[2], '%Y%m%d%H%M%S') IS NOT NULL AND f[3] <> '' AND f[4] <> ''
"""

CELL_EVENTS_SQL = f"""
SELECT f[1] AS "user", CAST(f[2] AS BIGINT) AS time_packed,
       strptime(f[2], '%Y%m%d%H%M%S') AS event_time, f[3] AS station, f[4] AS flag,
       f[4] = '1' AS is_entry
FROM (SELECT string_split(line, ',') AS f FROM cell_log)
WHERE {_CELL_VALID}
"""

CELL_REJECTS_SQL = f"""
SELECT line FROM (SELECT line, string_split(line, ',') AS f FROM cell_log)
WHERE line IS NULL OR NOT coalesce({_CELL_VALID}, false)
"""

_DISTINCT_EVENTS = f"""WITH ev AS (
  SELECT DISTINCT "user", time_packed, event_time, station, flag, is_entry FROM ({CELL_EVENTS_SQL})
)"""

STATION_DWELL_SQL = f"""{_DISTINCT_EVENTS}
SELECT "user", station,
       CAST(sum(CASE WHEN is_entry THEN -epoch(event_time) ELSE epoch(event_time) END) AS BIGINT)
         AS dwell_seconds,
       CAST(count(*) FILTER (WHERE is_entry) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE NOT is_entry) AS BIGINT) AS exits,
       count(*) FILTER (WHERE is_entry) = count(*) FILTER (WHERE NOT is_entry) AS balanced
FROM ev GROUP BY "user", station
"""

TOP_STATIONS_SQL = f"""
SELECT "user", station, dwell_seconds, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY dwell_seconds DESC, station) AS rank
  FROM ({STATION_DWELL_SQL}) WHERE balanced)
WHERE rank <= 2
"""

TOP_STATIONS_PACKED_SQL = f"""
SELECT "user", station, dwell_packed, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY dwell_packed DESC, station) AS rank
  FROM (SELECT "user", station,
               CAST(sum(CASE WHEN is_entry THEN -time_packed ELSE time_packed END) AS BIGINT)
                 AS dwell_packed
        FROM ({CELL_EVENTS_SQL}) GROUP BY "user", station))
WHERE rank <= 2
"""

_PAIRED = f"""{_DISTINCT_EVENTS},
o AS (
  SELECT *, lead(is_entry) OVER w AS next_entry, lead(event_time) OVER w AS next_time,
         lag(is_entry) OVER w AS prev_entry
  FROM ev WINDOW w AS (PARTITION BY "user", station ORDER BY event_time, NOT is_entry, flag)
)"""

STATION_VISITS_SQL = f"""{_PAIRED}
SELECT "user", station, event_time AS entered, next_time AS "left",
       CAST(epoch(next_time) - epoch(event_time) AS BIGINT) AS seconds
FROM o WHERE is_entry AND next_entry = false
"""

UNPAIRED_STATION_EVENTS_SQL = f"""{_PAIRED}
SELECT "user", station, event_time, flag, is_entry FROM o
WHERE NOT ((is_entry AND coalesce(next_entry = false, false))
           OR (NOT is_entry AND coalesce(prev_entry, false)))
"""

STATION_USER_COUNTS_SQL = f"""{_DISTINCT_EVENTS}
SELECT station, CAST(count(DISTINCT "user") AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE is_entry) AS BIGINT) AS entries
FROM ev GROUP BY station
"""

STATION_USERS_BY_DAY_SQL = f"""
SELECT station, CAST(event_time AS DATE) AS day, CAST(count(DISTINCT "user") AS BIGINT) AS users
FROM ({CELL_EVENTS_SQL}) GROUP BY station, CAST(event_time AS DATE)
"""

INGESTED_CELL_EVENTS_SQL = f"""{_DISTINCT_EVENTS}
SELECT "user", event_time, CAST(event_time AS DATE) AS day, station, flag, is_entry FROM ev
"""

STATION_TRIPS_SQL = f"""
WITH v AS ({STATION_VISITS_SQL}),
o AS (SELECT *, max("left") OVER (PARTITION BY "user" ORDER BY entered, "left", station
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM v),
t AS (SELECT *, count_if(latest IS NULL OR epoch(entered) > epoch(latest) + 1800) OVER (
        PARTITION BY "user" ORDER BY entered, "left", station ROWS UNBOUNDED PRECEDING) AS trip FROM o)
SELECT "user", min(entered) AS started, max("left") AS ended,
       CAST(epoch(max("left")) - epoch(min(entered)) AS BIGINT) AS seconds,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT station) AS BIGINT) AS stations
FROM t GROUP BY "user", trip
"""

STATION_MOVES_SQL = f"""
WITH v AS ({STATION_VISITS_SQL}),
n AS (SELECT "user", station AS from_station,
             lead(station) OVER (PARTITION BY "user" ORDER BY entered, "left", station) AS to_station FROM v)
SELECT from_station, to_station, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT "user") AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_station) AS share
FROM n WHERE from_station <> to_station GROUP BY from_station, to_station
"""

STATION_PEAK_USERS_SQL = f"""
WITH v AS (SELECT * FROM ({STATION_VISITS_SQL}) WHERE "left" > entered),
d AS (SELECT station, entered, "left", CAST(unnest(generate_series(
        date_trunc('day', entered), "left" - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM v),
m AS (SELECT DISTINCT station, day, greatest(entered, day) AS moment FROM d),
n AS (SELECT m.station, m.day, moment, count(*) AS users
      FROM m JOIN v ON v.station = m.station AND entered <= moment AND moment < "left" GROUP BY ALL)
SELECT station, CAST(day AS DATE) AS day, users AS peak_users, moment AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY station, day ORDER BY users DESC, moment) = 1
"""
