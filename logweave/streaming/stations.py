"""Each user's last known station, kept current from the live station log.

Lines arrive in no time order, so a batch only tells where its users were at the latest time within that batch.
Such findings can be merged in any order and any number of times with the same result, which makes late lines,
repeated lines and replayed batches harmless. The stored table takes one small update per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.materialize import cached
from logweave.operators.quarantine import rejected_rows, valid_rows
from logweave.plans.cells import CELL_EVENTS_SQL, parse_cell_lines
from logweave.session import job_dir
from logweave.streaming.runner import run_stream
from logweave.streaming.sinks import SNAPSHOT_EVERY, read_latest, versioned_sink
from logweave.streaming.sources import table_stream

# ``stations`` lists all stations with an event at that time, the one that counts first.
PLACES = "user string, last_seen timestamp, stations array<struct<exited: boolean, station: string>>"


def last_places(events: DataFrame) -> DataFrame:
    """The stations of each user's latest events (``user``, ``last_seen``, ``station``, ``exited``), see ``PLACES``.

    A station with both an entry and an exit at that time counts as exited. Entered stations come before exited
    ones, then the smallest comes first."""
    stations = events.groupBy("user", "last_seen", "station").agg(F.max("exited").alias("exited"))
    moments = stations.groupBy("user", "last_seen").agg(
        F.sort_array(F.collect_list(F.struct("exited", "station"))).alias("stations"))
    latest = moments.groupBy("user").agg(F.max(F.struct("last_seen", "stations")).alias("latest"))
    return latest.select("user", "latest.*")


def merged_places(places: DataFrame) -> DataFrame:
    """One row per user out of the findings of several batches."""
    return last_places(places.select("user", "last_seen", F.inline("stations")))


def live_user_stations(lines: DataFrame, folder: str, once: bool = True,
                       snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Keeps the table of users' last stations under ``folder`` current from a stream of log lines.

    Each batch adds the users seen in it to the table and its invalid lines to ``folder/rejects``. A later call goes
    on from the progress saved there. Returns the table: ``user``, ``station``, ``last_seen`` and ``present``, whether
    the user entered the station and has not left it.
    """
    update = versioned_sink(f"{folder}/places", ["user"], snapshot_every, merged_places)

    def write(batch: DataFrame, epoch: int) -> None:
        with cached(parse_cell_lines(batch)) as parsed:
            events = valid_rows(parsed).select("user", F.col("event_time").alias("last_seen"), "station",
                                               (~F.col("is_entry")).alias("exited"))
            update(last_places(events), epoch)
            rejected_rows(parsed, "line").write.mode("overwrite").parquet(f"{folder}/rejects/epoch={epoch}")

    run_stream(lines.writeStream.foreachBatch(write), f"{folder}/checkpoint", once=once)
    spark = lines.sparkSession
    places = read_latest(spark, f"{folder}/places", ["user"], spark.createDataFrame([], PLACES).schema,
                         merge=merged_places)
    first = F.col("stations")[0]
    return places.select("user", first["station"].alias("station"), "last_seen", (~first["exited"]).alias("present"))


def run_live_user_stations(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Starts anew on each call; with a ``run_id`` it goes on where the earlier call with that id stopped."""
    out = job_dir(spark, "live_user_stations", folder, fresh=True, run_id=run_id)
    return live_user_stations(table_stream(spark, folder, "cell_log"), out)


# Reference SQL (DuckDB dialect) over the table cell_log(line).
LAST_STATIONS_SQL = f"""
SELECT "user", station, last_seen, NOT exited AS present FROM (
  SELECT "user", station, event_time AS last_seen, bool_or(NOT is_entry) AS exited
  FROM ({CELL_EVENTS_SQL}) GROUP BY "user", station, event_time)
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY last_seen DESC, exited, station) = 1
"""
