"""Forecasting the ad clicks of each site, a week ahead.

Three simple forecasts compete with the plain mean: the mean of the last two weeks, and both means multiplied by how busy
a weekday is over all sites. The last week that may be learned from decides between them, and the plain mean stays
unless another one is clearly better there.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import url_host, utc_date
from logweave.operators.materialize import checkpointed
from logweave.operators.quarantine import valid_rows
from logweave.plans.clicks import parse_click_lines
from logweave.sources.files import read_log

log = logging.getLogger(__name__)

WEEK = 7
METHODS = ("plain", "recent", "weekday", "recent_weekday")
# The plain mean is kept unless another forecast has at most this share of its squared error.
CLEARLY_BETTER = 0.98


def daily_host_clicks(lines: DataFrame) -> DataFrame:
    """Clicks per host and UTC date. Lines without a host or without a real click time are left out."""
    counted = (valid_rows(parse_click_lines(lines)).where("click_time is not null")
               .groupBy("url", utc_date(F.col("click_time")).alias("day")).agg(F.count("*").alias("clicks")))
    return (counted.withColumn("host", url_host(F.col("url"))).where("host is not null")
            .groupBy("host", "day").agg(F.sum("clicks").alias("clicks")))


def weekday_factors(totals: dict[dt.date, int]) -> dict[int, float]:
    """How busy each weekday is, compared with the mean of all days; 1 for weekdays that do not occur."""
    by_weekday = defaultdict(list)
    for day, clicks in totals.items():
        by_weekday[day.weekday()].append(clicks)
    mean = sum(totals.values()) / len(totals)
    return {k: sum(by_weekday[k]) / len(by_weekday[k]) / mean if by_weekday[k] else 1.0 for k in range(WEEK)}


def _all_forecasts(daily: DataFrame, totals: dict[dt.date, int], learned: Sequence[dt.date],
                   ahead: Sequence[dt.date]) -> DataFrame:
    """Every method's forecast for each day of ``ahead`` and each host with a click on a day of ``learned``, next to the
    actual ``clicks``."""
    factors = weekday_factors({day: totals[day] for day in learned})
    recent = learned[-2 * WEEK:]
    days = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(factors[day.weekday()]).alias("factor")) for day in ahead])
    levels = (daily.where(F.col("day") <= learned[-1]).groupBy("host").agg(
        (F.sum("clicks") / len(learned)).alias("plain"),
        (F.coalesce(F.sum(F.when(F.col("day") >= recent[0], F.col("clicks"))), F.lit(0)) / len(recent)).alias("recent")))
    return (levels.select("*", F.inline(days))
            .withColumns({"weekday": F.col("plain") * F.col("factor"),
                          "recent_weekday": F.col("recent") * F.col("factor")})
            .join(daily.where(F.col("day").between(ahead[0], ahead[-1])), ["host", "day"], "left")
            .select("host", "day", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"), *METHODS))


def squared_errors(forecasts: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Sum over all rows of the squared difference between each of ``columns`` and ``clicks``."""
    return forecasts.agg(*[F.coalesce(F.sum((F.col(c) - F.col("clicks")) ** 2), F.lit(0.0)).alias(c)
                           for c in columns]).first().asDict()


def forecast_host_clicks(lines: DataFrame) -> DataFrame:
    """Forecasts the clicks of each host on the last seven days of the log from all days before them.

    Returns a row per host and day: ``clicks``, the ``forecast``, and the ``plain`` one, which is the host's mean over
    all earlier days. Hosts without earlier clicks have no rows, and neither has a log of seven days or less.
    Only days with a click count as days.
    """
    daily = checkpointed(daily_host_clicks(lines))
    totals = {row.day: row.clicks for row in daily.groupBy("day").agg(F.sum("clicks").alias("clicks")).collect()}
    days = sorted(totals)
    learned, ahead = days[:-WEEK], days[-WEEK:]
    if not learned:
        return lines.sparkSession.createDataFrame([], "host string, day date, clicks long, forecast double, plain double")
    method = "plain"
    if len(learned) >= 3 * WEEK:
        errors = squared_errors(_all_forecasts(daily, totals, learned[:-WEEK], learned[-WEEK:]), METHODS)
        best = min(METHODS, key=errors.get)
        if errors[best] <= CLEARLY_BETTER * errors["plain"]:
            method = best
    return _all_forecasts(daily, totals, learned, ahead).select(
        "host", "day", "clicks", F.col(method).alias("forecast"), "plain")


def run_forecast_host_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the last week of the click log; their error and that of the plain forecast are logged."""
    forecasts = forecast_host_clicks(read_log(spark, f"{folder.rstrip('/')}/click_log.parquet"))
    errors = squared_errors(forecasts, ["forecast", "plain"])
    log.info("squared error: %.1f; of the plain forecast: %.1f", errors["forecast"], errors["plain"])
    return forecasts.drop("plain")
