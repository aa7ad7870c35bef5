"""Forecasts of clicks per site: what they learn, and what they must not look at."""

from __future__ import annotations

import datetime as dt

from logweave.plans.forecasts import forecast_host_clicks, squared_errors

FIRST = dt.date(2016, 5, 2)


def _log(spark, days, clicks_of):
    rows = [(f"{FIRST + dt.timedelta(day):%Y%m%d}080000\thttp://{host}/p",)
            for day in range(days) for host in ("a.test", "b.test") for _ in range(clicks_of(host, day))]
    return spark.createDataFrame([*rows, ("no click",), (None,)], "line string")


def _rows(forecasts):
    return {(r.host, r.day): r for r in forecasts.collect()}


def _busy_weekends(host, day):
    return (6 if day % 7 >= 5 else 1) * (2 if host == "a.test" else 1)


def test_weekdays_are_learned(spark):
    forecasts = forecast_host_clicks(_log(spark, 35, _busy_weekends))
    errors = squared_errors(forecasts, ["forecast", "plain"])
    assert forecasts.count() == 14 and errors["forecast"] < 0.01 * errors["plain"]


def test_only_earlier_days_are_used(spark):
    usual = _rows(forecast_host_clicks(_log(spark, 35, _busy_weekends)))
    changed = _rows(forecast_host_clicks(_log(spark, 35, lambda h, d: 9 if d >= 28 else _busy_weekends(h, d))))
    assert {k: r.forecast for k, r in usual.items()} == {k: r.forecast for k, r in changed.items()}
    assert {r.clicks for r in changed.values()} == {9}


def test_short_logs_and_new_hosts(spark):
    assert forecast_host_clicks(_log(spark, 7, lambda h, d: 1)).count() == 0
    # b.test has its first click in the week to forecast; a.test has none there but on one day.
    got = _rows(forecast_host_clicks(_log(spark, 9, lambda h, d: int((h == "a.test") == (d < 3)))))
    assert {host for host, _ in got} == {"a.test"} and len(got) == 7
    assert sum(r.clicks for r in got.values()) == 1 and all(r.forecast == 1 for r in got.values())
