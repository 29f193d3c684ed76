"""Typed views of the landed register and login logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ, in_local_days, json_scalar, local_day, platform_to_os


def parse_register_events(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per landed registration row: time, game, local_day, uid, platform, os, load_time."""
    return log.select(
        "time",
        "game_name",
        local_day("time", tz).alias("local_day"),
        json_scalar("data", "uid").alias("uid"),
        json_scalar("data", "platform").alias("platform"),
        "load_time",
    ).withColumn("os", platform_to_os("platform")).select(
        "time", "game_name", "local_day", "uid", "platform", "os", "load_time"
    )


def parse_login_events(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per landed login row: time, game, local_day, uid, load_time."""
    return log.select(
        "time",
        "game_name",
        local_day("time", tz).alias("local_day"),
        json_scalar("data", "uid").alias("uid"),
        "load_time",
    )


def register_keys(log: DataFrame, first: dt.date, last: dt.date, tz: str = DEFAULT_TZ) -> DataFrame:
    """Registration events of local days ``first``..``last`` as (reg_date, game_name, os, uid).

    The day range is applied as a UTC time range so it is pushed to the scan.
    """
    return (
        log.where(in_local_days("time", first, last, tz))
        .select(
            local_day("time", tz).alias("reg_date"),
            "game_name",
            platform_to_os(json_scalar("data", "platform")).alias("os"),
            json_scalar("data", "uid").alias("uid"),
        )
    )


def login_uids(log: DataFrame, first: dt.date, last: dt.date, tz: str = DEFAULT_TZ) -> DataFrame:
    """Login rows of local days ``first``..``last`` with a usable uid: (local_day, game_name, uid)."""
    return (
        log.where(in_local_days("time", first, last, tz))
        .select(local_day("time", tz).alias("local_day"), "game_name", json_scalar("data", "uid").alias("uid"))
        .where(F.col("uid").isNotNull())
    )


def all_login_uids(log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every login row with a usable uid: (local_day, game_name, uid, time)."""
    return log.select(
        local_day("time", tz).alias("local_day"), "game_name", json_scalar("data", "uid").alias("uid"), "time"
    ).where(F.col("uid").isNotNull())


def daily_active_uids(logins: DataFrame) -> DataFrame:
    """Distinct (game_name, local_day, uid) among login rows with a usable uid.

    A grouping with no aggregate: a partial hash aggregate dedupes map-side, so the
    shuffle carries one row per key and map task, however hot a single account is.
    """
    return logins.select("game_name", "local_day", "uid").distinct()


def union_games(sources: dict[str, DataFrame]) -> DataFrame:
    """One log from per-game logs: each source tagged with its game, then stacked by name.

    Jobs key every join by game, so the games of one tenant run in one plan and never mix.
    """
    tagged = [df.withColumn("game_name", F.lit(game)) for game, df in sources.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
