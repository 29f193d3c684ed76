"""Reports on the stored user state and its upkeep: re-run impact, activity ledger, history, overlap, quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ, in_local_days, json_scalar, local_day, platform_to_os
from dayloom.operators import impact
from dayloom.operators.history import intervals
from dayloom.operators.membership import base_ledger
from dayloom.operators.player_sketches import weekly_overlap
from dayloom.plans.state_jobs import extend_history, quarantine_bitmaps, start_history, summarise_players
from dayloom.plans.user_jobs import build_activity_days, build_register_days, checked_state
from dayloom.plans.user_queries import STATE_DAY, WINDOW_FIRST, WINDOW_LAST, new_warehouse
from dayloom.plans.user_reports import end_of_window_bitmaps
from dayloom.sources import landed
from dayloom.sources.csv_records import record_cells


def rerun_impact(spark: SparkSession, tables_dir: str, first: dt.date = WINDOW_FIRST, last: dt.date = WINDOW_LAST, tz: str = DEFAULT_TZ) -> DataFrame:
    """Stored snapshot and bitmap rows that late events have made wrong, per day and game; nothing is written."""
    in_time = (local_day("load_time", tz) <= local_day("time", tz)).alias("in_time")
    uid = json_scalar("data", "uid").alias("uid")
    registered = landed.register_log(spark, tables_dir).where(in_local_days("time", first, last, tz)).select(
        local_day("time", tz).alias("reg_date"), "game_name", platform_to_os(json_scalar("data", "platform")).alias("os"), uid, in_time
    )
    logins = landed.login_log(spark, tables_dir).where(in_local_days("time", first, last, tz)).select(
        local_day("time", tz).alias("local_day"), "game_name", uid, in_time
    )
    users = impact.registrations(checked_state(landed.user_reg_prev(spark, tables_dir), first), registered)
    bitmaps = checked_state(landed.user_bitmap_prev(spark, tables_dir), first)
    deltas = {
        "snapshot": impact.snapshot_deltas(users, first),
        "bitmap": impact.bitmap_deltas(users, bitmaps, impact.late_only_days(logins), first),
    }
    parts = [impact.running_counts(rows, first, last).select(F.lit(table).alias("table_name"), "*") for table, rows in deltas.items()]
    return parts[0].unionByName(parts[1])


def active_base_ledger(spark: SparkSession, tables_dir: str, first: dt.date = WINDOW_FIRST, last: dt.date = WINDOW_LAST) -> DataFrame:
    """Weekly active players of each game day by day: who joined, returned and lapsed."""
    return base_ledger(end_of_window_bitmaps(spark, tables_dir, WINDOW_FIRST, last), first, last)


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window's snapshots as intervals with equal copies, read from the stored history."""
    wh = new_warehouse(spark, "snapshot-history")
    start_history(wh, checked_state(landed.user_reg_prev(spark, tables_dir), WINDOW_FIRST))
    extend_history(wh, landed.register_log(spark, tables_dir), WINDOW_FIRST, WINDOW_LAST)
    return intervals(wh.history.read(), WINDOW_FIRST, WINDOW_LAST)


def weekly_player_overlap(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 3, 14), last: dt.date = WINDOW_LAST) -> DataFrame:
    """Weekly players per game, those who stayed and those who play another game, from stored daily sketches."""
    wh = new_warehouse(spark, "player-sketches")
    summarise_players(wh, landed.login_log(spark, tables_dir))
    return weekly_overlap(wh.sketches.read(), first, last)


def bitmap_quarantine_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first window day's bitmaps, built without the faulty rows of the day before."""
    wh = new_warehouse(spark, "quarantine-run")
    bitmaps, snapshot = landed.user_bitmap_prev(spark, tables_dir), landed.user_reg_prev(spark, tables_dir)
    quarantine_bitmaps(wh, bitmaps.where(F.col("dtstatdate") == F.lit(STATE_DAY)), snapshot)
    build_register_days(wh, landed.register_log(spark, tables_dir), WINDOW_FIRST, WINDOW_FIRST, previous=snapshot)
    build_activity_days(wh, landed.login_log(spark, tables_dir), WINDOW_FIRST, WINDOW_FIRST, previous=bitmaps)
    return wh.bitmap.scan_day(WINDOW_FIRST)


def csv_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every landed CSV export, with its column's name."""
    return record_cells(landed.ad_export_lines(spark, tables_dir))
