"""Named user-side jobs over a tables folder, each returning the rows it produced.

Each job that writes creates a fresh warehouse under the session's shared folder, loads
the stored state as of the day before the window (``user_reg_prev`` and
``user_bitmap_prev``), runs, and returns the partitions it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ
from dayloom.operators.events import register_keys
from dayloom.operators.snapshot import dedupe_snapshot
from dayloom.plans.user_jobs import build_activity_days, build_register_days
from dayloom.plans.warehouse import Warehouse
from dayloom.session import new_work_dir
from dayloom.sources import landed

# The event window the landed logs cover and the day their stored state is as of.
STATE_DAY = dt.date(2025, 2, 28)
WINDOW_FIRST = dt.date(2025, 3, 1)
WINDOW_LAST = dt.date(2025, 3, 28)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def build_users(spark: SparkSession, tables_dir: str, label: str, first: dt.date, last: dt.date, bitmaps: bool) -> Warehouse:
    """A new warehouse whose snapshot (and bitmap) days ``first``..``last`` are built.

    The state of the day before ``first`` is read from the stored ``user_reg_prev`` and
    ``user_bitmap_prev`` tables, with the usual gap check.
    """
    wh = new_warehouse(spark, label)
    build_register_days(
        wh, landed.register_log(spark, tables_dir), first, last, previous=landed.user_reg_prev(spark, tables_dir)
    )
    if bitmaps:
        build_activity_days(
            wh, landed.login_log(spark, tables_dir), first, last, previous=landed.user_bitmap_prev(spark, tables_dir)
        )
    return wh


def register_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily registration snapshot of the first window day."""
    wh = build_users(spark, tables_dir, "register-snapshot", WINDOW_FIRST, WINDOW_FIRST, bitmaps=False)
    return wh.snapshot.scan_day(WINDOW_FIRST)


def activity_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity bitmap of the first window day (its snapshot is built first)."""
    wh = build_users(spark, tables_dir, "activity-bitmap", WINDOW_FIRST, WINDOW_FIRST, bitmaps=True)
    return wh.bitmap.scan_day(WINDOW_FIRST)


def register_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot partitions for every window day, rebuilt in one job from the stored state."""
    wh = build_users(spark, tables_dir, "register-backfill", WINDOW_FIRST, WINDOW_LAST, bitmaps=False)
    return wh.snapshot.scan_days(WINDOW_FIRST, WINDOW_LAST)


def activity_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitmap partitions for every window day, after rebuilding the snapshots they seed from."""
    wh = build_users(spark, tables_dir, "activity-backfill", WINDOW_FIRST, WINDOW_LAST, bitmaps=True)
    return wh.bitmap.scan_days(WINDOW_FIRST, WINDOW_LAST)


def register_rebuild_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last window day's snapshot built from an empty start, as for a new tenant."""
    wh = new_warehouse(spark, "register-rebuild-empty")
    build_register_days(wh, landed.register_log(spark, tables_dir), WINDOW_FIRST, WINDOW_LAST)
    return wh.snapshot.scan_day(WINDOW_LAST)


def snapshot_dedupe(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """End-of-window snapshot with one row per (game, os, uid) and its earliest registration."""
    prev = landed.user_reg_prev(spark, tables_dir)
    events = register_keys(landed.register_log(spark, tables_dir), dt.date(1900, 1, 1), dt.date(2999, 12, 31), tz)
    return dedupe_snapshot(prev, events, WINDOW_LAST)


def gap_report(states: dict[str, DataFrame], days: list[dt.date]) -> DataFrame:
    """Per state table and requested day: the last stored day before it and whether a run may go ahead.

    One aggregate pass per table computes the answer for every requested day; it reads
    only the day column, whose Parquet statistics make it cheap.
    """
    parts = []
    for name, df in states.items():
        day_col = F.col("dtstatdate")
        lasts = df.agg(*[F.max(F.when(day_col < F.lit(d), day_col)).alias(f"last{i}") for i, d in enumerate(days)])
        pairs = F.array(
            *[F.struct(F.lit(d).alias("requested_day"), F.col(f"last{i}").alias("last_day")) for i, d in enumerate(days)]
        )
        parts.append(lasts.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    ok = F.col("last_day").isNull() | (F.col("last_day") == F.date_sub(F.col("requested_day"), 1))
    return out.select("table_name", "requested_day", "last_day", ok.alias("ok"))


def snapshot_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the stored snapshot and bitmap state allow runs on the first window day and a later one."""
    states = {
        "snapshot": landed.user_reg_prev(spark, tables_dir),
        "bitmap": landed.user_bitmap_prev(spark, tables_dir),
    }
    return gap_report(states, [WINDOW_FIRST, dt.date(2025, 3, 5)])
