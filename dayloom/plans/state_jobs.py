"""Jobs that look after the stored user state: its history, faulty rows, late logins and daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ, json_scalar, local_day
from dayloom.operators.bitmap_checks import faulty_bitmaps
from dayloom.operators.events import all_login_uids, register_keys
from dayloom.operators.history import counted, history_changes
from dayloom.operators.patches import apply_patches, find_patches
from dayloom.operators.player_sketches import daily_sketches
from dayloom.plans.warehouse import Warehouse


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _days_of(rows: DataFrame, column: str) -> list[dt.date | None]:
    """The days that ``rows`` touch: one small value for each."""
    return [r[0] for r in rows.select(column).distinct().collect()]


# ---- registration history -------------------------------------------------------------


def start_history(wh: Warehouse, snapshot: DataFrame) -> int:
    """Begin the history with a stored snapshot of one day."""
    return wh.history.import_state(counted(snapshot))


def extend_history(wh: Warehouse, register_log: DataFrame, first: dt.date, last: dt.date, tz: str = DEFAULT_TZ) -> int:
    """Add the days ``first``..``last`` to the history; returns the number of changed rows.

    Only these days' changes are written, and writing them again gives the same history.
    """
    wh.history.check_gap(first)
    known = wh.history.read().where(F.col("first_day") < F.lit(first))
    changes = history_changes(known, register_keys(register_log, first, last, tz))
    return wh.history.replace_days(changes, _dates(first, last))


# ---- faulty bitmaps -----------------------------------------------------------------------


def quarantine_bitmaps(wh: Warehouse, bitmaps: DataFrame, snapshot: DataFrame) -> int:
    """Set the faulty rows of stored ``bitmaps`` aside; returns how many.

    The daily job reads this table and carries none of its rows on.  ``snapshot`` is that of the
    same day.  Checking a day again replaces its rows.
    """
    return wh.quarantine.replace_days(faulty_bitmaps(bitmaps, snapshot), _days_of(bitmaps, "dtstatdate"))


# ---- late logins ---------------------------------------------------------------------------


def late_logins(login_log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """(game_name, uid, local_day) of logins that landed after their own local day."""
    late = login_log.where(local_day("load_time", tz) > local_day("time", tz))
    return late.select("game_name", json_scalar("data", "uid").alias("uid"), local_day("time", tz).alias("local_day"))


def patch_late_logins(wh: Warehouse, login_log: DataFrame, as_of: dt.date, tz: str = DEFAULT_TZ) -> int:
    """Store a patch for every late login that the bitmaps of ``as_of`` miss; returns how many.

    The bitmaps stay as they are.  A run replaces the patches of the days it finds late logins for.
    """
    late = late_logins(login_log, tz).where(F.col("local_day") <= F.lit(as_of))
    return wh.patches.replace_days(find_patches(wh.bitmap.scan_day(as_of), late), _days_of(late, "local_day"))


def patched_bitmaps(wh: Warehouse, day: dt.date) -> DataFrame:
    """The stored bitmaps of ``day`` with all patches applied: what a full rebuild would store."""
    return apply_patches(wh.bitmap.scan_day(day), wh.patches.read().where(F.col("day") <= F.lit(day)))


# ---- daily player summaries --------------------------------------------------------------------


def summarise_players(wh: Warehouse, login_log: DataFrame, days: list[dt.date] | None = None, tz: str = DEFAULT_TZ) -> int:
    """Store the daily player sketches of ``days`` (by default all days in the log); others stay as they are."""
    logins = all_login_uids(login_log, tz)
    if days is None:
        days = _days_of(logins, "local_day")
    return wh.sketches.replace_days(daily_sketches(logins.where(F.col("local_day").isin(days))), days)
