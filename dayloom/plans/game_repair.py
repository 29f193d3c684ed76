"""Repair of chosen games' user tables; the other games' stored rows stay as they are.

Late events of one game need not rebuild every game: the chosen games' rows are computed
again from the state before the first repaired day, and each repaired day is written with
them beside the rows that the other games already have there.  Running a repair again gives
the same table.  A crash while days are swapped leaves them unfinished, so that the usual
resume builds them again for all games.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ
from dayloom.operators.events import login_uids, register_keys
from dayloom.operators.snapshot import register_range
from dayloom.plans.user_jobs import MissingInputError, day_list, write_bitmap_days
from dayloom.plans.warehouse import Warehouse
from dayloom.sources.store import DayTable, GapError, previous_day


def of_games(games: list[str]) -> Column:
    """True for rows of ``games``; rows without a game belong to none."""
    return F.coalesce(F.col("game_name").isin(list(games)), F.lit(False))


def _state_before(table: DayTable, first: dt.date, previous: DataFrame | None) -> DataFrame:
    """Rows of the day before ``first``; a repair without them would restart history."""
    day = previous_day(first)
    if previous is None:
        rows, found = table.scan_day(day), day in table.committed_days()
    else:
        rows = previous.where(F.col("dtstatdate") == F.lit(day))
        found = not rows.isEmpty()
    if not found:
        raise GapError(f"{table.root}: cannot repair from {first}, as the state of {day} is missing")
    return rows


def repair_register_games(
    wh: Warehouse,
    register_log: DataFrame,
    games: list[str],
    first: dt.date,
    last: dt.date,
    tz: str = DEFAULT_TZ,
    previous: DataFrame | None = None,
) -> int:
    """Rebuild the snapshot rows of ``games`` for ``first``..``last``; returns the rows written.

    ``previous`` names another table that holds the state before ``first``.
    """
    state = _state_before(wh.snapshot, first, previous).where(of_games(games))
    events = register_keys(register_log.where(of_games(games)), first, last, tz)
    others = wh.snapshot.scan_days(first, last).where(~of_games(games))
    return wh.snapshot.replace_days(register_range(state, events, first, last).unionByName(others), day_list(first, last))


def repair_activity_games(
    wh: Warehouse,
    login_log: DataFrame,
    games: list[str],
    first: dt.date,
    last: dt.date,
    tz: str = DEFAULT_TZ,
    previous: DataFrame | None = None,
) -> int:
    """Rebuild the bitmap rows of ``games`` for ``first``..``last``; returns the rows written.

    New bitmaps start from the snapshot, so repair the games' snapshot first.
    """
    missing = set(day_list(first, last)) - set(wh.snapshot.committed_days())
    if missing:
        raise MissingInputError(f"registration snapshot not built for {min(missing)}; build it before the bitmap")
    state = _state_before(wh.bitmap, first, previous).where(of_games(games))
    seeds = wh.snapshot.scan_where_equal("reg_date", first, last).where(of_games(games))
    active = login_uids(login_log.where(of_games(games)), first, last, tz)
    return write_bitmap_days(wh, state, seeds, active, first, last, keep=~of_games(games))
