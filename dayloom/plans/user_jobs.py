"""Jobs that maintain the registration snapshot and the activity bitmap.

Each job reads the previous day's state from its own table, the events of the day (or
day range) from the landed logs, and replaces exactly the days it computed.  A job
refuses to run when the day before its first day is missing while older days exist, so
history never restarts silently; ``allow_gap=True`` overrides that on purpose.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ
from dayloom.operators.bitmap import activity_rows, bitmaps_of_day
from dayloom.operators.bitmap_checks import without_rows
from dayloom.operators.events import login_uids, register_keys, union_games
from dayloom.operators.snapshot import register_range
from dayloom.plans.warehouse import Warehouse
from dayloom.sources.store import GapError, gap_ok, previous_day, remove_folder


class MissingInputError(RuntimeError):
    """A job's required upstream day has not been built."""


def checked_state(state: DataFrame, first: dt.date, allow_gap: bool = False) -> DataFrame:
    """Rows of ``state`` for the day before ``first``, after the same gap check a table gets."""
    last = state.where(F.col("dtstatdate") < F.lit(first)).agg(F.max("dtstatdate")).first()[0]
    if not gap_ok(last, first) and not allow_gap:
        raise GapError(f"state for {previous_day(first)} is missing; its last day is {last}")
    return state.where(F.col("dtstatdate") == F.lit(previous_day(first)))


def one_log(log: DataFrame | dict[str, DataFrame]) -> DataFrame:
    """A log of all games, also where each game has its own."""
    return union_games(log) if isinstance(log, dict) else log


def day_list(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def write_bitmap_days(
    wh: Warehouse,
    previous: DataFrame,
    seeds: DataFrame,
    active: DataFrame,
    first: dt.date,
    last: dt.date,
    keep: Column | None = None,
) -> int:
    """Replace the bitmap days ``first``..``last``; returns the rows written.

    Inputs as for ``activity_range``.  Stored rows of these days that satisfy ``keep`` stay.
    Each player's activity is stored once for the whole range, and each day is written
    straight from there: only one row per bitmap is shuffled, however many days there are.
    """
    path = f"{wh.root.rstrip('/')}/_work/activity-{uuid.uuid4().hex[:12]}"
    rows = activity_rows(previous, seeds, active, first, last)
    days = day_list(first, last)
    try:
        rows.hint("rebalance").write.parquet(path)
        made = wh.spark.read.schema(rows.schema).parquet(path)
        parts = [bitmaps_of_day(made, first, day) for day in days]
        if keep is not None:
            stored = wh.bitmap.read()
            parts += [stored.where((F.col("dtstatdate") == F.lit(day)) & keep) for day in days]
        return wh.bitmap.replace_days(reduce(DataFrame.unionByName, parts), days, grouped=True)
    finally:
        remove_folder(wh.spark, path)


def build_register_days(
    wh: Warehouse,
    register_log: DataFrame | dict[str, DataFrame],
    first: dt.date,
    last: dt.date,
    tz: str = DEFAULT_TZ,
    allow_gap: bool = False,
    previous: DataFrame | None = None,
) -> int:
    """Write the snapshot partitions ``first``..``last`` from the state of ``first - 1``.

    One day is the daily job; a range gives exactly what the daily job run day after day
    would, in a single Spark job.  ``previous`` names another table holding the state
    (for example the last snapshot of a warehouse being migrated); by default the state
    is this table's own day before ``first``.  The log may be one for each game, by game name.
    """
    if previous is None:
        wh.snapshot.check_gap(first, allow_gap)
        previous = wh.snapshot.scan_day(previous_day(first))
    else:
        previous = checked_state(previous, first, allow_gap)
    events = register_keys(one_log(register_log), first, last, tz)
    return wh.snapshot.replace_days(register_range(previous, events, first, last), day_list(first, last))


def build_activity_days(
    wh: Warehouse,
    login_log: DataFrame | dict[str, DataFrame],
    first: dt.date,
    last: dt.date,
    tz: str = DEFAULT_TZ,
    allow_gap: bool = False,
    previous: DataFrame | None = None,
) -> int:
    """Write the bitmap partitions ``first``..``last`` from the bitmaps of ``first - 1``.

    Needs the snapshot partitions of the same days: their rows with reg_date equal to
    the day seed new bitmaps.  ``previous`` works as in ``build_register_days``.  Bitmaps in
    quarantine for the day before ``first`` are left out.
    """
    missing = [d for d in day_list(first, last) if not wh.snapshot.is_finished(d)]
    if missing:
        raise MissingInputError(f"registration snapshot not built for {missing[0]}; build it before the bitmap")
    if previous is None:
        wh.bitmap.check_gap(first, allow_gap)
        previous = wh.bitmap.scan_day(previous_day(first))
    else:
        previous = checked_state(previous, first, allow_gap)
    if wh.quarantine.exists():
        previous = without_rows(previous, wh.quarantine.scan_day(previous_day(first)))
    seeds = wh.snapshot.scan_where_equal("reg_date", first, last)
    active = login_uids(one_log(login_log), first, last, tz)
    return write_bitmap_days(wh, previous, seeds, active, first, last)


def resume_register(wh: Warehouse, register_log: DataFrame, last: dt.date, tz: str = DEFAULT_TZ) -> dt.date:
    """Continue the snapshot chain after a stop; returns the first day rebuilt.

    That is the first unfinished day, also where later days are finished: they follow from it.
    """
    first = wh.snapshot.first_unfinished_day()
    if first is None:
        raise MissingInputError("snapshot table has no complete day to resume from")
    if first <= last:
        build_register_days(wh, register_log, first, last, tz)
    return first


def resume_activity(wh: Warehouse, login_log: DataFrame, last: dt.date, tz: str = DEFAULT_TZ) -> dt.date:
    """Continue the bitmap chain after a stop; returns the first day rebuilt."""
    first = wh.bitmap.first_unfinished_day()
    if first is None:
        raise MissingInputError("bitmap table has no complete day to resume from")
    if first <= last:
        build_activity_days(wh, login_log, first, last, tz)
    return first
