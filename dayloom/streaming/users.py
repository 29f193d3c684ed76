"""Stream maintenance of the user tables from the register and login logs.

Rows may arrive days late and more than once.  Each micro-batch stores its parsed rows
(idempotently, by batch id) and then rebuilds the derived day partitions from the first
day the batch touched to the latest day seen so far, with the same range functions the
batch jobs use.  A late row therefore corrects its own day and every later one, and once
the streams have caught up and the days are carried to the end of the window, the state
equals the batch rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.events import DEFAULT_TZ, json_scalar, local_day, platform_to_os
from dayloom.operators.snapshot import register_range
from dayloom.plans.user_jobs import day_list, write_bitmap_days
from dayloom.plans.warehouse import Warehouse
from dayloom.sources.store import DayTable, previous_day
from dayloom.streaming.batches import BatchStore, batch_key, run_until_caught_up

REGISTER_EVENTS = T.StructType(
    [T.StructField(c, t, True) for c, t in [("reg_date", T.DateType()), ("game_name", T.StringType()),
                                            ("os", T.StringType()), ("uid", T.StringType())]]
)
LOGIN_COUNTS = T.StructType(
    [T.StructField(c, t, True) for c, t in [("game_name", T.StringType()), ("local_day", T.DateType()),
                                            ("uid", T.StringType()), ("rows", T.LongType())]]
)
DAILY_ACTIVE = T.StructType(
    [T.StructField(c, t, True) for c, t in [("game_name", T.StringType()), ("local_day", T.DateType()),
                                            ("active_users", T.LongType()), ("login_rows", T.LongType())]]
)


class UserStreams:
    """Keeps one warehouse's snapshot, bitmap and daily actives current from streamed logs.

    ``previous_snapshot`` and ``previous_bitmaps`` hold the state of the day before
    ``first``; the window ``first``..``last`` bounds the days that are maintained.
    """

    def __init__(
        self,
        wh: Warehouse,
        previous_snapshot: DataFrame,
        previous_bitmaps: DataFrame | None,
        first: dt.date,
        last: dt.date,
        tz: str = DEFAULT_TZ,
    ):
        self.wh = wh
        self.spark = wh.spark
        self.prev_snapshot = previous_snapshot.where(F.col("dtstatdate") == F.lit(previous_day(first)))
        self.prev_bitmaps = (
            previous_bitmaps.where(F.col("dtstatdate") == F.lit(previous_day(first)))
            if previous_bitmaps is not None
            else None
        )
        self.first, self.last, self.tz = first, last, tz
        root = wh.root.rstrip("/")
        self.register_store = BatchStore(self.spark, f"{root}/_stream/register_events", REGISTER_EVENTS)
        self.login_store = BatchStore(self.spark, f"{root}/_stream/login_counts", LOGIN_COUNTS)
        self.daily_active = DayTable(self.spark, f"{root}/daily_active_users", DAILY_ACTIVE, "local_day")
        self.checkpoint: str | None = None
        self.register_seen: dt.date | None = None
        self.login_seen: dt.date | None = None

    # ---- parsing of one micro-batch -------------------------------------------------

    def _in_window(self, day: F.Column) -> F.Column:
        return day.between(F.lit(self.first), F.lit(self.last))

    def _register_rows(self, batch: DataFrame) -> DataFrame:
        day = local_day("time", self.tz)
        return batch.select(
            day.alias("reg_date"),
            "game_name",
            platform_to_os(json_scalar("data", "platform")).alias("os"),
            json_scalar("data", "uid").alias("uid"),
        ).where(self._in_window(F.col("reg_date")))

    def _login_counts(self, batch: DataFrame) -> DataFrame:
        rows = batch.select(
            "game_name", local_day("time", self.tz).alias("local_day"), json_scalar("data", "uid").alias("uid")
        ).where(F.col("uid").isNotNull())
        return rows.groupBy("game_name", "local_day", "uid").agg(F.count(F.lit(1)).alias("rows"))

    # ---- rebuilds ---------------------------------------------------------------------

    def _start(self, table: DayTable, touched: dt.date) -> dt.date:
        """First day to rebuild: the touched day when its previous day is already built."""
        day = max(touched, self.first)
        if day > self.first and previous_day(day) not in set(table.committed_days()):
            return self.first
        return day

    def rebuild_snapshot(self, touched: dt.date, upto: dt.date) -> None:
        """Rebuild snapshot days from ``touched`` (or the first unbuilt day) to ``upto``."""
        from_day = self._start(self.wh.snapshot, touched)
        upto = min(upto, self.last)
        if from_day > upto:
            return
        if from_day == self.first:
            previous = self.prev_snapshot
        else:
            previous = self.wh.snapshot.scan_day(previous_day(from_day))
        events = self.register_store.read().where(F.col("reg_date").between(F.lit(from_day), F.lit(upto)))
        out = register_range(previous, events, from_day, upto)
        self.wh.snapshot.replace_days(out, day_list(from_day, upto))

    def rebuild_bitmap(self, touched: dt.date, upto: dt.date) -> None:
        """Rebuild bitmap days from ``touched`` (or the first unbuilt day) to ``upto``."""
        from_day = self._start(self.wh.bitmap, touched)
        upto = min(upto, self.last)
        if from_day > upto:
            return
        if from_day == self.first:
            previous = self.prev_bitmaps
        else:
            previous = self.wh.bitmap.scan_day(previous_day(from_day))
        seeds = self.wh.snapshot.scan_where_equal("reg_date", from_day, upto)
        counts = self.login_store.read().where(F.col("local_day").between(F.lit(from_day), F.lit(upto)))
        write_bitmap_days(self.wh, previous, seeds, counts.select("game_name", "local_day", "uid"), from_day, upto)

    def rebuild_daily_active(self, days: list[dt.date]) -> None:
        counts = self.login_store.read().where(F.col("local_day").isin(days))
        per_uid = counts.groupBy("game_name", "local_day", "uid").agg(F.sum("rows").alias("rows"))
        out = per_uid.groupBy("game_name", "local_day").agg(
            F.count(F.lit(1)).alias("active_users"), F.sum("rows").cast("long").alias("login_rows")
        )
        self.daily_active.replace_days(out, days)

    # ---- micro-batch handlers ----------------------------------------------------------

    def on_register_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's registrations and rebuild the snapshot days they change.

        Days are kept current up to the latest event day seen so far; a late row
        rebuilds its own day and every later one, and the bitmaps built for them.
        """
        rows = self._register_rows(batch)
        obs = Observation(f"register_batch_{batch_id}")
        self.register_store.write(
            rows.observe(obs, F.min("reg_date").alias("first"), F.max("reg_date").alias("last")),
            batch_key(self.checkpoint, batch_id),
        )
        touched, latest = obs.get.get("first"), obs.get.get("last")
        if touched is not None:
            # Days built before a restart count as seen.
            self.register_seen = max(filter(None, [self.register_seen, latest, *self.wh.snapshot.committed_days()[-1:]]))
            self.rebuild_snapshot(touched, self.register_seen)
            bitmaps = self.wh.bitmap.committed_days()
            if bitmaps and touched <= bitmaps[-1]:
                self.rebuild_bitmap(touched, bitmaps[-1])

    def on_login_batch(self, batch: DataFrame, batch_id: int, with_bitmap: bool = False) -> None:
        """Store the batch's per-user login counts, then rebuild the daily actives of the
        days it touched and, with ``with_bitmap``, the bitmap days it changes."""
        key = batch_key(self.checkpoint, batch_id)
        self.login_store.write(self._login_counts(batch), key)
        counts = self.login_store.read_batch(key)
        # The days one micro-batch touches: a handful of rows, read back to the driver.
        days = sorted(r[0] for r in counts.select("local_day").distinct().collect() if r[0] is not None)
        if days:
            self.rebuild_daily_active(days)
            in_window = [d for d in days if self.first <= d <= self.last]
            if with_bitmap and in_window:
                self.login_seen = max(filter(None, [self.login_seen, in_window[-1], *self.wh.bitmap.committed_days()[-1:]]))
                self.rebuild_bitmap(in_window[0], self.login_seen)

    # ---- runners ------------------------------------------------------------------------

    def follow_register(self, stream: DataFrame, checkpoint: str) -> None:
        self.checkpoint = checkpoint
        run_until_caught_up(stream, self.on_register_batch, checkpoint, "register_log_stream")

    def follow_logins(self, stream: DataFrame, checkpoint: str, with_bitmap: bool = False) -> None:
        self.checkpoint = checkpoint
        run_until_caught_up(stream, lambda b, i: self.on_login_batch(b, i, with_bitmap), checkpoint, "login_log_stream")

    def finish_snapshot(self) -> None:
        """Carry the snapshot to the end of the window once the stream has caught up."""
        built = self.wh.snapshot.committed_days()
        self.rebuild_snapshot(built[-1] + dt.timedelta(days=1) if built else self.first, self.last)

    def finish_bitmap(self) -> None:
        """Carry the bitmaps to the end of the window once both streams have caught up."""
        self.finish_snapshot()
        built = self.wh.bitmap.committed_days()
        self.rebuild_bitmap(built[-1] + dt.timedelta(days=1) if built else self.first, self.last)
