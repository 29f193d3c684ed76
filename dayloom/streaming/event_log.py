"""One clean log of all events, stored by the day on which they happened.

The register and login logs arrive as one stream.  Each micro-batch is merged into the
partitions of the local days it touches; no other day is read or written.  One shuffle brings
equal events together and keeps the rows of a day in few tasks, which write them as they are.  A late event thus reaches its own day, and an event that landed twice is one
row with two ``landings``.

A row remembers the last batch that changed it and its values before.  When a batch is replayed
after a failure, the merge starts from those values, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.events import DEFAULT_TZ, local_day
from dayloom.plans.warehouse import Warehouse
from dayloom.sources.store import DayTable
from dayloom.streaming.batches import batch_key, run_until_caught_up

EVENT = ["source", "local_day", "time", "game_name", "data"]
EVENTS = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("source", T.StringType()), ("local_day", T.DateType()), ("time", T.TimestampType()), ("game_name", T.StringType()), ("data", T.StringType()),
            ("first_load_time", T.TimestampType()), ("landings", T.LongType()),
            ("batch", T.StringType()), ("load_time_before", T.TimestampType()), ("landings_before", T.LongType()),
        ]
    ]
)
# A day is merged in this many parts, each by one task.
PARTS_OF_DAY = 16


class EventDayLog:
    """Keeps the event log of one warehouse current from both landed logs."""

    def __init__(self, wh: Warehouse, tz: str = DEFAULT_TZ):
        root = wh.root.rstrip("/")
        self.tz = tz
        self.table = DayTable(wh.spark, f"{root}/event_day_log", EVENTS, "local_day")
        self.checkpoint = ""

    def events(self) -> DataFrame:
        """Every distinct event with its first landing and the number of its landings."""
        return self.table.read().select(*EVENT, "first_load_time", "landings")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the days it touches."""
        arrived = batch.withColumn("local_day", local_day("time", self.tz))
        days = [r[0] for r in arrived.select("local_day").distinct().collect()]
        if days:
            self.table.replace_days(self._merged(arrived, days, batch_key(self.checkpoint, batch_id)), days, grouped=True)

    def _merged(self, arrived: DataFrame, days: list, key: str) -> DataFrame:
        touched = F.coalesce(F.col("local_day").isin([d for d in days if d is not None]), F.lit(None in days))
        replayed = F.col("batch") == key
        stored = self.table.read().where(touched).select(
            *EVENT,
            F.when(replayed, F.col("load_time_before")).otherwise(F.col("first_load_time")).alias("first_load_time"),
            F.when(replayed, F.col("landings_before")).otherwise(F.col("landings")).alias("landings"),
            F.struct("batch", "load_time_before", "landings_before").alias("last"),
            F.lit(None).cast("timestamp").alias("new_load_time"), F.lit(0).cast("long").alias("new_landings"),
        )
        new = arrived.select(
            *EVENT, F.lit(None).cast("timestamp").alias("first_load_time"), F.lit(0).cast("long").alias("landings"),
            F.lit(None).cast(stored.schema["last"].dataType).alias("last"), F.col("load_time").alias("new_load_time"), F.lit(1).cast("long").alias("new_landings"),
        )
        part = F.pmod(F.hash("source", "time", "game_name", "data"), F.lit(PARTS_OF_DAY))
        placed = stored.unionByName(new).withColumn("part", part).repartition("local_day", "part")
        both = placed.groupBy("part", *EVENT).agg(
            F.min("first_load_time").alias("load_time_before"), F.sum("landings").alias("landings_before"),
            F.max("last").alias("last"), F.min("new_load_time").alias("new_load_time"), F.sum("new_landings").alias("new_landings"),
        )
        changed = F.col("new_landings") > 0
        return both.select(
            *EVENT,
            F.least("load_time_before", "new_load_time").alias("first_load_time"),
            (F.col("landings_before") + F.col("new_landings")).alias("landings"),
            F.when(changed, F.lit(key)).otherwise(F.col("last.batch")).alias("batch"),
            F.when(changed, F.col("load_time_before")).otherwise(F.col("last.load_time_before")).alias("load_time_before"),
            F.when(changed, F.col("landings_before")).otherwise(F.col("last.landings_before")).alias("landings_before"),
        )

    def follow(self, register_log: DataFrame, login_log: DataFrame, checkpoint: str) -> None:
        """Merge everything that has arrived in both streams, then stop; a restart goes on from there."""
        self.checkpoint = checkpoint
        both = register_log.withColumn("source", F.lit("register")).unionByName(login_log.withColumn("source", F.lit("login")))
        run_until_caught_up(both, self.on_batch, checkpoint, "event_day_log")
