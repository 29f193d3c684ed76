"""How many stored rows of the user tables a re-run would change, without building either version.

Stored tables come from the events that had landed when their day closed; a rebuild sees all
events.  Both versions follow from the same few facts about a player: on which days it
registered, how often, and how often in time.  So every player is looked at once, and gives the
days on which its rows change in number (``deltas``).  Their running total over all players is
the result; no table is expanded to one row a day, and the two versions are never joined.

Rows in state from before the first day are taken to have an earlier ``reg_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.operators.snapshot import KEY, STATE_COLUMNS, has_key

COUNTS = ["stored_rows", "rebuilt_rows", "removed_rows", "added_rows"]
_DELTAS = "array<struct<day: date, stored_rows: bigint, rebuilt_rows: bigint, removed_rows: bigint, added_rows: bigint>>"


def _delta(day: Column, *counts: Column | int) -> Column:
    return F.struct(day.alias("day"), *[(F.lit(c) if isinstance(c, int) else c).cast("long").alias(n) for n, c in zip(COUNTS, counts)])


def registrations(previous: DataFrame, events: DataFrame) -> DataFrame:
    """Stored rows with their ``copies``, and the registration days (``day``, ``n``, ``in_time``) of their keys.

    ``copies`` is NULL for keys that are not in ``previous``.  Keys with a NULL part stay apart,
    each registration day being a row of its own.
    """
    stored = previous.groupBy(*STATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    daily = events.groupBy(*KEY, F.col("reg_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count_if("in_time").alias("in_time"))
    days = F.array_sort(F.collect_list(F.struct("day", "n", "in_time"))).alias("days")
    joined = stored.where(has_key()).join(daily.where(has_key()).groupBy(*KEY).agg(days), KEY, "full")
    loose = stored.where(~has_key()).withColumn("days", F.lit(None).cast(joined.schema["days"].dataType))
    alone = daily.where(~has_key()).select(
        *KEY, F.col("day").alias("reg_date"), F.lit(None).cast("long").alias("copies"), F.array(F.struct("day", "n", "in_time")).alias("days")
    )
    return joined.unionByName(loose).unionByName(alone)


def snapshot_deltas(users: DataFrame, first: dt.date) -> DataFrame:
    """Changes in the number of snapshot rows, from ``registrations``."""
    carried = F.col("copies").isNotNull()
    # A new user's stored and rebuilt rows are equal only if its first registration landed in time.
    same = carried | (F.col("days")[0]["in_time"] > 0)
    copies = F.coalesce("copies", F.lit(0))

    def step(done: Column, e: Column) -> Column:
        stored = F.when(e["in_time"] > 0, F.greatest(done["stored"], F.lit(1)) * e["in_time"]).otherwise(done["stored"])
        rebuilt = F.greatest(done["rebuilt"], F.lit(1)) * e["n"]
        removed = F.when(same, F.greatest(stored - rebuilt, F.lit(0))).otherwise(stored)
        added = F.when(same, F.greatest(rebuilt - stored, F.lit(0))).otherwise(rebuilt)
        now = [stored, rebuilt, removed, added]
        change = _delta(e["day"], *[x - done[k] for x, k in zip(now, ("stored", "rebuilt", "removed", "added"))])
        names = ("stored", "rebuilt", "removed", "added")
        return F.struct(*[x.cast("long").alias(k) for x, k in zip(now, names)], F.concat(done["out"], F.array(change)).alias("out"))

    start = F.struct(
        *[x.cast("long").alias(k) for x, k in zip((copies, copies, F.lit(0), F.lit(0)), ("stored", "rebuilt", "removed", "added"))],
        F.when(carried, F.array(_delta(F.lit(first), copies, copies, 0, 0))).otherwise(F.array()).cast(_DELTAS).alias("out"),
    )
    days = F.coalesce("days", F.array().cast("array<struct<day: date, n: bigint, in_time: bigint>>"))
    return users.select("game_name", F.inline(F.aggregate(days, start, step, lambda done: done["out"])))


def late_only_days(logins: DataFrame) -> DataFrame:
    """Days on which a player's logins all landed late, as sorted ``late_days`` for each (game_name, uid)."""
    days = logins.where("uid IS NOT NULL").groupBy("game_name", "uid", "local_day").agg(F.max("in_time").alias("in_time"))
    return days.where("NOT in_time").groupBy("game_name", "uid").agg(F.array_sort(F.collect_list("local_day")).alias("late_days"))


def bitmap_deltas(users: DataFrame, bitmaps: DataFrame, late: DataFrame, first: dt.date) -> DataFrame:
    """Changes in the number of bitmap rows; from a late day on, a player's stored bitmaps differ."""
    carried = bitmaps.groupBy("game_name", "uid").agg(F.count(F.lit(1)).alias("rebuilt"))
    carried = carried.select("game_name", "uid", F.lit(None).cast("date").alias("since"), F.col("rebuilt").alias("stored"), "rebuilt")
    in_time = F.filter("days", lambda e: e["in_time"] > 0)
    opening = F.struct(F.col("days")[0]["day"].alias("since"), F.col("days")[0]["in_time"].alias("stored"), F.col("days")[0]["n"].alias("rebuilt"))
    stored_later = F.struct(F.try_element_at(in_time, F.lit(1))["day"].alias("since"), F.try_element_at(in_time, F.lit(1))["in_time"].alias("stored"), F.lit(0).cast("long").alias("rebuilt"))
    apart = (F.col("days")[0]["in_time"] == 0) & (F.size(in_time) > 0)
    seeds = users.where("copies IS NULL").select("game_name", "uid", F.inline(F.when(apart, F.array(opening, stored_later)).otherwise(F.array(opening))))

    rows = carried.unionByName(seeds).join(late, ["game_name", "uid"], "left")
    # A bitmap's first character is always 1, so a late login on that day changes nothing.
    differs = F.array_min(F.filter("late_days", lambda d: F.col("since").isNull() | (d > F.col("since"))))
    # The sum over equal rows first: few combinations of days are left.
    rows = rows.withColumn("differs", differs).select("game_name", F.coalesce("since", F.lit(first)).alias("begins"), "differs", "stored", "rebuilt")
    kinds = rows.groupBy("game_name", "begins", "differs").agg(
        F.sum("stored").alias("stored"), F.sum("rebuilt").alias("rebuilt"),
        F.sum(F.greatest(F.col("stored") - F.col("rebuilt"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("rebuilt") - F.col("stored"), F.lit(0))).alias("added"),
    )
    begin = _delta(F.col("begins"), F.col("stored"), F.col("rebuilt"), F.col("removed"), F.col("added"))
    change = _delta(F.col("differs"), 0, 0, F.col("stored") - F.col("removed"), F.col("rebuilt") - F.col("added"))
    return kinds.select("game_name", F.inline(F.when(F.col("differs").isNull(), F.array(begin)).otherwise(F.array(begin, change))))


def running_counts(deltas: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``dtstatdate``, ``game_name`` and the four counts for every day on which a game has rows."""
    by_day = deltas.groupBy("game_name", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    grid = by_day.select("game_name").distinct().select("game_name", days)
    same = grid["game_name"].eqNullSafe(by_day["game_name"]) & (grid["day"] == by_day["day"])
    filled = grid.join(by_day, same, "left").select(grid["game_name"], grid["day"], *COUNTS)
    until = Window.partitionBy("game_name").orderBy("day")
    totals = filled.select(F.col("day").alias("dtstatdate"), "game_name", *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in COUNTS])
    return totals.where("stored_rows + rebuilt_rows > 0")
