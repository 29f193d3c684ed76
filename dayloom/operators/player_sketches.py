"""Small daily summaries of a game's players that can be united, intersected and counted.

Each game and day has one theta sketch of its players, at most about a megabyte however many
there are.  Weeks, players who stayed and players shared between games are then set operations
on sketches; the log is not read again, and a late login changes only its own day's sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 17
"""Log2 of the hashes that a sketch keeps; counts up to that many players are exact."""


def daily_sketches(logins: DataFrame) -> DataFrame:
    """One sketch of the distinct uids for each (local_day, game_name)."""
    return logins.where("uid IS NOT NULL").groupBy("local_day", "game_name").agg(F.theta_sketch_agg("uid", PRECISION).alias("players"))


def trailing_weeks(sketches: DataFrame, first: dt.date, last: dt.date, width: int = 7) -> DataFrame:
    """The players of the ``width`` days up to each day ``first``..``last``, as one sketch per game."""
    served = F.explode(F.sequence(F.col("local_day"), F.date_add("local_day", width - 1), F.expr("INTERVAL 1 DAY"))).alias("day")
    days = sketches.select("game_name", "players", served).where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("game_name", "day").agg(F.theta_union_agg("players", PRECISION).alias("week"))


def _count(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")


def weekly_overlap(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per game and day: players of the week, those who stayed from the week before, those who also play another game."""
    weeks = trailing_weeks(sketches, first - dt.timedelta(days=7), last)
    order = Window.partitionBy("day").orderBy("game_name")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    weeks = weeks.select(
        "*", F.theta_union_agg("week", PRECISION).over(before).alias("games_before"), F.theta_union_agg("week", PRECISION).over(after).alias("games_after")
    )
    earlier = weeks.select("game_name", F.date_add("day", 7).alias("day"), F.col("week").alias("week_before"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    grid = sketches.select("game_name").distinct().select("game_name", days)
    found = grid.join(weeks, ["game_name", "day"], "left").join(earlier, ["game_name", "day"], "left")
    others = F.when(F.col("games_before").isNull(), F.col("games_after")).when(F.col("games_after").isNull(), F.col("games_before")).otherwise(
        F.theta_union("games_before", "games_after", F.lit(PRECISION))
    )
    return found.select(
        "game_name", "day",
        _count(F.col("week")).alias("weekly_approx"),
        _count(F.theta_intersection("week", "week_before")).alias("kept_approx"),
        _count(F.theta_intersection(F.col("week"), others)).alias("shared_approx"),
    )
