"""The activity bitmap: one 0/1 character per user and day since registration.

Daily recurrence: every stored bitmap of yesterday gets '1' appended when its
(game_name, uid) logged in today and '0' otherwise (os plays no part, a NULL uid is never
active), and every snapshot row of today with ``reg_date`` = today starts at '1'.

``activity_range`` computes the recurrence for a whole day range in one job: the active
days of each (game_name, uid) become one character string over the range, and each day's
bitmap is a prefix of it appended to the row's starting bitmap.  The daily job is the
one-day case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.bitmaps import day_string

ROW_COLUMNS = ["reg_date", "game_name", "os", "uid"]
OUTPUT_COLUMNS = ["dtstatdate", *ROW_COLUMNS, "bitmap"]
ACTIVITY_KEY = ["game_name", "uid"]


def activity_strings(active: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per (game_name, uid): a string with one character per day ``first``..``last``.

    ``active`` holds (game_name, local_day, uid) login rows, repeats allowed.  They are
    made distinct per day first, so an account holding a large share of the logins
    reaches the per-user grouping as at most one row per day.
    """
    width = (last - first).days + 1
    per_day = (
        active.where(F.col("uid").isNotNull() & F.col("local_day").between(F.lit(first), F.lit(last)))
        .select(*ACTIVITY_KEY, F.datediff(F.col("local_day"), F.lit(first)).alias("idx"))
        .distinct()
    )
    return per_day.groupBy(*ACTIVITY_KEY).agg(day_string(F.collect_list("idx"), width).alias("activity"))


def activity_rows(previous: DataFrame, seeds: DataFrame, active: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per bitmap, from which ``bitmap_on`` gives its text on any day ``first``..``last``.

    ``previous``: bitmap rows (reg_date, game_name, os, uid, bitmap) of ``first - 1``.
    ``seeds``: snapshot rows (dtstatdate, reg_date, game_name, os, uid) of days in the
    range whose reg_date equals their dtstatdate, one seed per row.
    ``active``: login rows (game_name, local_day, uid).
    """
    width = (last - first).days + 1
    prev_rows = previous.select(
        *ROW_COLUMNS,
        F.col("bitmap").alias("base"),
        F.lit(0).alias("from_idx"),
        F.lit(first).alias("from_day"),
    )
    seed_rows = seeds.where(
        (F.col("reg_date") == F.col("dtstatdate")) & F.col("dtstatdate").between(F.lit(first), F.lit(last))
    ).select(
        *ROW_COLUMNS,
        F.lit("1").alias("base"),
        (F.datediff(F.col("reg_date"), F.lit(first)) + 1).alias("from_idx"),
        F.col("reg_date").alias("from_day"),
    )
    rows = prev_rows.unionByName(seed_rows)
    acts = activity_strings(active, first, last)

    # A row without a uid can never be active, so such rows stay out of the join.
    usable = rows.where(F.col("uid").isNotNull()).join(acts, ["game_name", "uid"], "left")
    idle = rows.where(F.col("uid").isNull()).withColumn("activity", F.lit(None).cast("string"))
    joined = usable.unionByName(idle)
    return joined.withColumn("activity", F.coalesce(F.col("activity"), F.repeat(F.lit("0"), width)))


def bitmap_on(day: Column, first: dt.date) -> Column:
    """The bitmap of a row of ``activity_rows`` (made from day ``first`` on) as of ``day``."""
    length = F.datediff(day, F.lit(first)) - F.col("from_idx") + 1
    return F.concat(F.col("base"), F.substring(F.col("activity"), F.col("from_idx") + 1, length))


def bitmaps_of_day(rows: DataFrame, first: dt.date, day: dt.date) -> DataFrame:
    """The bitmap rows of one day, from ``activity_rows`` made from day ``first`` on."""
    there = rows.where(F.col("from_day") <= F.lit(day))
    return there.select(F.lit(day).alias("dtstatdate"), *ROW_COLUMNS, bitmap_on(F.lit(day), first).alias("bitmap"))


def activity_range(
    previous: DataFrame,
    seeds: DataFrame,
    active: DataFrame,
    first: dt.date,
    last: dt.date,
    last_day_only: bool = False,
) -> DataFrame:
    """Bitmap rows for every day ``first``..``last`` (or only ``last``); inputs as for ``activity_rows``."""
    rows = activity_rows(previous, seeds, active, first, last)
    if last_day_only:
        return bitmaps_of_day(rows, first, last)
    days = F.sequence(F.col("from_day"), F.lit(last), F.expr("INTERVAL 1 DAY"))
    per_day = rows.withColumn("dtstatdate", F.explode(days))
    return per_day.select("dtstatdate", *ROW_COLUMNS, bitmap_on(F.col("dtstatdate"), first).alias("bitmap"))
