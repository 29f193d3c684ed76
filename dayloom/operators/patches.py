"""Corrections to stored activity bitmaps, applied on reading.

A login that lands after its day closed leaves a '0' in every stored bitmap of its player.  A
patch names the player and the day; one patch serves all of the player's bitmaps, whatever the
os, and every stored day from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(day: Column) -> Column:
    """Position of ``day`` in ``bitmap``, whose last character stands for ``dtstatdate``."""
    return F.length("bitmap") - F.datediff("dtstatdate", day)


def find_patches(bitmaps: DataFrame, late: DataFrame) -> DataFrame:
    """(``day``, ``game_name``, ``uid``) with the number of ``bitmaps`` that miss the login.

    ``late`` has the (game_name, uid, local_day) of late logins, repeats allowed.  A day with
    an earlier login is '1' already and gives no patch.
    """
    missed = bitmaps.join(late.where("uid IS NOT NULL").distinct(), ["game_name", "uid"]).where(
        F.substring("bitmap", _place(F.col("local_day")), F.lit(1)) == "0"
    )
    inside = missed.where(_place(F.col("local_day")) >= 1)
    return inside.groupBy(F.col("local_day").alias("day"), "game_name", "uid").agg(F.count(F.lit(1)).alias("rows_patched"))


def apply_patches(bitmaps: DataFrame, patches: DataFrame) -> DataFrame:
    """``bitmaps`` with '1' on every patched day that they cover."""
    days = patches.groupBy("game_name", "uid").agg(F.collect_set("day").alias("patched"))
    joined = bitmaps.join(days, ["game_name", "uid"], "left")

    def put(bitmap: Column, day: Column) -> Column:
        place = _place(day)
        return F.when((place >= 1) & (place <= F.length("bitmap")), F.overlay(bitmap, F.lit("1"), place, F.lit(1))).otherwise(bitmap)

    fixed = F.coalesce(F.aggregate("patched", F.col("bitmap"), put), F.col("bitmap"))
    return joined.withColumn("bitmap", fixed).select(*bitmaps.columns)
