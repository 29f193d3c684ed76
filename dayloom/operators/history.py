"""The registration snapshots kept as a history of changes instead of one copy a day.

A snapshot row is a (reg_date, game, os, uid) with a number of copies.  That number changes
only on days with a registration of the same key, so the history stores one row for each
change: from ``first_day`` on there are ``copies`` of the row.  A further day adds the rows
that changed on it and touches nothing else; storage grows with changes, not with days.

``intervals`` reads the history as runs of days with an equal count, ``snapshot_on`` gives any
day's snapshot back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.operators.expand import repeat_rows
from dayloom.operators.snapshot import KEY, STATE_COLUMNS, daily_counts, has_key, key_histories, spread_copies

_STEPS = "array<struct<first_day: date, copies: bigint>>"


def counted(snapshot: DataFrame) -> DataFrame:
    """A stored snapshot as the first rows of a history: each row once, with its copies."""
    return snapshot.groupBy(F.col("dtstatdate").alias("first_day"), *STATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def current_copies(history: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The last known number of copies of each row of the history."""
    return history.groupBy(*(by or STATE_COLUMNS)).agg(F.max_by("copies", "first_day").alias("copies"))


def history_changes(history: DataFrame, events: DataFrame) -> DataFrame:
    """History rows that ``events`` add, for any number of days after those in ``history``.

    ``events`` has (reg_date, game_name, os, uid), ``reg_date`` being the event's local day.
    Only users with an event are looked up, so Spark can send a day's few keys to the stored
    history instead of shuffling it.
    """
    daily = daily_counts(events)
    seen = key_histories(daily)
    known = current_copies(history.join(seen.select(*KEY), KEY, "left_semi"))
    rows = seen.join(known, KEY, "left")
    # A carried row changes only where a day has several events; a new key begins on its first day.
    new = F.col("copies").isNull()
    days = F.filter("hist", lambda e, i: (e["n"] > 1) | (new & (i == 0)))
    steps = F.aggregate(
        days,
        F.array().cast(_STEPS),
        lambda done, e: F.concat(
            done,
            F.array(
                F.struct(
                    e["day"].alias("first_day"),
                    (F.coalesce(F.try_element_at(done, F.lit(-1))["copies"], F.col("copies"), F.lit(1)) * e["n"]).alias("copies"),
                )
            ),
        ),
    )
    keyed = rows.select(F.coalesce("reg_date", "first_day").alias("reg_date"), *KEY, F.explode(steps).alias("step"))
    # An event without a full key matches nothing: it adds rows of its own day.
    loose = daily.where(~has_key()).select("day", F.col("day").alias("reg_date"), *KEY, F.col("n").alias("copies"))
    return keyed.select("step.first_day", *STATE_COLUMNS, "step.copies").unionByName(
        loose.withColumnRenamed("day", "first_day")
    )


def intervals(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Runs of days within ``first``..``last`` on which a row's copies stay the same.

    ``last_day`` is NULL where the run still holds on ``last``.
    """
    order = Window.partitionBy(*STATE_COLUMNS).orderBy("first_day")
    runs = history.where(F.col("first_day") <= F.lit(last)).withColumn("last_day", F.date_sub(F.lead("first_day").over(order), 1))
    return runs.where((F.col("copies") > 0) & (F.col("last_day").isNull() | (F.col("last_day") >= F.lit(first)))).select(
        *STATE_COLUMNS, "copies", F.greatest("first_day", F.lit(first)).alias("first_day"), "last_day"
    )


def snapshot_on(history: DataFrame, day: dt.date, chunk: int = 4096) -> DataFrame:
    """The snapshot rows of ``day``, each as often as it has copies."""
    rows = current_copies(history.where(F.col("first_day") <= F.lit(day)))
    return repeat_rows(spread_copies(rows, chunk), "copies").select(F.lit(day).alias("dtstatdate"), *STATE_COLUMNS)
