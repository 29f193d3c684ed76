"""From activity bitmaps to the spans of days in which a player belongs to the active base.

A player belongs to the base of a day when it was active in the ``width`` days up to it.  So each
active day keeps it in the base for ``width`` days, and active days that are no further apart
make one span.  Counting where spans begin and end gives every day's base by a running total,
without a row for each player and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN = "struct<first: int, last: int>"


def _joined(spans: Column, start: Column, next_span, width: int, finish=None) -> Column:
    """Join neighbouring spans in order; ``next_span(state, item)`` gives the item's span and new position."""

    def step(s: Column, item: Column) -> Column:
        first, last, at = next_span(s, item)
        near = s["open"].isNotNull() & (first <= s["open"]["last"] + width)
        grown = F.struct(s["open"]["first"].alias("first"), F.greatest(s["open"]["last"], last).alias("last"))
        fresh = F.struct(first.alias("first"), last.alias("last"))
        done = F.when(near | s["open"].isNull(), s["done"]).otherwise(F.concat(s["done"], F.array(s["open"])))
        return F.struct(at.cast("int").alias("at"), F.when(near, grown).otherwise(fresh).cast(_SPAN).alias("open"), done.alias("done"))

    state = F.struct(start.cast("int").alias("at"), F.lit(None).cast(_SPAN).alias("open"), F.array().cast(f"array<{_SPAN}>").alias("done"))
    return F.aggregate(spans, state, step, lambda s: F.when(s["open"].isNull(), s["done"]).otherwise(F.concat(s["done"], F.array(s["open"]))))


def active_spans(bitmap: Column, width: int) -> Column:
    """Spans of a bitmap's active days no more than ``width`` apart; its newest day is 0, the one before -1."""
    gaps = F.split(bitmap, "1", -1)

    def active(s: Column, gap: Column) -> tuple[Column, Column, Column]:
        at = s["at"] + F.length(gap) + 1
        return at, at, at

    return _joined(F.slice(gaps, F.lit(1), F.size(gaps) - 1), -F.length(bitmap), active, width)


def player_spans(bitmaps: DataFrame, width: int) -> DataFrame:
    """``spans`` of each (game_name, uid) over all of its bitmaps, whose last characters stand for the same day."""
    players = bitmaps.where("uid IS NOT NULL").groupBy("game_name", "uid").agg(F.collect_set("bitmap").alias("bitmaps"))
    each = F.array_sort(F.flatten(F.transform("bitmaps", lambda b: active_spans(b, width))))
    merged = _joined(each, F.lit(0), lambda s, span: (span["first"], span["last"], s["at"]), width)
    return players.select("game_name", "uid", merged.alias("spans"))


def base_ledger(bitmaps: DataFrame, first: dt.date, last: dt.date, width: int = 7) -> DataFrame:
    """Per game and day: the base before, who joined, returned and lapsed, and the base after.

    ``bitmaps`` are those of ``last``.
    """
    spans = player_spans(bitmaps, width)
    moves = F.flatten(
        F.transform(
            "spans",
            lambda s, i: F.array(
                F.struct(s["first"].alias("at"), (i == 0).cast("long").alias("joined"), (i > 0).cast("long").alias("returned"), F.lit(0).cast("long").alias("lapsed")),
                F.struct((s["last"] + width).alias("at"), F.lit(0).cast("long").alias("joined"), F.lit(0).cast("long").alias("returned"), F.lit(1).cast("long").alias("lapsed")),
            ),
        )
    )
    names = ["joined", "returned", "lapsed"]
    by_day = spans.select("game_name", F.inline_outer(moves)).groupBy("game_name", "at").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    # Days without any move, and earlier days as one, so that each game has every day.
    length = (last - first).days
    grid = by_day.groupBy("game_name").agg(F.lit(0)).select("game_name", F.explode(F.sequence(F.lit(-length - 1), F.lit(0))).alias("at"))
    every = grid.select("*", *[F.lit(0).cast("long").alias(c) for c in names]).unionByName(by_day.where((F.col("at") <= 0) | F.col("at").isNull()).withColumn("at", F.greatest("at", F.lit(-length - 1))))
    daily = every.where("at IS NOT NULL").groupBy("game_name", "at").agg(*[F.sum(c).alias(c) for c in names])
    closing = F.sum(F.expr("joined + returned - lapsed")).over(Window.partitionBy("game_name").orderBy("at"))
    return daily.withColumn("closing", closing).where(F.col("at") >= -length).select(
        "game_name", F.date_add(F.lit(last), F.col("at")).alias("day"), F.expr("closing - joined - returned + lapsed AS opening"), *names, "closing"
    )
