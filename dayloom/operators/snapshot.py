"""The registration snapshot: every registered (game, os, uid) carried from day to day.

The daily recurrence is a full outer join of yesterday's rows with today's registration
events on (game_name, os, uid), where NULL never matches, yesterday's ``reg_date`` wins
and every row is stamped with today.  Keys are not deduplicated: ``m`` stored copies of a
key meeting ``n`` events become ``m * n`` rows.

``register_range`` computes that recurrence for a whole day range in one job.  For a
key, the state on day D holds each stored copy (or, for a new key, the row from its first
day ``f``) times the product of its daily event counts ``n_d`` over the days up to D
that have events.  The daily job is the one-day case of the same function, so the chain
and a rebuild can never drift apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.expand import repeat_rows

KEY = ["game_name", "os", "uid"]
STATE_COLUMNS = ["reg_date", "game_name", "os", "uid"]
OUTPUT_COLUMNS = ["dtstatdate", *STATE_COLUMNS]


def has_key(cols: list[str] = KEY) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def _days(first: dt.date, last: Column | dt.date) -> Column:
    last_c = F.lit(last) if isinstance(last, dt.date) else last
    return F.sequence(F.lit(first) if isinstance(first, dt.date) else first, last_c, F.expr("INTERVAL 1 DAY"))


def daily_counts(events: DataFrame) -> DataFrame:
    """Events counted per (game_name, os, uid, day), NULL parts included.

    This is the only pass over the events: both the per-key histories and the rows with
    a NULL key read this one aggregate, whose shuffle Spark reuses for both.  However
    hot a key is, it leaves the map side as one row per day and task.
    """
    return events.groupBy(*KEY, F.col("reg_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def key_histories(daily: DataFrame) -> DataFrame:
    """Per non-NULL key: its first event day and its (day, count) list, sorted by day."""
    return daily.where(has_key()).groupBy(*KEY).agg(
        F.min("day").alias("first_day"), F.array_sort(F.collect_list(F.struct("day", "n"))).alias("hist")
    )


def register_range(
    previous: DataFrame,
    events: DataFrame,
    first: dt.date,
    last: dt.date,
    chunk: int = 4096,
) -> DataFrame:
    """Snapshot rows for every day ``first``..``last``, from the state of ``first - 1``.

    ``previous`` has (reg_date, game_name, os, uid) for the day before ``first``;
    ``events`` has (reg_date, game_name, os, uid) with ``reg_date`` the event's local day,
    already limited to the range.  Output columns: dtstatdate, reg_date, game_name, os, uid.

    Every group of copies is split into pieces of at most ``chunk`` copies, hashed over all
    tasks before rows are multiplied back, so one key stored millions of times does not
    generate all its rows in one task.  That shuffle carries one compact row per key and
    piece.  Stored rows with a NULL key are neither grouped nor shuffled.
    """
    # Stored copies of a row travel as one row with a count; so do repeated events.
    prev = previous.where(has_key()).groupBy(*STATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    daily = daily_counts(events)

    joined = prev.join(key_histories(daily), KEY, "full")
    carried = F.col("copies").isNotNull()
    rows = joined.select(
        *KEY,
        F.when(carried, F.col("reg_date")).otherwise(F.col("first_day")).alias("reg_date"),
        F.when(carried, F.lit(first)).otherwise(F.col("first_day")).alias("from_day"),
        F.coalesce(F.col("copies"), F.lit(1)).cast("long").alias("copies"),
        "hist",
    )
    per_day = spread_copies(rows, chunk).withColumn("dtstatdate", F.explode(_days(F.col("from_day"), last)))
    upto = F.filter(F.col("hist"), lambda e: e["day"] <= F.col("dtstatdate"))
    product = F.aggregate(upto, F.lit(1).cast("long"), lambda acc, e: acc * e["n"])
    counted = per_day.withColumn("rows", F.col("copies") * F.coalesce(product, F.lit(1).cast("long")))
    keyed_out = repeat_rows(counted, "rows").select(*OUTPUT_COLUMNS)

    # Rows with a NULL key never match anything: they skip the join and appear once per
    # copy and day (stored rows from the first day, events from their own day).
    prev_loose = previous.where(~has_key()).select(
        *STATE_COLUMNS, F.lit(1).cast("long").alias("copies"), F.lit(first).alias("from_day")
    )
    ev_loose = daily.where(~has_key()).select(
        F.col("day").alias("reg_date"), *KEY, F.col("n").alias("copies"), F.col("day").alias("from_day")
    )
    loose = prev_loose.unionByName(spread_copies(ev_loose, chunk))
    loose = loose.withColumn("dtstatdate", F.explode(_days(F.col("from_day"), last)))
    return keyed_out.unionByName(repeat_rows(loose.select(*OUTPUT_COLUMNS, "copies"), "copies").select(*OUTPUT_COLUMNS))


def spread_copies(rows: DataFrame, chunk: int) -> DataFrame:
    """Split each row's ``copies`` into pieces of at most ``chunk`` and hash the pieces
    over all tasks (one compact row per piece).

    The number of tasks is given, as Spark would merge tasks by the size of the compact rows.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = F.sequence(F.lit(0).cast("long"), (F.ceil(F.col("copies") / F.lit(chunk)) - 1).cast("long"))
    size = F.least(F.lit(chunk).cast("long"), F.col("copies") - F.col("_piece") * F.lit(chunk))
    return (
        rows.withColumn("_piece", F.explode(pieces))
        .withColumn("copies", size)
        .repartition(tasks, *KEY, "reg_date", "_piece")
        .drop("_piece")
    )


def seed_rows(previous: DataFrame, events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Snapshot rows of the range whose reg_date equals their day, without the daily expansion.

    These are the rows the activity bitmap seeds: a key absent from ``previous`` first
    seen on day ``f`` appears ``n_f`` times on day ``f``, and every NULL-key event once on
    its own day.  Output columns: dtstatdate, reg_date, game_name, os, uid.
    """
    prev_keys = previous.where(has_key()).select(*KEY).distinct()
    ev = events.select(*STATE_COLUMNS).where(F.col("reg_date").between(F.lit(first), F.lit(last)))
    daily = daily_counts(ev)
    firsts = daily.where(has_key()).groupBy(*KEY).agg(
        F.min_by(F.struct("day", "n"), "day").alias("first")
    )
    new_keys = firsts.join(prev_keys, KEY, "left_anti").select(
        *KEY, F.col("first.day").alias("reg_date"), F.col("first.n").alias("rows")
    )
    loose = daily.where(~has_key()).select(*KEY, F.col("day").alias("reg_date"), F.col("n").alias("rows"))
    both = new_keys.unionByName(loose)
    return repeat_rows(both, "rows").select(F.col("reg_date").alias("dtstatdate"), *STATE_COLUMNS)


def dedupe_snapshot(previous: DataFrame, events: DataFrame, day: dt.date) -> DataFrame:
    """One row per non-NULL key with its earliest registration day; NULL-key rows kept apart.

    ``previous`` rows and ``events`` both carry (reg_date, game_name, os, uid).
    """
    both = previous.select(*STATE_COLUMNS).unionByName(events.select(*STATE_COLUMNS))
    keyed = both.where(has_key()).groupBy(*KEY).agg(F.min("reg_date").alias("reg_date"))
    loose = both.where(~has_key())
    return keyed.unionByName(loose.select(*STATE_COLUMNS)).select(
        F.lit(day).alias("dtstatdate"), *STATE_COLUMNS
    )
