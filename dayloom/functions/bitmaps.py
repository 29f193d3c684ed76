"""Expressions over activity bitmaps.

A bitmap holds one character per day from the row's ``reg_date``: ``1`` active, ``0``
not, newest on the right.  These are ordinary strings, not Spark's ``bitmap_*``
functions, which encode sets of integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def append_activity_bit(bitmap: Column | str, active: Column | str) -> Column:
    """Append '1' when ``active`` is true, '0' when it is false or NULL."""
    return F.concat(_col(bitmap), F.when(F.coalesce(_col(active), F.lit(False)), "1").otherwise("0"))


def day_string(day_indexes: Column | str, width: int) -> Column:
    """A ``width``-character 0/1 string with '1' at each 0-based index in the array.

    The indexes must be distinct and inside ``[0, width)``; they are sorted here.  Built
    with one ``aggregate`` pass that appends runs of zeros, so the cost grows with the
    number of active days rather than with ``width`` times that number.
    """
    days = F.array_sort(_col(day_indexes))
    start = F.struct(F.lit(-1).alias("last"), F.lit("").alias("s"))
    built = F.aggregate(
        days,
        start,
        lambda acc, d: F.struct(
            d.alias("last"), F.concat(acc["s"], F.repeat(F.lit("0"), d - acc["last"] - 1), F.lit("1")).alias("s")
        ),
        lambda acc: F.concat(acc["s"], F.repeat(F.lit("0"), F.lit(width - 1) - acc["last"])),
    )
    return F.coalesce(built, F.repeat(F.lit("0"), width))


def active_days(bitmap: Column | str) -> Column:
    b = _col(bitmap)
    return (F.length(b) - F.length(F.replace(b, F.lit("1"), F.lit("")))).cast("int")


def longest_streak(bitmap: Column | str) -> Column:
    runs = F.split(_col(bitmap), "[^1]+")
    return F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0)).cast("int")


def current_streak(bitmap: Column | str) -> Column:
    return F.length(F.regexp_extract(_col(bitmap), r"(1*)$", 1)).cast("int")
