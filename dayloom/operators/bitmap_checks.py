"""Finding faulty rows among stored activity bitmaps, and leaving them out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.expand import repeat_rows
from dayloom.operators.snapshot import STATE_COLUMNS
from dayloom.sources.schemas import BITMAP


def faulty_bitmaps(bitmaps: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The faulty rows of ``bitmaps``, every copy, with their ``problems``.

    'length': not one character for each day since registration; 'chars': a character other
    than 0 and 1; 'first': not active on the first day; 'duplicate': another row is equal;
    'no_snapshot': the snapshot lacks the user or has another registration day.
    """
    copies = bitmaps.groupBy(*BITMAP.names).agg(F.count(F.lit(1)).alias("copies"))
    known = snapshot.select(*STATE_COLUMNS).distinct().select(F.struct(*STATE_COLUMNS).alias("known"))
    same = reduce(Column.__and__, [copies[c].eqNullSafe(F.col("known")[c]) for c in STATE_COLUMNS])
    bitmap = F.col("bitmap")
    problems = F.array_compact(
        F.array(
            F.when(F.length(bitmap) != F.datediff("dtstatdate", "reg_date") + 1, F.lit("length")),
            F.when(bitmap.rlike("[^01]"), F.lit("chars")),
            F.when(~bitmap.startswith("1"), F.lit("first")),
            F.when(F.col("copies") > 1, F.lit("duplicate")),
            F.when(F.col("known").isNull(), F.lit("no_snapshot")),
        )
    )
    checked = copies.join(known, same, "left").select(*BITMAP.names, "copies", problems.alias("problems"))
    return repeat_rows(checked.where(F.size("problems") > 0), "copies")


def without_rows(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` without those equal to one of ``removed`` in all of their own columns."""
    gone = removed.select(F.struct(*rows.columns).alias("gone")).distinct()
    same = reduce(Column.__and__, [rows[c].eqNullSafe(F.col("gone")[c]) for c in rows.columns])
    return rows.join(gone, same, "left_anti")
