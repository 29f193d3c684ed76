"""Row multiplication helpers that keep every generated array small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1024


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count below 1 vanish) and drop the column.

    Multiplicities come from pre-aggregated copies, so a group of identical rows travels
    through the shuffle as one row.  The expansion is a two-level explode: no generated
    array holds more than ``chunk`` elements however large a group is, and both levels
    are streaming generators inside whole-stage code generation.
    """
    n = F.col(count_col)
    chunks = F.sequence(F.lit(0).cast("long"), (F.ceil(n / F.lit(chunk)) - 1).cast("long"))
    with_chunk = df.where(n >= 1).withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    return with_chunk.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_chunk", "_copy", count_col
    )
