"""Reading document tables and keeping intermediate results where every executor reaches them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.session import new_work_dir

SLICE_BYTES = 1 << 20

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def whole_text() -> Column:
    """The text of a document, empty where it is null."""
    return F.coalesce(F.col("text"), F.lit(""))


def work_dir(spark: SparkSession, label: str) -> str:
    """URI of a new folder in the shared folder, deleted when this Spark application ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_work_dir(spark, label))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    uri = files.makeQualified(path).toString()
    return uri if "://" in uri else uri.replace(":", "://", 1)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps neither recompute it nor lose it with an executor, and Spark knows its
    size when it plans joins.  The shuffle files behind it are deleted once it is written.
    """
    spark = df.sparkSession
    path = work_dir(spark, label) + "/table"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def keeping_columns(docs: DataFrame, used: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` applied to ``docs``, with the columns of ``docs`` whatever their names.

    The stage sees those in ``used``; all others travel as one column that it passes on.
    """
    others = [c for c in docs.columns if c not in used]
    packed = docs.select(*(c for c in docs.columns if c in used), F.struct(F.lit(0).alias("n"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("other_columns"))
    place = {c: F.col(f"other_columns.c{i}").alias(c) for i, c in enumerate(others)}
    return stage(packed).select(*(place[c] if c in place else F.col(c) for c in docs.columns))


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with about ``limit`` bytes of ``text``.

    Each run comes with its texts as UTF-8 bytes, a null text as empty.  A text longer
    than the limit is a run of its own and stays whole.
    """
    for batch in batches:
        text = batch.column(batch.schema.get_field_index("text"))
        sizes = pc.fill_null(pc.binary_length(text), 0).to_pylist()
        first = held = 0
        for row, size in enumerate(sizes):
            if row > first and held + size > limit:
                yield _run(batch, text, first, row)
                first, held = row, 0
            held += size
        if first < len(sizes):
            yield _run(batch, text, first, len(sizes))


def _run(batch: pa.RecordBatch, text: pa.Array, first: int, stop: int) -> tuple[pa.RecordBatch, list[bytes]]:
    texts = text.slice(first, stop - first).cast(pa.large_binary()).to_pylist()
    return batch.slice(first, stop - first), [t or b"" for t in texts]
