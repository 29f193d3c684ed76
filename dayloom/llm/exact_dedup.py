"""Exact deduplication with counting quotient filters.

Every partition writes the fingerprints of its texts into counting quotient filters: the
high bits of a fingerprint choose a run, the run holds the sorted remaining bits, and each
entry has a count.  Filters of the same segment of fingerprints merge without loss, as their
runs are sorted alike.  Only texts whose fingerprint counts more than one are compared
byte by byte.

Defined results for unusual input: a null text equals an empty one; of equal texts the
largest ``doc_id`` stays, and a null ``doc_id`` stays only if the group has no other; rows
that repeat both id and text are reported alike, and ``drop_copies`` leaves one of them; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.tables import documents, keeping_columns, saved, whole_text

SEGMENT_DOCS = 1 << 15
"""Documents per filter segment; the number of segments follows from it."""

FILTER = "segment long, quotient_bits int, runs binary, remainders binary, counts binary"


@dataclass
class QuotientFilter:
    """Distinct 64-bit fingerprints with counts.

    ``runs[q]`` is the length of run ``q``; ``remainders`` holds the runs one after the other.
    """

    bits: int
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, prints: np.ndarray, counts: np.ndarray, shared_bits: int) -> QuotientFilter:
        """From sorted distinct fingerprints that agree in their first ``shared_bits``."""
        bits = min(max(len(prints).bit_length() - 1, 0), 64 - shared_bits - 1)
        rest = np.uint64(64 - shared_bits - bits)
        quotient = (prints >> rest) & np.uint64((1 << bits) - 1)
        runs = np.bincount(quotient.astype(np.int64), minlength=1 << bits).astype(np.uint32)
        return cls(bits, runs, prints & ((np.uint64(1) << rest) - np.uint64(1)), counts)

    def prints(self, segment: int, shared_bits: int) -> np.ndarray:
        """The fingerprints again, in order."""
        rest = 64 - shared_bits - self.bits
        quotient = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return np.uint64(segment << (64 - shared_bits) if shared_bits else 0) | (quotient << np.uint64(rest)) | self.remainders


def _counted(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with their counts summed."""
    if not len(prints):
        return prints, counts
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    first = np.flatnonzero(np.insert(prints[1:] != prints[:-1], 0, True))
    return prints[first], np.add.reduceat(counts[order], first)


def repeated_fingerprints(prints: DataFrame, shared_bits: int) -> DataFrame:
    """Fingerprints that occur more than once in the column ``fingerprint``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            seen, counts = _counted(np.append(seen, new), np.append(counts, np.ones(len(new), np.int64)))
        segment = (seen >> np.uint64(64 - shared_bits)) if shared_bits else np.zeros(len(seen), np.uint64)
        for part in np.split(np.arange(len(seen)), np.flatnonzero(np.diff(segment)) + 1):
            if len(part):
                made = QuotientFilter.build(seen[part], counts[part], shared_bits)
                yield pa.RecordBatch.from_pylist([{
                    "segment": int(segment[part[0]]), "quotient_bits": made.bits, "runs": made.runs.tobytes(),
                    "remainders": made.remainders.tobytes(), "counts": made.counts.tobytes(),
                }], schema=layout)

    layout = pa.schema([("segment", pa.int64()), ("quotient_bits", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])

    def merge(filters: pa.Table) -> pa.Table:
        prints, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row in filters.to_pylist():
            one = QuotientFilter(
                row["quotient_bits"], np.frombuffer(row["runs"], np.uint32),
                np.frombuffer(row["remainders"], np.uint64), np.frombuffer(row["counts"], np.int64),
            )
            prints.append(one.prints(row["segment"], shared_bits))
            counts.append(one.counts)
        merged, total = _counted(np.concatenate(prints), np.concatenate(counts))
        return pa.table({"fingerprint": merged[total > 1].view(np.int64)})

    return prints.select("fingerprint").mapInArrow(build, FILTER).groupBy("segment").applyInArrow(merge, "fingerprint long")


def copy_groups(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Groups of equal texts: their hashes, ``keep_id`` and ``group_size``.

    ``rows`` has ``doc_id``, ``fingerprint`` and ``text_sha256`` of every row of ``docs``.
    """
    shared_bits = max(0, (rows.count() // SEGMENT_DOCS).bit_length())
    repeated = saved(repeated_fingerprints(rows, shared_bits), "repeated-fingerprints")
    texts = docs.select(F.xxhash64(whole_text()).alias("fingerprint"), whole_text().alias("text")).join(repeated, "fingerprint", "left_semi")
    equal = texts.groupBy("fingerprint", "text").count().where("count > 1")
    equal = saved(equal.select("fingerprint", F.sha2("text", 256).alias("text_sha256")), "equal-texts")
    groups = rows.groupBy("fingerprint", "text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return saved(groups.join(equal, ["fingerprint", "text_sha256"], "left_semi"), "copy-groups")


def fingerprints(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", F.xxhash64(whole_text()).alias("fingerprint"), F.sha2(whole_text(), 256).alias("text_sha256")), "fingerprints")


def copy_verdicts(docs: DataFrame) -> DataFrame:
    """For every row: the id that stays of its group, the group's size, and whether it stays."""
    rows = fingerprints(docs)
    found = rows.join(copy_groups(docs, rows), ["fingerprint", "text_sha256"], "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Rows to drop are found by id and fingerprint, so texts are neither sorted nor gathered by
    group.  Only rows that repeat both id and text are compared whole, to leave one of them.
    """
    rows = fingerprints(docs)
    found = rows.join(copy_groups(docs, rows), ["fingerprint", "text_sha256"])
    found = found.groupBy(F.col("doc_id").alias("copy_id"), F.col("fingerprint").alias("copy_print")).agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("copy_last"), F.count(F.lit(1)).alias("copy_rows")
    )
    found = saved(found.where("NOT copy_last OR copy_rows > 1"), "extra-copies")
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.xxhash64(whole_text()) == F.col("copy_print"))

    def drop(rows: DataFrame) -> DataFrame:
        others = rows.join(found, same, "left_anti")
        twins = rows.join(found.where("copy_last"), same, "left_semi")
        one = twins.groupBy(F.sha2(whole_text(), 256), "doc_id").agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")
        return others.unionByName(one)

    return keeping_columns(docs, ("doc_id", "text"), drop)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy verdict of every document."""
    return copy_verdicts(documents(spark, tables_dir).select("doc_id", "text"))
