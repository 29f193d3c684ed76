"""Remove passages that an earlier document has already, by hashes of growing length.

Positions are compared by a hash of the text around them, first of 25 bytes, then of 38, then of
the full 50, each taken from the text itself; a position leaves as soon as its text is unique.  The
first comparison needs no more than the smallest 25-byte hash of every 50-byte string: equal strings have it at the same
place, so about one position in thirteen enters.  Spark sorts positions by rank; only those whose
surroundings differ between documents go on to the comparison of single 50-byte strings.

Bytes go only where two independent hashes of the text agree, 128 bits in all (96 for surroundings):
even among all positions of 100 TB, chance makes no two different strings equal.

Defined results for unusual input: a null or empty text has no bytes; texts under 50 bytes stay
whole; documents with the same id are no source for each other, and those without id are none and
stay whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.hashing import Rolling, flatten
from dayloom.llm.tables import documents, saved, slices

LENGTH = 50
FIRST = 25
WINDOW = LENGTH - FIRST + 1
HALF = WINDOW // 2

BLOCK = 1 << 18
"""Bytes of text hashed at once, so that the arrays stay in a core's cache."""


def _sliding(values: np.ndarray, size: int, least: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` neighbours, by doubling."""
    width = 1
    while width * 2 <= size:
        values = least(values[:-width], values[width:])
        width *= 2
    return least(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def anchors(rolled: Rolling, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that hold the smallest hash of some 50-byte string, their hashes and their texts."""
    grams = rolled.windows(FIRST)
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = _sliding(grams, WINDOW, np.minimum)
    inside = np.zeros(len(least) + 1, np.int64)
    long = end - begin >= LENGTH
    np.add.at(inside, begin[long], 1)
    np.add.at(inside, end[long] - LENGTH + 1, -1)
    # Strings across two texts choose nothing.
    least = np.where(np.cumsum(inside)[:-1] > 0, least, np.uint64(0))
    edge = np.zeros(WINDOW - 1, np.uint64)
    most = _sliding(np.concatenate((edge, least, edge)), WINDOW, np.maximum)
    at = np.flatnonzero(most == grams)
    text = np.searchsorted(end, at, side="right")
    good = (at >= begin[text]) & (at + FIRST <= end[text])
    return at[good], grams[at[good]], text[good]


def _rank_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank of each anchor, a hash ``around`` of the bytes around it, and ``place``: half of another one, then the position."""
    for rows, texts in slices(batches, BLOCK):
        flat = flatten(texts)
        rolled = Rolling(flat.data)
        at, grams, text = anchors(rolled, flat.begin, flat.end)
        span = np.maximum(at - WINDOW + 1, flat.begin[text]), np.minimum(at + LENGTH, flat.end[text])
        check = Rolling(flat.data, second=True).spans(*span)
        place = (check >> np.uint64(32) << np.uint64(32)) | (at - flat.begin[text]).astype(np.uint64)
        doc = rows.column(rows.schema.get_field_index("doc_id")).take(pa.array(text))
        columns = [pa.array(x.view(np.int64)) for x in (grams, rolled.spans(*span), place)]
        yield pa.RecordBatch.from_arrays([doc, *columns], ["doc_id", "rank", "around", "place"])


def _opened(rows: pa.RecordBatch, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The positions listed in the column ``open``, and the text of each."""
    lists = rows.column(rows.schema.get_field_index("open"))
    return lists.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))


def _rank_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks of the anchors ``open`` with 13 more bytes on the left, and on the right.

    A 50-byte string around an anchor holds one of the two.  ``low`` is the first start of the
    ``HALF`` strings that hold it.
    """
    for rows, texts in slices(batches, BLOCK):
        flat = flatten(texts)
        rolled = Rolling(flat.data)
        at, text = _opened(rows, texts)
        doc = rows.column(rows.schema.get_field_index("doc_id"))
        for before, after, low in ((HALF, 0, at - WINDOW + 1), (0, HALF, at - HALF + 1)):
            start, stop = flat.begin[text] + at - before, flat.begin[text] + at + FIRST + after
            good = np.flatnonzero((start >= flat.begin[text]) & (stop <= flat.end[text]))
            ranks = rolled.spans(start[good], stop[good])
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(text[good])), pa.array(low[good].astype(np.int32)), pa.array(ranks.view(np.int64))], ["doc_id", "at", "rank"])


def _rank_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the ``HALF`` 50-byte strings from each position ``open`` on."""
    for rows, texts in slices(batches, BLOCK):
        flat = flatten(texts)
        low, text = _opened(rows, texts)
        first = np.maximum(low, 0) + flat.begin[text]
        stop = np.minimum(low + HALF + flat.begin[text], flat.end[text] - LENGTH + 1)
        some = first < stop
        wanted = np.zeros(len(flat.data) + 1, np.int64)
        np.add.at(wanted, first[some], 1)
        np.add.at(wanted, stop[some], -1)
        start = np.flatnonzero(np.cumsum(wanted) > 0)
        hashes, checks = (Rolling(flat.data, second).spans(start, start + LENGTH).view(np.int64) for second in (False, True))
        text = np.searchsorted(flat.end, start, side="right")
        doc = rows.column(rows.schema.get_field_index("doc_id")).take(pa.array(text))
        yield pa.RecordBatch.from_arrays([doc, pa.array((start - flat.begin[text]).astype(np.int32)), pa.array(hashes), pa.array(checks)], ["doc_id", "at", "rank", "check"])


def _positions(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list("at").alias("open"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the byte ranges ``runs`` (start and stop by turns) that an earlier document has.

    Ranges may overlap.
    """
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    ranked = texts.mapInArrow(_rank_anchors, f"{key}, rank long, around long, place long").repartition("rank")
    ranked = ranked.selectExpr("*", "shiftright(place, 32) AS check").selectExpr(
        "doc_id", "int(place & 4294967295) AS at",
        "min(doc_id) OVER (PARTITION BY rank, around, check) AS first",
        "min(doc_id) OVER (PARTITION BY rank) AS least", "max(doc_id) OVER (PARTITION BY rank) AS most",
        "min(around) OVER (PARTITION BY rank) != max(around) OVER (PARTITION BY rank) AS varied",
    )
    shared = saved(ranked.where("least != most AND (varied OR doc_id > first)").selectExpr("doc_id", "at", "doc_id > first AS covered"), "shared-anchors")

    sides = texts.join(_positions(shared.where("NOT covered")), "doc_id").mapInArrow(_rank_sides, f"{key}, at int, rank long")
    sides = sides.selectExpr("doc_id", "at", "min(doc_id) OVER (PARTITION BY rank) != max(doc_id) OVER (PARTITION BY rank) AS met")
    sides = saved(sides.where("met").select("doc_id", "at"), "shared-sides")

    strings = texts.join(_positions(sides), "doc_id").mapInArrow(_rank_strings, f"{key}, at int, rank long, check long")
    strings = strings.selectExpr("doc_id", "at", "doc_id > min(doc_id) OVER (PARTITION BY rank, check) AS covered").where("covered")

    spans = shared.where("covered").selectExpr("doc_id", f"greatest(at - {WINDOW - 1}, 0) AS start", f"at + {LENGTH} AS stop")
    spans = spans.union(strings.selectExpr("doc_id", "at AS start", f"at + {LENGTH} AS stop"))
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias("runs"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, and the bytes ``kept`` of each document."""
    runs = saved(repeated_runs(docs), "repeated-runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            out: list[tuple[int, int, int, bytes]] = []
            for text, spans in zip(texts, rows.column(rows.schema.get_field_index("runs"))):
                if not spans.is_valid:
                    out.append((len(text), 0, 0, text))
                    continue
                edges = spans.values.to_numpy().reshape(-1, 2)
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, edges[:, 0], 1)
                np.add.at(change, np.minimum(edges[:, 1], len(text)), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([rows.column(rows.schema.get_field_index("doc_id")), *columns], schema.names)

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string("n_bytes long, n_removed long, n_spans long, kept binary").fields])
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(remove, schema)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeats(documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
