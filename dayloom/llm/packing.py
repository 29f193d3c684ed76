"""Packing documents into sequences of fixed length by cutting-stock column generation.

A document longer than a sequence is cut into whole sequences and a rest.  The rests are a
cutting-stock problem over their length histogram: a linear program chooses how often to use
each pattern of lengths, and knapsack dynamic programming finds the pattern that would improve
it most.  Rounded down, the patterns take up nearly all pieces; the others are packed by
filling each sequence as far as their lengths allow.  Pieces are then ranked within their
length, and each rank has its place in the patterns.  Lengths count in units of 8 tokens,
rounded up: the program stays small, and a sequence loses less than a unit for each piece.

Only the histogram and the patterns reach the driver: both are bounded by the sequence length,
whatever the number of documents.

Defined results for unusual input: a null or empty text is just its end id; repeated rows are
packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.tables import documents, saved, slices
from dayloom.llm.token_ids import TextEncoder, shared_file, tokenizer_file

SEQUENCE = 1024
UNIT = 8
END_ID = 0
GAP = 0.0005
"""Column generation ends when no pattern can save more than this part of the sequences."""

MOST_ROUNDS = 4000

Pattern = dict[int, int]


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable lengths that fit into ``capacity``; ``values[i]`` is that of length i."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = values[: room + 1] + best[room::-1]
        last[room] = at = int(total.argmax())
        best[room] = total[at]
    pattern, room = np.zeros(capacity + 1), capacity
    while last[room]:
        pattern[last[room]] += 1
        room -= last[room]
    return best[capacity], pattern


def _linear_program(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> Iterator[tuple[Pattern, float]]:
    """Patterns and how often to use each, by the revised simplex method.

    The basis starts with one pattern for each length.  A length with a negative price has
    too many places; a column without cost then takes its surplus.
    """
    copies = capacity // lengths
    columns, inverse, amount = np.diag(copies).astype(float), np.diag(1.0 / copies), demand / copies
    cost = np.ones(len(lengths))
    for _ in range(MOST_ROUNDS):
        price = cost @ inverse
        surplus = int(price.argmin())
        entering = np.zeros(len(lengths))
        if price[surplus] < -1e-7:
            entering[surplus], new_cost = -1, 0
        else:
            values = np.zeros(capacity + 1)
            values[lengths] = np.maximum(price, 0)
            worth, pattern = _best_pattern(values, capacity)
            if worth <= 1 + GAP:
                break
            entering, new_cost = np.where(price > 0, pattern[lengths], 0), 1
        change = inverse @ entering
        limits = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(limits.argmin())
        step = limits[leaving]
        amount -= step * change
        amount[leaving] = step
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving], columns[:, leaving], cost[leaving] = row, entering, new_cost
    for at in np.flatnonzero(cost):
        yield {int(lengths[i]): int(columns[i, at]) for i in np.flatnonzero(columns[:, at])}, float(amount[at])


def _fill(rest: Counter[int], capacity: int) -> Iterator[Pattern]:
    """Pack the remaining pieces: the longest first, then the subset that fills its sequence best."""
    while rest:
        first = max(rest)
        chosen, room = Counter({first: 1}), capacity - first
        rest -= chosen
        sums, steps = 1, []
        for length in sorted((n for n in rest if n <= room), reverse=True):
            for _ in range(min(rest[length], room // length)):
                steps.append((length, sums))
                sums |= (sums << length) & ((2 << room) - 1)
                if sums >> room:
                    break
            if sums >> room:
                break
        total = sums.bit_length() - 1
        for length, before in reversed(steps):
            if not before >> total & 1:
                chosen[length] += 1
                total -= length
        rest -= chosen - Counter({first: 1})
        yield dict(chosen)


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of lengths and how many sequences follow each; together they hold every piece."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[n] for n in lengths.tolist()], float)
    rest, plan = Counter(histogram), []
    for pattern, amount in _linear_program(lengths, demand, capacity):
        times = min([int(amount + 1e-6), *(rest[n] // k for n, k in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            rest -= Counter({n: k * times for n, k in pattern.items()})
    return plan + [(p, 1) for p in _fill(rest, capacity)]


def _places(plan: list[tuple[Pattern, int]]) -> dict[int, np.ndarray]:
    """For each length, in order of rank: first rank, copies a sequence, first sequence, slot."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    rank: Counter[int] = Counter()
    sequence = 0
    for pattern, times in plan:
        slot = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            places.setdefault(length, []).append((rank[length], copies, sequence, slot))
            rank[length] += copies * times
            slot += copies
        sequence += times
    return {n: np.array(p) for n, p in places.items()}


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE,
    unit: int = UNIT,
    plan: Callable[[dict[int, int], int], list[tuple[Pattern, int]]] = plan_patterns,
) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset``, following the patterns that ``plan`` makes.

    ``pieces`` is a stored table with a ``length`` of 1 to ``capacity``, the length in ``units``,
    the number ``part`` of the task that wrote the row and ``nth``, the row's number among its
    units in that part.
    """
    counts = saved(pieces.groupBy("part", "units").count(), "piece-counts")
    histogram = {r["units"]: r["total"] for r in counts.groupBy("units").agg(F.sum("count").alias("total")).collect()}
    places = _places(plan(histogram, capacity // unit))

    earlier = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "units", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(firsts, ["part", "units"]).withColumn("rank", F.col("before") + F.col("nth")).drop("before", "nth", "part")
    columns = [c for c in ranked.columns if c not in ("rank", "units")]
    schema = T.StructType([*(ranked.schema[c] for c in columns), T.StructField("sequence_id", T.LongType()), T.StructField("slot", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("units", "rank"))
            sequence, slot = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for rows in _alike(units):
                table = places[int(units[rows[0]])]
                first, copies, base, at = table[np.searchsorted(table[:, 0], rank[rows], side="right") - 1].T
                sequence[rows] = base + (rank[rows] - first) // copies
                slot[rows] = at + (rank[rows] - first) % copies
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(slot)], [*columns, "sequence_id", "slot"])

    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return ranked.mapInArrow(place, schema).select(*columns, "sequence_id", offset)


def _alike(values: np.ndarray) -> list[np.ndarray]:
    """Positions of equal values, in order, a group for each value."""
    if not len(values):
        return []
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1)


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, end_id: int = END_ID, with_ids: bool = False, unit: int = UNIT, rest_first: bool = False
) -> DataFrame:
    """The pieces of every document: whole sequences from its start, then its rest, or the rest first.

    With ``with_ids``, each piece carries its token ids, ready to be written as a sequence.
    """
    vocabulary = shared_file(docs.sparkSession, tokenizer)
    fields = "start long, length long, ids_crc32 long, doc_tokens long, units long, part long, nth long" + ", ids array<int>" * with_ids
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string(fields).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = TextEncoder(vocabulary.value), TaskContext.get().partitionId(), np.zeros(capacity // unit + 1, np.int64)
        for rows, texts in slices(batches):
            ids, sizes = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            count = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            if rest_first:
                start = np.maximum(start - (-sizes % capacity)[doc], 0)
            length = np.minimum(sizes[doc] - start, capacity)
            if rest_first:
                length = np.where(start == 0, (sizes - 1)[doc] % capacity + 1, length)
            units, nth = -(-length // unit), np.zeros(len(doc), np.int64)
            for same in _alike(units):
                nth[same] = seen[units[same[0]]] + np.arange(len(same))
                seen[units[same[0]]] += len(same)
            begin = (np.cumsum(sizes) - sizes)[doc] + start
            raw = memoryview(ids).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "units", "part", "nth"]
            columns = [rows.column(rows.schema.get_field_index("doc_id")).take(pa.array(doc)), *map(pa.array, (start, length, np.array(sums, np.int64), sizes[doc], units, np.full(len(doc), part), nth))]
            if with_ids:
                names.append("ids")
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and pack these."""
    pieces = cut_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), with_ids=with_ids)
    return pack(saved(pieces, "pieces"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies among the packed sequences."""
    return pack_documents(documents(spark, tables_dir))
