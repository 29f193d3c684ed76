"""Packing whole documents into sequences of fixed length by best-two-fit.

Sequences are filled one after the other: greedily with the longest piece that still fits, then the
shortest piece in it makes room for two unpacked ones if these fill the larger gap more tightly.
Which pieces a sequence gets depends only on the lengths that are left.  So it is planned on the
histogram of lengths, and a filling is used again for as long as its lengths last: the result is that
of packing every single piece, while the driver holds no more than a number for each length.

Only a document longer than a sequence is cut: a first piece with what is over, then full ones.

Defined results for unusual input: a null or empty text is just its end id; repeated rows are packed
each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.packing import Pattern, cut_documents, pack
from dayloom.llm.tables import documents, saved
from dayloom.llm.token_ids import tokenizer_file

SEQUENCE = 1024
END_ID = 2


def _two_for(gap: int, least: int, left: np.ndarray) -> tuple[int, int] | None:
    """The two unpacked lengths whose sum comes closest to ``gap`` and is more than ``least``."""
    lengths = np.flatnonzero(left[: gap + 1])
    if not len(lengths):
        return None
    at = np.searchsorted(lengths, gap - lengths, side="right") - 1
    partner = np.where(at >= 0, lengths[np.maximum(at, 0)], 0)
    # A length may stand twice only if two pieces have it; else the next shorter one joins it.
    alone = (partner == lengths) & (left[lengths] < 2)
    partner = np.where(alone, np.where(at > 0, lengths[np.maximum(at - 1, 0)], 0), partner)
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(partner[best])) if total[best] > least else None


def fill_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Fillings in order and how often each is used; together they hold every piece."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: list[tuple[Pattern, int]] = []
    while left.any():
        filling: Pattern = {}
        rest, room = left.copy(), capacity
        while len(fitting := np.flatnonzero(rest[: room + 1])):
            longest = int(fitting[-1])
            copies = min(int(rest[longest]), room // longest)
            filling[longest] = copies
            rest[longest] -= copies
            room -= longest * copies
        shortest = min(filling)
        if room and sum(filling.values()) > 1 and (two := _two_for(room + shortest, shortest, rest)):
            filling[shortest] -= 1
            for length in two:
                filling[length] = filling.get(length, 0) + 1
            filling = {n: k for n, k in filling.items() if k}
        times = min(int(left[n]) // k for n, k in filling.items())
        for n, k in filling.items():
            left[n] -= k * times
        plan.append((filling, times))
    return plan


def pack_whole_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their number ``piece`` and their place among the sequences."""
    pieces = cut_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), capacity, END_ID, with_ids, unit=1, rest_first=True)
    placed = pack(saved(pieces, "whole-pieces"), capacity, 1, fill_sequences)
    return placed.withColumn("piece", F.ceil(F.col("start") / capacity).cast("int"))


def whole_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document, or piece of a long one, lies among the packed sequences."""
    placed = pack_whole_documents(documents(spark, tables_dir))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
