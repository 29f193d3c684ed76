"""Aligning the tokens that two tokenizers make of the same text, by lockstep merging.

Both tokenizations cover the same bytes.  Where a token of each ends at the same byte, the two are
linked, and these places cut the document into groups that mean the same text.  All documents of a
batch are merged at once: a state vector holds one pointer into the tokens of A and one into those
of B for each lane, and every step moves the pointer that is behind, or links both tokens and moves
both.  Lanes that are done leave the vector.  Long documents are several lanes, so that none keeps
the others waiting.

Links are then counted over the whole corpus.  Of two tokens that end together, the shorter is the
end of the longer one; so the number of different pairs is bounded by the length of all vocabulary
entries, whatever the corpus, and the counts fit into every task.

Defined results for unusual input: null and empty texts, and texts that a tokenizer does not give back
byte by byte (as with U+2581), have no tokens; repeated rows are counted each; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.sentence_pieces import PieceCodec
from dayloom.llm.tables import documents, saved, slices
from dayloom.llm.token_ids import TextEncoder, shared_file, tokenizer_file

LANE = 64
"""Tokens of A in one lane."""

_PAIR = 1 << 32
_WIDTH = 10
_LINK = np.dtype([("a", "<u2"), ("b", "<u2")])
_WIDE_LINK = np.dtype([("a", "<u4"), ("b", "<u4")])
"""How links are stored: ids of both vocabularies, in two bytes each if they fit."""


def merge_lanes(ends_a: np.ndarray, ends_b: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and B that end together.

    Ends count bytes over all documents of the batch; ``sizes`` are the documents' numbers of tokens in A.
    """
    lanes = -(-sizes // LANE)
    within = np.arange(int(lanes.sum())) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = np.repeat(np.cumsum(sizes) - sizes, lanes) + within * LANE
    stop_a = np.append(a[1:], len(ends_a))[: len(a)]
    before = np.where(a > 0, ends_a[a - 1], 0) if len(a) else a
    b, stop_b = np.searchsorted(ends_b, before, side="right"), np.searchsorted(ends_b, ends_a[stop_a - 1], side="right")
    linked_a, linked_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    going = (a < stop_a) & (b < stop_b)
    while True:
        if not going.all():
            a, b, stop_a, stop_b = a[going], b[going], stop_a[going], stop_b[going]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        same = end_a == end_b
        linked_a.append(a[same])
        linked_b.append(b[same])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = (a < stop_a) & (b < stop_b)
    return np.sort(np.concatenate(linked_a)), np.sort(np.concatenate(linked_b))


class GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2,b3`` for whole batches of tokens."""

    def __init__(self, most: int):
        digits = [str(i).rjust(_WIDTH) for i in range(most)]
        self.digits = np.frombuffer("".join(digits).encode(), np.uint8).reshape(-1, _WIDTH)
        self.width = np.char.str_len(np.arange(most).astype(str)).astype(np.int64)
        self.used = int(self.width.max())
        self.digits = np.ascontiguousarray(self.digits[:, _WIDTH - self.used :])

    def write(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The text of all tokens, and where it ends for each group; every group ends with ';'."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cut_a] = last_b[cut_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        place_a = np.arange(len(a)) + np.append(0, cut_b + 1)[group_a]
        place_b = np.arange(len(b)) + (cut_a + 1)[group_b]
        ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = a, b
        marks[place_a[cut_a]], marks[place_b[cut_b]] = ord("|"), ord(";")
        text = np.concatenate((self.digits[ids], marks[:, None]), axis=1)
        width = self.width[ids]
        flat = text[np.arange(self.used + 1) >= (self.used - width)[:, None]]
        return flat.tobytes(), np.cumsum(width + 1)[place_b[cut_b]]


def align_documents(docs: DataFrame, tokenizer_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, the ids of all linked tokens as bytes ``links`` (``link_bytes`` each), and ``groups_sha256``."""
    spark = docs.sparkSession
    file_a = shared_file(spark, tokenizer_a or tokenizer_file("byte_bpe_50k.json"))
    file_b = shared_file(spark, model_b or tokenizer_file("piece_bpe_32k.model"))
    fields = "n_a long, n_b long, links binary, link_bytes int, groups_sha256 string"
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string(fields).fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, codec = TextEncoder(file_a.value, plain=True), PieceCodec(file_b.value)
        bytes_b = np.array([len(s) for s in codec.surface], np.int64)
        most = max(encoder.size, len(bytes_b))
        writer, kind = GroupText(most), _LINK if most <= 1 << 16 else _WIDE_LINK
        for rows, texts in slices(batches):
            b, n_b = codec.encode(texts)
            made = np.append(0, np.cumsum(bytes_b[b]))
            stop = np.cumsum(n_b)
            size = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
            # U+2581 comes back as a space, which is shorter; all other text comes back as it was.
            whole = (made[stop] - made[stop - n_b] == size) & (size > 0)
            a, n_a = encoder.encode([b" " + t if good else b"" for t, good in zip(texts, whole.tolist())])
            b, n_b = b[np.repeat(whole, n_b)], np.where(whole, n_b, 0)
            cut_a, cut_b = merge_lanes(np.cumsum(encoder.bytes[a]), np.cumsum(bytes_b[b]), n_a)
            first = np.searchsorted(cut_a, np.append(0, np.cumsum(n_a)))
            text, ends = writer.write(a, b, cut_a, cut_b)
            ends = np.append(0, ends)[first].tolist()
            sums = [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]
            links = np.zeros(len(cut_a), kind)
            links["a"], links["b"] = a[cut_a], b[cut_b]
            at = pa.py_buffer((first * kind.itemsize).astype(np.int32))
            links = pa.Array.from_buffers(pa.binary(), len(sums), [None, at, pa.py_buffer(links)])
            size = pa.array(np.full(len(sums), kind.itemsize, np.int32))
            columns = [rows.column(rows.schema.get_field_index("doc_id")), pa.array(n_a), pa.array(n_b), links, size, pa.array(sums, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Linked ids of all rows as single numbers, B first, and the number of links of each row."""
    stored = batch.column(batch.schema.get_field_index("links")).to_pylist()
    kind = _LINK if not len(stored) or batch.column(batch.schema.get_field_index("link_bytes"))[0].as_py() == _LINK.itemsize else _WIDE_LINK
    links = np.frombuffer(b"".join(stored), kind)
    return links["b"].astype(np.int64) * _PAIR + links["a"], np.array([len(x) // kind.itemsize for x in stored], np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        found, counts = np.unique(_pairs(batch)[0], return_counts=True)
        known, back = np.unique(np.concatenate((known, found)), return_inverse=True)
        sums = np.zeros(len(known), np.int64)
        np.add.at(sums, back, np.concatenate((total, counts)))
        total = sums
    yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total)], ["pair", "n"])


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum``, from how often each pair is linked in all of it.

    ``aligned`` is a stored table; it is read twice.
    """
    counts = aligned.select("links", "link_bytes").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counts.orderBy("pair").toArrow()
    pair, links = (table.column(c).to_numpy() for c in ("pair", "n"))
    best = np.zeros(int(pair[-1] // _PAIR) + 1 if len(pair) else 1, np.int64)
    np.maximum.at(best, pair // _PAIR, links)
    shared = aligned.sparkSession.sparkContext.broadcast((pair, links, best))
    kept = [c for c in aligned.columns if c not in ("links", "link_bytes")]
    schema = T.StructType([*(aligned.schema[c] for c in kept), *T._parse_datatype_string("n_links long, n_best long, count_sum long").fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, most = shared.value
        for batch in batches:
            found, sizes = _pairs(batch)
            count = total[np.searchsorted(known, found)]
            ends = np.append(0, np.cumsum(sizes))
            sums = [np.append(0, np.cumsum(x)) for x in (count == most[found // _PAIR], count)]
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes), *(pa.array((s[ends[1:]] - s[ends[:-1]]).astype(np.int64)) for s in sums)], schema.names)

    return aligned.mapInArrow(score, schema)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    scored = score_links(saved(align_documents(documents(spark, tables_dir)), "aligned-tokens"))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
