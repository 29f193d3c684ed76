"""Scoring texts with a hashed maximum-entropy language model.

Words fall into classes by how they end.  The chance of a word is that of its class after the
three words before it, times that of the word within its class after the word before it.

The first factor is a softmax over hashed features: each earlier word's class, which gives n-gram
and skip features, and the pair of the last two.  It is trained by gradient updates computed in
parallel over counts of class sequences.

The second factor is a softmax over the words of the class.  Its features are the word itself and
the hashed pair of the word before and the word.  With one pair for each word and context, the
weights that meet the discounted pair counts are known without search: a pair seen T times among N
words of its class and context gets the chance (T - D) / N, and what is left goes to all words of
the class by their plain counts.

Texts are turned into numbered words once, in blocks of bounded size.  Counts of words and pairs grow
with the corpus and are never gathered in one place: each range of them is added up by one task, and
each block gets back the values of its own words and pairs, in the order in which it sent them.

Defined results for unusual input: a null or empty text is just its end token; repeated rows
count each; with no training documents every word is unknown; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.hashing import Rolling, flatten, lower_ascii, mix, words
from dayloom.llm.tables import documents, saved, slices

CLASSES = 32
"""A power of two; class 0 holds the end token alone."""

FEATURES = 1 << 11
STEPS = 12
STATS_PARTS = 16
END = np.uint64(0)

MIN_PAIR = 3
"""Word pairs seen less often in the training documents are not features."""

DISCOUNT = 0.75
WORD_BITS = np.uint64((1 << 24) - 1)
"""The bits of a pair's number that tell the word; the others tell its class and the word before."""

BLOCK_TOKENS = 1 << 21
"""Tokens handled at once, in a block of texts or a range of words or pairs; a longer text is a block of its own."""

COUNTS = "block long, pairs boolean, range long, size long, numbers binary, counts binary"
COUNTS_SCHEMA = pa.schema([("block", pa.int64()), ("pairs", pa.bool_()), ("range", pa.int64()), ("size", pa.int64()), ("numbers", pa.binary()), ("counts", pa.binary())])

SUMS = "block long, pairs boolean, range long, size long, contexts long, sums binary, left binary, class_words array<long>, class_distinct array<long>"
SUMS_SCHEMA = pa.schema([
    ("block", pa.int64()), ("pairs", pa.bool_()), ("range", pa.int64()), ("size", pa.int64()), ("contexts", pa.int64()), ("sums", pa.binary()), ("left", pa.binary()),
    ("class_words", pa.list_(pa.int64())), ("class_distinct", pa.list_(pa.int64())),
])


def held_out(doc_id: Column) -> Column:
    """One seventh of the documents, chosen by id, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each token of all texts, an end token after each text, and token counts.

    The low bits of a key are the word's class.
    """
    flat = flatten(texts)
    data = lower_ascii(flat.data)
    found = words(flat)
    ending = data[found.stop - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(found.stop - 2, found.start)]
    kind = mix(ending) % np.uint64(CLASSES - 1) + np.uint64(1)
    keys = Rolling(data).spans(found.start, found.stop) & ~np.uint64(CLASSES - 1) | kind
    return np.insert(keys, found.last, END), found.last - found.first + 1


def _features(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The classes of the three tokens before each token as one number; a text begins after end tokens."""
    kind = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
    place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context = np.zeros(len(keys), np.int64)
    for back in (1, 2, 3):
        context[back:] += np.where(place[back:] >= back, kind[:-back], 0) * CLASSES ** (back - 1)
    return context


def _rows(context: np.ndarray) -> np.ndarray:
    """The feature numbers of each context: a constant, three single classes and a pair."""
    one, two, three = context % CLASSES, context // CLASSES % CLASSES, context // CLASSES**2
    pair = mix((context % CLASSES**2).astype(np.uint64)) % np.uint64(FEATURES - 3 * CLASSES - 1)
    return np.stack((np.zeros_like(one), 1 + one, 1 + CLASSES + two, 1 + 2 * CLASSES + three, 1 + 3 * CLASSES + pair.astype(np.int64)))


def class_chances(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural logarithms of all class probabilities after each context."""
    score = sum(weights[row] for row in _rows(context))
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def train(sequences: DataFrame) -> np.ndarray:
    """Weights from counts ``n`` of class sequences ``code``, by full-batch gradient updates.

    The table has at most ``CLASSES ** 4`` rows, whatever the corpus.  Each task returns observed
    and expected feature counts; their difference, scaled by the expected counts, is the update.
    """
    spark = sequences.sparkSession
    weights = np.zeros((FEATURES, CLASSES))

    def gradient(shared: np.ndarray):
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, expected = np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES))
            for batch in batches:
                code, n = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(float)
                context, at = np.unique(code // CLASSES, return_inverse=True)
                chance = np.exp(class_chances(shared, context)) * np.bincount(at, n)[:, None]
                for row, all_rows in zip(_rows(code // CLASSES), _rows(context)):
                    np.add.at(seen, (row, code % CLASSES), n)
                    np.add.at(expected, all_rows, chance)
            yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([expected.tobytes()])], ["seen", "expected"])

        return compute

    for _ in range(STEPS):
        parts = sequences.mapInArrow(gradient(weights), "seen binary, expected binary").collect()
        seen, expected = (sum((np.frombuffer(p[k]) for p in parts), np.zeros(FEATURES * CLASSES)).reshape(weights.shape) for k in (0, 1))
        weights = weights + np.clip((seen - expected) / (expected + 1), -1, 1) / 3
    return weights.astype(np.float32)


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed by place: the lowest bytes of all, then the next."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = pa.decompress(data, size * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of numbered words, the most frequent words first."""
    held, size, made = [], 0, 0

    def block() -> pa.RecordBatch:
        words, place, count = np.unique(np.concatenate([h[4] for h in held]), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order), dtype=np.uint32)
        ids, out, sizes = (pa.array([[x for h in held for x in h[i]]], pa.list_(kind)) for i, kind in ((1, id_type), (2, pa.bool_()), (3, pa.int64())))
        packed = [_pack(np.diff(words[order], prepend=np.uint64(0))), _pack(number[place])]
        return pa.RecordBatch.from_arrays(
            [pa.array([(held[0][0] << 32) + made]), ids, out, sizes, pa.array([len(place)]), pa.array([len(words)]), *(pa.array([x], pa.binary()) for x in packed)],
            ["block", "doc_ids", "held_out", "sizes", "n_tokens", "n_words", "words", "places"],
        )

    for rows, texts in slices(batches):
        part, ids, out = (rows.column(rows.schema.get_field_index(c)) for c in ("part", "doc_id", "held_out"))
        id_type = ids.type
        keys, sizes = tokens(texts)
        if held and size + len(keys) > BLOCK_TOKENS:
            yield block()
            held, size, made = [], 0, made + 1
        held.append((part[0].as_py(), ids.to_pylist(), out.to_pylist(), sizes.tolist(), keys))
        size += len(keys)
    if held:
        yield block()


class Block:
    """The texts of one block as keys of their tokens."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.sizes = np.array(row["sizes"])
        self.learned = np.repeat(~np.array(row["held_out"], bool), self.sizes)
        self._words = np.cumsum(_unpack(row["words"], row["n_words"], np.uint64), dtype=np.uint64)
        self._places = _unpack(row["places"], row["n_tokens"], np.uint32)
        self.keys = self._words[self._places]

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The block's words in order, and the place of each token among them."""
        order = np.argsort(self._words)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return self._words[order], place[self._places]

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The block's word pairs in order, and the place of each token's pair; end tokens have none."""
        return np.unique(pair_numbers(self.keys)[self.keys != END], return_inverse=True)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Block(batch.slice(i, 1).to_pylist()[0])


def pair_numbers(keys: np.ndarray) -> np.ndarray:
    """A number for each token and the one before it; pairs of one context are neighbours in order.

    The word bits are never 0: that number stands for the context itself.
    """
    before = np.concatenate(([END], keys[:-1]))
    context = mix(mix(before) + (keys & np.uint64(CLASSES - 1)))
    return context & ~WORD_BITS | mix(keys) & WORD_BITS | np.uint64(1)


def _count_by_range(ranges: int):
    """Each block's distinct words and word pairs with their counts in its training documents, by ranges."""
    # A range ends with a context, so that one task sees all pairs of it.
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64) & ~WORD_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _opened(batches):
            for pairs in (False, True):
                numbers, at = block.distinct_pairs() if pairs else block.distinct_words()
                n = np.bincount(at, block.learned[block.keys != END] if pairs else block.learned, len(numbers)).astype(np.uint32)
                cuts = [0, *np.searchsorted(numbers, bounds), len(numbers)]
                rows = [
                    {"block": block.number, "pairs": pairs, "range": i, "size": b - a, "numbers": _pack(np.diff(numbers[a:b], prepend=np.uint64(0))), "counts": _pack(n[a:b])}
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, COUNTS_SCHEMA)

    return count


def pair_chances(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct pairs seen ``n`` times: the chance of each, and what its context leaves to plain counts."""
    first = np.flatnonzero(np.diff(pairs & ~WORD_BITS, prepend=~pairs[:1]))
    context = np.repeat(np.arange(len(first)), np.diff(first, append=len(pairs)))
    chance = np.where(n >= MIN_PAIR, n - DISCOUNT, 0) / np.maximum(np.add.reduceat(n, first), 1)[context]
    return chance, 1 - np.add.reduceat(chance, first)[context]


def _first_of_context(pairs: np.ndarray) -> np.ndarray:
    """True where a context begins among sorted pairs."""
    return np.diff(pairs & ~WORD_BITS, prepend=~pairs[:1]) != 0


def _add_up(rows: pa.Table) -> pa.Table:
    """Adds up one range over all blocks; each block gets back the values of its own words or pairs.

    Words have their counts, pairs their chances and what their contexts leave to plain counts.
    """
    rows = rows.to_pylist()
    parts = [np.cumsum(_unpack(r["numbers"], r["size"], np.uint64), dtype=np.uint64) for r in rows]
    numbers, at = np.unique(np.concatenate(parts), return_inverse=True)
    n = np.bincount(at, np.concatenate([_unpack(r["counts"], r["size"], np.uint32) for r in rows])).astype(np.int64)
    pairs = rows[0]["pairs"]
    sums, left = (x.astype(np.float32) for x in pair_chances(numbers, n)) if pairs else (n, None)
    found, start = [], 0
    for row, mine in zip(rows, parts):
        where = at[start : start + len(mine)]
        start += len(mine)
        one = {k: row[k] for k in ("block", "pairs", "range", "size")} | {"sums": _pack(sums[where])}
        if pairs:
            contexts = left[where[_first_of_context(mine)]]
            one |= {"contexts": len(contexts), "left": _pack(contexts)}
        found.append(one)
    if not pairs:
        kind = (numbers & np.uint64(CLASSES - 1)).astype(np.int64)
        found[0] |= {"class_words": np.bincount(kind, n, CLASSES).astype(np.int64), "class_distinct": np.bincount(kind, n > 0, CLASSES).astype(np.int64)}
    return pa.Table.from_pylist(found, SUMS_SCHEMA)


def _joined(rows: list[dict], name: str, size: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpack(r[name], r[size], kind) for r in rows)])


def within_class(block: Block, rows: list[dict], share: np.ndarray) -> np.ndarray:
    """The chance of each token within its class, from its ``share`` by plain counts and the sums of its pairs."""
    word = block.keys != END
    pairs, at = block.distinct_pairs()
    context = np.cumsum(_first_of_context(pairs)) - 1
    chance = share.copy()
    chance[word] = _joined(rows, "sums", "size", np.float32)[at] + _joined(rows, "left", "contexts", np.float32)[context][at] * share[word]
    return chance


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**4, np.int64)
    for block in _opened(batches):
        code = _features(block.keys, block.sizes) * CLASSES + (block.keys & np.uint64(CLASSES - 1)).astype(np.int64)
        total += np.bincount(code[block.learned], minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "n"])


def score_documents(docs: DataFrame) -> DataFrame:
    """Token counts, the score under plain word counts, and the model's score of every document.

    Scores are log10 probabilities of the whole text with its end token.
    """
    id_type = docs.schema["doc_id"].dataType
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"), F.spark_partition_id().cast("long").alias("part"))
    fields = "block long, held_out array<boolean>, sizes array<long>, n_tokens long, n_words long, words binary, places binary"
    columns = T._parse_datatype_string(fields).fields
    blocks = saved(texts.mapInArrow(_to_blocks, T.StructType([columns[0], T.StructField("doc_ids", T.ArrayType(id_type)), *columns[1:]])), "numbered-words")

    sequences = blocks.mapInArrow(_count_sequences, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    weights = train(saved(sequences.coalesce(STATS_PARTS), "class-sequences"))

    ranges = (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // BLOCK_TOKENS + 1
    sums = saved(blocks.mapInArrow(_count_by_range(ranges), COUNTS).groupBy("pairs", "range").applyInArrow(_add_up, SUMS), "word-and-pair-sums")
    by_class = sums.select(F.posexplode(F.arrays_zip("class_words", "class_distinct"))).groupBy("pos").agg(F.sum("col.class_words"), F.sum("col.class_distinct"))
    totals, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for kind, n, different in by_class.collect():
        totals[kind], distinct[kind] = n, different
    trained = int(totals.sum())
    space = trained + int(distinct.sum()) + 1

    fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = T.StructType([T.StructField("doc_id", id_type), *T._parse_datatype_string(fields).fields])

    def score(rows: pa.Table, own: pa.Table) -> pa.Table:
        block = Block(rows.drop_columns("doc_ids").to_pylist()[0])
        own = sorted(own.to_pylist(), key=lambda r: r["range"])
        n = _joined([r for r in own if not r["pairs"]], "sums", "size", np.int64)[block.distinct_words()[1]]
        context, kind = _features(block.keys, block.sizes), (block.keys & np.uint64(CLASSES - 1)).astype(np.int64)
        contexts, at = np.unique(context, return_inverse=True)
        chance = class_chances(weights, contexts)[at, kind] / np.log(10)
        share = np.log10(within_class(block, [r for r in own if r["pairs"]], (n + 1) / (totals + distinct + 1)[kind]))
        first = np.cumsum(block.sizes) - block.sizes
        total = lambda x: np.add.reduceat(x, first)
        return pa.table([
            rows["doc_ids"].combine_chunks().flatten(), rows["held_out"].combine_chunks().flatten(), pa.array(block.sizes),
            pa.array(total((n > 0).astype(np.int64))), pa.array(np.full(len(first), trained)),
            pa.array(total(np.log10((n + 1) / space))), pa.array(total(chance + share)),
        ], names=schema.names)

    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, schema)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(documents(spark, tables_dir))
