"""Phrases of words that belong together, counted by prefix-free parsing.

A text is cut before every word whose hash makes it a trigger.  The cuts depend on the words alone,
so passages that occur again give the same chunks again.  Spark keeps each distinct chunk once, with
its frequency: the dictionary of the corpus.  A chunk runs on for as many words as a phrase can
reach, but counts only phrases that begin before the next trigger; so each is counted once.

Phrases are then counted inside the distinct chunks, each weighted by its frequency, from one word up.
A phrase can only be frequent if the two shorter ones in it are, so few long ones are ever looked at.
Hashes only choose what is looked at; the final counts are those of the words themselves.

Defined results for unusual input: a null text has no words, a null language is ``und``; repeated rows
count each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm.hashing import Flat, Rolling, Words, flatten, lower_ascii, mix, words
from dayloom.llm.tables import documents, saved, slices
from dayloom.llm.word_table import ragged

LONGEST = 4
LEAST = 30
MOST_PHRASES = 2000
CHUNK_WORDS = 16
"""Every so many words are triggers on average."""

MOST_SHARED = 1 << 22
"""Up to this many frequent phrases are sent to the tasks; beyond it the next longer ones are all counted."""

BLOCK = 1 << 18
"""Bytes of text hashed at once, so that the arrays stay in a core's cache."""

HELD = 1 << 22
"""Phrases that a task adds up before it passes their counts on."""

_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True


def _split(texts: list[bytes]) -> tuple[Flat, Words, np.ndarray]:
    """The texts, their words, and the number of the piece that each word lies in."""
    flat = flatten(texts)
    ends = _ENDS[flat.data]
    found = words(flat, ~(ends | (flat.data == 32) | (flat.data == 9)))
    ends[flat.end] = True
    return flat, found, np.cumsum(ends)[found.start] if len(found.start) else found.start


def chunks(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The dictionary: ``lang``, the words of each distinct chunk as ``text``, how many of them are its ``own``, its ``weight``.

    Words are set apart by one space, and by a line feed where a piece ends.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            flat, found, piece = _split(texts)
            data = lower_ascii(flat.data)
            count = len(found.start)
            size = found.stop - found.start
            trigger = Rolling(data).spans(found.start, found.stop) % np.uint64(chunk_words) == 0
            trigger[found.first[found.last > found.first]] = True
            begin = np.flatnonzero(trigger)
            stop = np.append(begin[1:], count)[: len(begin)]
            text = np.searchsorted(found.last, begin, side="right")
            reach = np.minimum(stop + LONGEST - 1, found.last[text])
            # The words once more, each with the one character after it.
            ends = np.cumsum(size + 1)
            line = np.zeros(int(ends[-1]) if count else 0, np.uint8)
            line[ragged(ends - size - 1, size)] = data[ragged(found.start, size)]
            line[ends - 1] = np.where(np.append(piece[1:], -1)[:count] == piece, 32, 10)
            raw = line.tobytes()
            parts = [raw[a:b] for a, b in zip((ends - size - 1)[begin].tolist(), (ends[reach - 1] - 1).tolist())]
            lang = rows.column(rows.schema.get_field_index("lang")).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([lang, pa.array(parts, pa.binary()).cast(pa.string()), pa.array((stop - begin).astype(np.int32))], ["lang", "text", "own"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(parse, "lang string, text string, own int").groupBy("lang", "text", "own").agg(F.count(F.lit(1)).alias("weight"))


class _Phrases:
    """All phrases that begin in a chunk's own words, for some chunks."""

    def __init__(self, rows: pa.RecordBatch, texts: list[bytes]):
        own, weight, lang = (rows.column(rows.schema.get_field_index(c)) for c in ("own", "weight", "lang"))
        self.flat, self.words, self.piece = _split(texts)
        self.chunk = self.words.owner()
        self.owned = np.arange(len(self.chunk)) - self.words.first[self.chunk] < own.to_numpy()[self.chunk]
        self.weight = weight.to_numpy()[self.chunk]
        codes = lang.dictionary_encode()
        self.langs, self.lang = codes.dictionary.to_pylist(), codes.indices.to_numpy()[self.chunk]
        names = flatten([x.encode() for x in self.langs])
        self.salt = mix(Rolling(names.data).spans(names.begin, names.end))[self.lang] if len(self.lang) else np.zeros(0, np.uint64)
        self.hashes = self.hash_words()

    def hash_words(self, second: bool = False) -> Rolling:
        """Hashes of any run of words."""
        return Rolling(Rolling(self.flat.data, second).spans(self.words.start, self.words.stop))

    def names(self, first: np.ndarray, length: int) -> list[tuple[str, str]]:
        """Language and words of the phrases that begin with the words ``first``."""
        start, stop = self.words.start[first].tolist(), self.words.stop[first + length - 1].tolist()
        return [(self.langs[x], self.flat.data[a:b].tobytes().decode()) for x, a, b in zip(self.lang[first].tolist(), start, stop)]

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of ``length`` words by first word, and whether they lie in one piece."""
        hashes = self.hashes.windows(length)
        same = (self.piece[: len(hashes)] == self.piece[length - 1 :]) & (self.chunk[: len(hashes)] == self.chunk[length - 1 :])
        return mix(hashes ^ self.salt[: len(hashes)]), same


def _look_up(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each key among the frequent ones, or -1."""
    if not len(frequent):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, at, -1)


def _sums(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct rows of all columns but the last, with the sum of the last."""
    *columns, weight = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(columns[0]) if len(columns) == 1 else np.lexsort(columns[::-1])
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= np.diff(column[order]) != 0
    total = np.add.reduceat(weight[order], np.flatnonzero(fresh)) if len(order) else weight
    return *(c[order][fresh] for c in columns), total


def _frequent(dictionary: DataFrame, length: int, shorter: np.ndarray | None, least: int) -> np.ndarray | None:
    """Sorted hashes of the frequent phrases of ``length`` words, or None if they are too many to share."""
    shared = dictionary.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for rows, texts in slices(batches, BLOCK):
            found = _Phrases(rows, texts)
            keys, good = found.keys(length)
            good &= found.owned[: len(keys)]
            if length > 1 and shared.value is not None:
                known = _look_up(found.keys(length - 1)[0], shared.value) >= 0
                good &= known[: len(keys)] & known[1 : len(keys) + 1]
            held.append((keys[good], found.weight[: len(good)][good]))
            if sum(len(k) for k, _ in held) > HELD:
                yield as_batch(held)
                held = []
        if held:
            yield as_batch(held)

    def as_batch(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, total = _sums(held)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total)], ["key", "n"])

    counts = dictionary.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    keys = counts.select("key").limit(MOST_SHARED + 1).toArrow().column("key").to_numpy()
    return np.sort(keys.view(np.uint64)) if len(keys) <= MOST_SHARED else None


class _Tally:
    """Occurrences of frequent phrases in one task, with the words of each.

    A second hash tells different phrases apart that share the first.
    """

    def __init__(self, length: int, frequent: np.ndarray):
        self.length, self.frequent = length, frequent
        self.total, self.second = np.zeros(len(frequent), np.int64), np.zeros(len(frequent), np.uint64)
        self.names: dict[int, tuple[str, str]] = {}

    def add(self, found: _Phrases, keys: np.ndarray, good: np.ndarray, other: Rolling) -> list[tuple[str, str, int, int]]:
        """Count what one block holds; returns the rare phrases whose place another one has."""
        at = np.flatnonzero(good & found.owned[: len(keys)])
        place = _look_up(keys[at], self.frequent)
        at, place = at[place >= 0], place[place >= 0]
        second = other.spans(at, at + self.length) ^ found.salt[at]
        new = np.flatnonzero(self.total[place] == 0)
        slots, first = np.unique(place[new], return_index=True)
        one = at[new[first]]
        self.second[slots] = second[new[first]]
        self.names.update(zip(slots.tolist(), found.names(one, self.length)))
        same = self.second[place] == second
        np.add.at(self.total, place[same], found.weight[at[same]])
        other = at[~same]
        return [(*name, self.length, int(n)) for name, n in zip(found.names(other, self.length), found.weight[other])]

    def rows(self) -> list[tuple[str, str, int, int]]:
        return [(*name, self.length, int(self.total[slot])) for slot, name in self.names.items()]


def phrase_counts(dictionary: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``length`` and occurrences ``f``, for all with ``least`` or more."""
    frequent: list[np.ndarray | None] = []
    for length in range(1, LONGEST + 1):
        frequent.append(_frequent(dictionary, length, frequent[-1] if frequent else None, least))
    shared: Broadcast = dictionary.sparkSession.sparkContext.broadcast(frequent)
    schema = "lang string, phrase string, length int, f long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [_Tally(length, known) if known is not None else None for length, known in enumerate(shared.value, 1)]
        for rows, texts in slices(batches, BLOCK):
            found = _Phrases(rows, texts)
            other = found.hash_words(second=True)
            out: list[tuple[str, str, int, int]] = []
            for length, kept in enumerate(tallies, 1):
                keys, good = found.keys(length)
                # Frequent phrases too many to share: each block counts all of its own.
                tally = kept or _Tally(length, np.unique(keys[good & found.owned[: len(keys)]]))
                out += tally.add(found, keys, good, other)
                out += [] if kept else tally.rows()
            yield as_batch(out)
        for tally in filter(None, tallies):
            yield as_batch(tally.rows())

    def as_batch(rows: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))], ["lang", "phrase", "length", "f"])

    return dictionary.mapInArrow(write, schema).groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts ``l``, ``r`` of the parts at their weakest cut, and its ``score``."""
    words_of = F.split("phrase", " ")
    cuts = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cut = counts.where("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"), cuts).select(
        "*", F.array_join(F.slice(words_of, F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice(words_of, F.col("k") + 1, F.col("length")), " ").alias("right")
    )
    parts = [counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    both = cut.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"])
    score = F.expr("(2000000 * cast(a AS decimal(38, 0))) div (cast(l AS decimal(38, 0)) + r)")
    return both.withColumn("score", score).groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score"
    )


def mine_phrases(docs: DataFrame, least: int = LEAST, most: int = MOST_PHRASES) -> DataFrame:
    """The best phrases of each language, without those that nearly always stand in one longer phrase."""
    dictionary = saved(chunks(docs), "phrase-chunks")
    counts = saved(phrase_counts(dictionary, least), "phrase-counts")
    longer = counts.where("length > 2").select("lang", F.split("phrase", " ").alias("words"), "length", "f")
    inner = longer.select("*", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inner = inner.select("lang", "words", "f", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
    held = inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("f").alias("held"))
    apart = F.col("held").isNull() | (F.col("held").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * 80)
    kept = score_phrases(counts).join(held, ["lang", "phrase"], "left").where(apart)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    total = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("weight")).alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def best_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of every language in the corpus."""
    return mine_phrases(documents(spark, tables_dir))
