"""Encoding and decoding whole texts with a SentencePiece BPE model by vectorised merge rounds.

All new words of a batch lie in one flat array of symbols.  Each round finds the best pair of
every word by a segmented minimum over pair ranks, merges the leftmost such pair of all words at
once, and drops the words that have no pair left.  Words are cached, so each is merged once.

The model must be a BPE model with byte fallback that leaves its input unnormalised but for a
space put in front.

Defined results for unusual input: a null text equals an empty one and has only the end id;
characters outside the vocabulary become bytes; a single word of great length is merged pair by
pair from a heap; repeated rows and an empty table need nothing special.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from dayloom.llm.tables import documents, slices
from dayloom.llm.token_ids import shared_file, tokenizer_file
from dayloom.llm.word_table import WordTable, ragged

SPACE = "▁"
LONG_WORD = 256
NEVER = np.iinfo(np.int32).max


class PieceCodec:
    """Encoder and decoder for one model; ids equal those of the sentencepiece library."""

    def __init__(self, model: bytes):
        known = SentencePieceProcessor(model_proto=model)
        count = known.get_piece_size()
        pieces = [known.id_to_piece(i) for i in range(count)]
        byte = [known.is_byte(i) for i in range(count)]
        plain = [not (byte[i] or known.is_control(i) or known.is_unknown(i)) for i in range(count)]
        if sum(byte) != 256 or any(SPACE in p.lstrip(SPACE) for p, normal in zip(pieces, plain) if normal):
            raise ValueError("the model must have byte fallback and no piece with a space inside")
        self.end_id = known.eos_id()
        self.byte_ids = [i for i in range(count) if byte[i]]
        self.surface = [
            bytes([self.byte_ids.index(i)]) if byte[i] else p.replace(SPACE, " ").encode() if normal else b""
            for i, (p, normal) in enumerate(zip(pieces, plain))
        ]
        self.surface[known.unk_id()] = " ⁇ ".encode()
        self._learn_pairs({p: i for i, p in enumerate(pieces) if plain[i]}, known)
        self.encode = WordTable(self._merge, lead=True).encode

    def _learn_pairs(self, ids: dict[str, int], known: SentencePieceProcessor) -> None:
        """Every way to make a piece from two symbols; a better score means a lower rank."""
        self.pieces = len(self.surface)
        symbols = dict(ids)
        for char in sorted({c for p in ids for c in p} - ids.keys()):
            symbols[char] = self.pieces + len(symbols) - len(ids)
        self.characters = np.full(0x110000, -1, np.int64)
        for piece, at in symbols.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = at
        self.characters[ord(" ")] = self.characters[ord(SPACE)]
        ranks = {score: at for at, score in enumerate(sorted({known.get_score(i) for i in ids.values()}, reverse=True))}
        self.width = self.pieces + len(symbols)
        pairs = sorted(
            (symbols[piece[:cut]] * self.width + symbols[piece[cut:]], ranks[known.get_score(at)], at)
            for piece, at in ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        )
        self.keys, self.ranks, self.merged = np.array([*pairs, (np.iinfo(np.int64).max, NEVER, 0)]).T.copy()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining symbols; negative symbols never join."""
        key = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER), self.merged[at]

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's end."""
        text = [w.decode() for w in words]
        code = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = np.where(self.characters[code] < 0, -code - 1, self.characters[code])
        sizes = np.fromiter(map(len, text), np.int64, len(text))
        long = np.flatnonzero(sizes > LONG_WORD)
        ends = np.cumsum(sizes)
        done = [(np.array([w]), np.array([len(m)]), m) for w in long for m in [self._merge_long(symbols[ends[w] - sizes[w] : ends[w]])]]
        short = np.flatnonzero(sizes <= LONG_WORD)
        done += self._rounds(symbols[ragged((ends - sizes)[short], sizes[short])], short, sizes[short])

        word, size, found = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word)
        found = found[ragged((np.cumsum(size) - size)[order], size[order])]
        return self._to_ids(found, size[order])

    def _rounds(self, symbols: np.ndarray, word: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge words round by round; yields words that are finished, their sizes and symbols."""
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(sizes) - 1] = True
        rank, merged = self._pairs(symbols, np.append(symbols[1:], -1))
        rank[last] = NEVER
        while len(word):
            start = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank, start)
            going = best < NEVER
            if not going.all():
                stay = np.repeat(going, sizes)
                yield word[~going], sizes[~going], symbols[~stay]
                symbols, rank, merged, last = symbols[stay], rank[stay], merged[stay], last[stay]
                word, sizes, best = word[going], sizes[going], best[going]
                if not len(word):
                    return
            owner = np.repeat(np.arange(len(word)), sizes)
            hit = np.flatnonzero(rank == best[owner])
            at = hit[np.insert(owner[hit[1:]] != owner[hit[:-1]], 0, True)]
            symbols[at], last[at] = merged[at], last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, rank, merged, last = symbols[keep], rank[keep], merged[keep], last[keep]
            sizes = sizes - 1
            at -= np.arange(len(at))
            near = np.concatenate((at, at[at > 0] - 1))
            rank[near], merged[near] = self._pairs(symbols[near], symbols[np.minimum(near + 1, len(symbols) - 1)])
            rank[near[last[near]]] = NEVER

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one word, in time that grows little faster than its length."""
        value, before, after = symbols.tolist(), list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        rank, merged = (x.tolist() for x in self._pairs(symbols[:-1], symbols[1:]))
        queue = [(r, i, value[i], value[i + 1], m) for i, (r, m) in enumerate(zip(rank, merged)) if r < NEVER]
        heapq.heapify(queue)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while queue:
            _, i, left, right, made = heapq.heappop(queue)
            j = after[i]
            if value[i] != left or j < 0 or value[j] != right:
                continue
            value[i], value[j], after[i] = made, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    pair = value[a], value[b]
                    if pair not in known:
                        known[pair] = tuple(int(x[0]) for x in self._pairs(np.array(pair[:1]), np.array(pair[1:])))
                    if known[pair][0] < NEVER:
                        heapq.heappush(queue, (known[pair][0], a, *pair, known[pair][1]))
        return np.array([v for v in value if v is not None], np.int64)

    def _to_ids(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces are their ids; other characters become the ids of their bytes."""
        ends = np.cumsum(sizes)
        unknown = np.flatnonzero((symbols < 0) | (symbols >= self.pieces))
        if not len(unknown):
            return symbols.astype(np.uint32), ends
        names = {int(self.characters[c]): c for c in np.flatnonzero(self.characters >= self.pieces)}
        parts, width, first = [], np.ones(len(symbols), np.int64), 0
        for at in unknown.tolist():
            code = -int(symbols[at]) - 1 if symbols[at] < 0 else int(names[int(symbols[at])])
            raw = [self.byte_ids[b] for b in chr(code).encode()]
            parts += [symbols[first:at], raw]
            width[at], first = len(raw), at + 1
        ids = np.concatenate([*parts, symbols[first:]]).astype(np.uint32)
        return ids, np.cumsum(width)[ends - 1]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding put in front."""
        raw = b"".join([self.surface[i] for i in ids])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, the token ``ids`` of the whole text with an end id, and the text ``decoded`` from them."""
    vocabulary = shared_file(docs.sparkSession, model or tokenizer_file("piece_bpe_32k.model"))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string("ids array<int>, decoded string").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(vocabulary.value)
        for rows, texts in slices(batches):
            ids, sizes = codec.encode(texts)
            ids = np.insert(ids, np.cumsum(sizes), codec.end_id).astype(np.int32)
            ends = np.concatenate(([0], np.cumsum(sizes + 1)))
            flat = ids.tolist()
            decoded = [codec.decode(flat[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index("doc_id")), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_documents(documents(spark, tables_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
