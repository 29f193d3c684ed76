"""Token ids of whole texts by a byte-level BPE tokenizer of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dayloom.llm.word_table import WordTable

JOINED_BYTES = 1 << 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file (a few MB, whatever the corpus) for every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without special tokens.

    Its split pattern must keep letters apart from punctuation, as that of byte-level BPE does.
    With ``plain``, the strings of special tokens are text like any other.
    """

    def __init__(self, tokenizer: bytes, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.tokenizer.encode_special_tokens = plain
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self.bytes = np.zeros(self.size, np.int64)
        for piece, at in vocabulary.items():
            self.bytes[at] = len(piece)
        whole = () if plain else tuple(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.encode = WordTable(self._learn, marks=True, whole=whole).encode

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _learn(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Parts that may be joined are encoded as one text, whose ids are cut where a part's bytes end."""
        words = [p.decode() for p in parts]
        ids: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        alone = [i for i, w in enumerate(words) if w[0] != " " or w[-1].isspace()]
        for i, found in zip(alone, self._ids([words[i] for i in alone])):
            ids[i] = found
        group: list[int] = []
        size = 0
        for i in sorted(set(range(len(words))).difference(alone)):
            group.append(i)
            size += len(words[i])
            if size > JOINED_BYTES:
                self._learn_joined(words, parts, group, ids)
                group, size = [], 0
        if group:
            self._learn_joined(words, parts, group, ids)
        return np.concatenate(ids), np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))

    def _learn_joined(self, words: list[str], parts: list[bytes], group: list[int], ids: list[np.ndarray]) -> None:
        found = self._ids(["".join([words[i] for i in group])])[0]
        ends = np.searchsorted(np.cumsum(self.bytes[found]), np.cumsum([len(parts[i]) for i in group])) + 1
        first = 0
        for i, end in zip(group, ends.tolist()):
            ids[i] = found[first:end]
            first = end
