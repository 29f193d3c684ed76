"""Licence texts in documents, found through a positional index of rare words.

Every licence template is a list of words.  A first pass counts in how many documents each
template word occurs.  The rarest words of a template then lead to it.  Phrases and names must
match entirely, and of names that start at one place the longest counts.  Longer notices may have
words added, left out or changed: several of their rare words must stand near each other, about
where the notice has them, and most of its words must follow in order around that place.  Where
notices differ in little but a name, that name must be intact.

Defined results for unusual input: a null, empty or wordless text has no words and no labels;
repeated rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.hashing import Rolling, flatten, lower_ascii, words
from dayloom.llm.tables import documents, slices

# Phrases that name a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of licences that must match entirely, with their labels.
NAMES = {
    "creative commons zero": "cc0",
    "cc0 1 0": "cc0",
    "sil open font license": "ofl",
    **{f"cc by {version}": "cc-by" for version in ("1 0", "2 0", "2 5", "3 0", "4 0")},
    **{f"cc by {kind}": f"cc-by-{kind.replace(' ', '-')}" for kind in ("sa", "nd", "nc", "nc sa", "nc nd")},
}
_SHARE_ALIKE = {"sharealike": "-sa", "share alike": "-sa"}
_NO_DERIVATIVES = {"noderivs": "-nd", "noderivatives": "-nd", "no derivs": "-nd", "no derivatives": "-nd"}
for _use, _nc in {"": "", " noncommercial": "-nc", " non commercial": "-nc"}.items():
    NAMES[f"creative commons attribution{_use}"] = f"cc-by{_nc}"
    for _change, _end in {**_SHARE_ALIKE, **_NO_DERIVATIVES}.items():
        NAMES[f"creative commons attribution{_use} {_change}"] = f"cc-by{_nc}{_end}"

_GNU = "you can redistribute it and or modify it under the terms of the {} as published by the free software foundation"
_ISC = "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"

# Longer notices: label, text, and the words that must be there unbroken, if any.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "associated documentation files"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "accompanying documentation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ""),
    ("gpl", _GNU.format("gnu general public license"), "gnu general public license"),
    ("lgpl", _GNU.format("gnu lesser general public license"), "gnu lesser general public license"),
    ("lgpl", _GNU.format("gnu library general public license"), "gnu library general public license"),
    ("agpl", _GNU.format("gnu affero general public license"), "gnu affero general public license"),
    ("isc", f"{_ISC} provided that the above copyright notice and this permission notice appear in all copies", "hereby granted provided that"),
    ("0bsd", f"{_ISC} the software is provided as is", "hereby granted the software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", ""),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
]

ANCHORS = 2
LEAST_SHARE = 0.8
"""Part of a notice's words that must follow in order."""

VOTES = 3
"""So many rare words of a notice must stand near each other before it is compared."""


@dataclass
class Template:
    label: str
    words: np.ndarray
    phrase: bool


@dataclass
class Notice:
    label: str
    words: np.ndarray
    key: list[int]


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, with the first and last of each text; a word is letters and digits."""
    flat = flatten(texts)
    data = lower_ascii(flat.data)
    found = words(flat, (data >= 128) | ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122)))
    return Rolling(data).spans(found.start, found.stop), found.first, found.last


def _hashed(text: str) -> np.ndarray:
    return hash_words([text.encode()])[0]


def templates() -> list[Template]:
    """Phrases and names, which must match entirely."""
    return [Template(label, _hashed(text), found is PHRASES) for found in (PHRASES, NAMES) for text, label in found.items()]


def notices() -> list[Notice]:
    return [Notice(label, _hashed(text), _hashed(key).tolist()) for label, text, key in NOTICES]


def document_counts(docs: DataFrame) -> dict[int, int]:
    """In how many documents each template word occurs."""
    wanted = np.unique(np.concatenate([t.words for t in [*templates(), *notices()]]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for _, texts in slices(batches):
            hashes, first, last = hash_words(texts)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            hit = np.flatnonzero(wanted[at] == hashes)
            text = np.searchsorted(last, hit, side="right")
            total += np.bincount(np.unique(text * len(wanted) + at[hit]) % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(total)], ["word", "docs"])

    totals = docs.select("text").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {r["word"] % (1 << 64): r["docs"] for r in totals.collect()}


def _matches(template: Template, anchors: list[int], hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of each place where the template lies."""
    size = len(template.words)
    start = np.flatnonzero(hashes == template.words[anchors[0]]) - anchors[0]
    text = np.searchsorted(last, start + anchors[0], side="right")
    inside = (start >= first[text]) & (start + size <= last[text]) if len(start) else np.zeros(0, bool)
    start, text = start[inside], text[inside]
    for anchor in anchors[1:]:
        near = hashes[start + anchor] == template.words[anchor]
        start, text = start[near], text[near]
    good = (hashes[start[:, None] + np.arange(size)] == template.words).all(axis=1)
    return text[good], start[good] - first[text[good]]


def rare_words(notice: Notice, counts: dict[int, int]) -> dict[int, int]:
    """The rarest words that a notice has once, with their places in it.

    Even if all words that may be missing are among them, ``VOTES`` are left.
    """
    words, place, times = np.unique(notice.words, return_index=True, return_counts=True)
    once = sorted(zip(words[times == 1].tolist(), place[times == 1].tolist()), key=lambda w: (counts.get(w[0], 0), w[1]))
    return dict(once[: int(len(notice.words) * (1 - LEAST_SHARE)) + VOTES])


def in_order(template: list[int], text: list[int]) -> int:
    """The length of the longest common subsequence, with one bit for each template word."""
    places: dict[int, int] = {}
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(template)) - 1
    for word in text:
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & every
    return len(template) - free.bit_count()


def _notice_matches(notice: Notice, rare: dict[int, int], hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, float]]:
    """Text and share of words in order of each place where most of the notice stands.

    Up to half as many words as the notice has may be added.
    """
    size, slack = len(notice.words), len(notice.words) // 2
    words = np.array(sorted(rare), np.uint64)
    at = np.flatnonzero(np.isin(hashes, words))
    if not len(at):
        return
    text = np.searchsorted(last, at, side="right")
    start = at - np.array([rare[w] for w in words.tolist()])[np.searchsorted(words, hashes[at])]
    begin, end = np.maximum(start - slack, first[text]), np.minimum(start + size + slack, last[text])
    voted = np.searchsorted(at, end) - np.searchsorted(at, begin) >= VOTES
    template, key = notice.words.tolist(), notice.key
    for owner, a, b in zip(text[voted].tolist(), begin[voted].tolist(), end[voted].tolist()):
        near = hashes[a:b].tolist()
        if len(set(near) & rare.keys()) >= VOTES and any(near[i : i + len(key)] == key for i in range(len(near) - len(key) + 1)):
            share = in_order(template, near) / size
            if share >= LEAST_SHARE:
                yield owner, share


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, word and phrase counts, first and last place of a phrase, labels and a score."""
    counts = document_counts(docs)
    index = [
        (template, sorted(range(len(template.words)), key=lambda i: (counts.get(int(template.words[i]), 0), i))[:ANCHORS])
        for template in sorted(templates(), key=lambda t: len(t.words))
    ]
    longer = [(notice, rare_words(notice, counts)) for notice in notices()]
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *T._parse_datatype_string("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double").fields,
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            hashes, first, last = hash_words(texts)
            places: list[list[int]] = [[] for _ in texts]
            named: list[set[str]] = [set() for _ in texts]
            every: list[set[str]] = [set() for _ in texts]
            score = np.zeros(len(texts))
            names: dict[tuple[int, int], str] = {}
            for template, anchors in index:
                for text, start in zip(*(x.tolist() for x in _matches(template, anchors, hashes, first, last))):
                    score[text] = 1
                    if template.phrase:
                        places[text].append(start)
                        named[text].add(template.label)
                        every[text].add(template.label)
                    else:
                        names[text, start] = template.label
            for (text, _), label in names.items():
                every[text].add(label)
            for notice, rare in longer:
                for text, share in _notice_matches(notice, rare, hashes, first, last):
                    every[text].add(notice.label)
                    score[text] = max(score[text], share)
            columns = [
                pa.array(last - first), pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                *(pa.array([",".join(sorted(x)) for x in labels], pa.string()) for labels in (named, every)), pa.array(score),
            ]
            yield pa.RecordBatch.from_arrays([rows.column(rows.schema.get_field_index("doc_id")), *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licences(documents(spark, tables_dir))
