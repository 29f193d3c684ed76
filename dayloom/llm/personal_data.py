"""Personal data in whole texts: fixed patterns, then a skip-chain conditional random field.

Patterns find emails, IP addresses, payment cards and phone numbers.  Other numbers may be the
same kind of thing written another way.  They and the found spans form a chain: features of a
span's shape give each label a potential, neighbours share a weak one, and spans with the same
digits, however far apart, a strong one.  Loopy message passing then settles the labels, with
found spans held fixed, so that a number gets one label throughout its document.

The potentials of shapes come from a softmax model trained on pattern-labelled spans of a bounded
sample of documents, by default 2,000.

Defined results for unusual input: a null text equals an empty one and has no spans; repeated
rows are treated alike; an empty table gives an empty result; without any training spans only
the patterns count.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.tables import documents, keeping_columns, slices

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_NOT_DIGIT = re.compile(r"[^0-9]")

FEATURES = 1 << 10
SAMPLE_DOCS = 2000
SAME_DIGITS, NEIGHBOURS = 4.0, 0.2
"""Log-potentials of equal labels for spans with the same digits, and for neighbours."""

CERTAIN = 0.9
"""Marginal probability from which on a label is taken."""

SWEEPS = 10


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind as (start, end, kind), in order of start.

    Every pattern runs in time linear in the text.  For emails the domain is found first, and
    the part before it read backwards.
    """
    found: list[Span] = []
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), "email"))
            last = match.end()
    for match in _ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _DIGITS.finditer(text):
        if 14 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def other_numbers(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Numbers of seven digits or more that no found span touches."""
    taken = np.array([s[:2] for s in sorted(found)]).reshape(-1, 2)
    furthest = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
    spans = []
    for match in _NUMBER.finditer(text):
        before = int(np.searchsorted(taken[:, 0], match.end()))
        if not before or furthest[before - 1] <= match.start():
            spans.append(match.span())
    return spans


def _features(text: str, start: int, end: int) -> list[int]:
    """Hashed features: the groups of digits with their separators, from the right, and the length."""
    shape = re.sub(r"[0-9]+", lambda m: str(len(m[0])), text[max(start, end - 40) : end].lstrip("+"))
    parts = [f"digits {len(_digits(text[start:end]))}", f"end {shape[-3:]}", f"shape {shape[-8:]}", "bias"]
    return [zlib.crc32(p.encode()) % FEATURES for p in parts]


def train_shapes(examples: list[tuple[list[int], int]], steps: int = 200) -> np.ndarray:
    """Weights of a softmax model with a small penalty on their size."""
    weights = np.zeros((FEATURES, len(LABELS)))
    if not examples:
        return weights
    x = np.array([f for f, _ in examples])
    y = np.eye(len(LABELS))[[label for _, label in examples]]
    for _ in range(steps):
        score = weights[x].sum(axis=1)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = np.zeros_like(weights)
        np.add.at(slope, x, ((y - chance) / len(y))[:, None, :])
        weights += 2.0 * (slope - 1e-3 * weights)
    return weights


def _links(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Edges between neighbours, and from each span to the one before it with the same digits."""
    edges = [(i, i + 1, NEIGHBOURS) for i in range(len(keys) - 1)]
    last: dict[str, int] = {}
    for i, key in enumerate(keys):
        if key in last:
            edges.append((last[key], i, SAME_DIGITS))
        last[key] = i
    return np.array([e[:2] for e in edges], np.int64).reshape(-1, 2), np.array([e[2] for e in edges])


def marginals(unary: np.ndarray, edges: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Label probabilities by loopy sum-product; an edge favours equal labels by its strength."""
    source, target = np.concatenate((edges, edges[:, ::-1])).T
    back = np.roll(np.arange(len(source)), len(edges))
    bonus = np.exp(np.tile(strength, 2))[:, None] - 1
    messages = np.zeros((len(source), unary.shape[1]))
    for _ in range(SWEEPS):
        belief = unary.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        sent = np.log(out.sum(axis=1, keepdims=True) + bonus * out)
        messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, target, messages)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _allowed(digits: str) -> np.ndarray:
    """Log-potentials that rule out labels whose count or check digit does not fit."""
    fits = {"card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15, "none": True}
    return np.array([0.0 if fits.get(label) else -30.0 for label in LABELS])


def field_spans(text: str, found: list[Span], weights: np.ndarray) -> list[Span]:
    """Spans that the random field adds to those found by pattern."""
    numbers = other_numbers(text, found)
    if not numbers or not weights.any():
        return []
    nodes = sorted([*found, *((*n, "") for n in numbers)])
    unary = np.array([
        np.where(np.array(LABELS) == kind, 0.0, -30.0) if kind else weights[_features(text, s, e)].sum(axis=0) + _allowed(_digits(text[s:e]))
        for s, e, kind in nodes
    ])
    keys = [_digits(text[s:e])[-10:] if kind != "email" else text[s:e] for s, e, kind in nodes]
    chance = marginals(unary, *_links(keys))
    best = chance.argmax(axis=1)
    return [(s, e, LABELS[b]) for (s, e, kind), b, c in zip(nodes, best, chance) if not kind and LABELS[b] != "none" and c[b] >= CERTAIN]


def fit_shapes(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Train on at most ``sample_docs`` texts that contain a long number, those with the smallest hashes.

    Spans found by pattern have its label; other long numbers count as none, unless they repeat
    the last ten digits of a found span: those are likely the same number written another way.
    """
    examples = []
    numbered = docs.where(F.col("text").rlike("[0-9]{4}|[0-9]\\.[0-9]")).select("text", F.xxhash64("text").alias("hash"))
    # Hashes first, so that only the chosen texts leave their tasks.
    smallest = [h for (h,) in numbered.select("hash").distinct().orderBy("hash").limit(sample_docs).collect()]
    chosen = numbered.where(F.col("hash") <= smallest[-1]) if smallest else numbered.limit(0)
    for text, _ in chosen.groupBy("hash").agg(F.min("text").alias("text")).select("text", "hash").orderBy("hash").toLocalIterator():
        found = pattern_spans(text)
        known = {_digits(text[s:e])[-10:] for s, e, kind in found if kind != "email"}
        examples += [(_features(text, s, e), LABELS.index(kind)) for s, e, kind in found if kind != "email"]
        examples += [(_features(text, s, e), LABELS.index("none")) for s, e in other_numbers(text, found) if _digits(text[s:e])[-10:] not in known]
    return train_shapes(examples)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans`` (``kind:start:end``, comma-joined) and the text ``masked``.

    Positions count code points.  Columns of these names are replaced.
    """
    weights = fit_shapes(docs)
    names = ["pattern_spans", "spans", "masked"]
    docs = docs.drop(*names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            columns: list[list[str]] = [[], [], []]
            for raw in texts:
                text = raw.decode()
                found = pattern_spans(text)
                every = sorted([*found, *field_spans(text, found, weights)], key=lambda s: (s[0], KINDS.index(s[2])))
                for column, value in zip(columns, (_listed(found), _listed(every), mask(text, every))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(c, pa.string()) for c in columns)], [*rows.schema.names, *names])

    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, *(T.StructField(n, T.StringType()) for n in names)]))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, last = [], 0
    for start, end, kind in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked, and ``n_chars`` (if there) set to the new length."""

    def mask_rows(rows: DataFrame) -> DataFrame:
        found = find_personal_data(rows).withColumn("text", F.when(F.col("text").isNotNull(), F.col("masked")))
        if "n_chars" not in rows.columns:
            return found
        length = F.length("masked").cast(rows.schema["n_chars"].dataType)
        return found.withColumn("n_chars", F.when(F.col("spans") == "", F.col("n_chars")).otherwise(length))

    return keeping_columns(docs, ("text", "n_chars"), mask_rows)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter(F.split("pattern_spans", ","), lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
