"""Quality rules for documents: fixed limits, then robust multivariate outliers.

A document's counts become a vector of variance-stabilised statistics.  For each language
and source, a minimum-covariance-determinant estimate describes its ordinary documents:
starting from medians, each step keeps the closest part of the group and takes mean and
covariance from it.  Documents far beyond that ellipsoid are rejected.

Defined results for unusual input: a null text has no words and fails the fixed limits;
null languages and sources form groups of their own; groups with few documents lean on
the estimate over all groups; repeated rows are judged alike; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.hashing import Rolling, flatten, grams, mix, words
from dayloom.llm.tables import documents, keeping_columns, saved, slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")
AXES = ("symbols", "length", "capitals")
GROUP = ("lang", "source")

CORE_SHARE = 0.75
"""Part of a group that its estimate is taken from."""

STEPS = 3
PRIOR_DOCS = 200
"""Weight, in documents, of the estimate over all groups in each group's own."""

MAX_DISTANCE = 60.0
"""Squared distance up to which a document is kept."""

LEAST_SPREAD = 0.05
"""Standard deviation added on every axis, so that a group of copies is no point."""


def _running(flags: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[last] - total[first]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_text(texts: list[bytes], window: int = 8) -> dict[str, np.ndarray]:
    """The counts of each text; ``n_repeat_words`` are words in windows that occur twice."""
    flat = flatten(texts)
    data, found = flat.data, words(flat)
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    white = (data == 32) | ((data >= 9) & (data <= 13))
    per_text = lambda flags: _running(flags, flat.begin, flat.end)

    hashes, owner, first = grams(found, Rolling(data).spans(found.start, found.stop), window)
    order = np.argsort(hashes := hashes ^ mix(owner))
    same = hashes[order][1:] == hashes[order][:-1]
    twice = first[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else first
    cover = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + window, -1)
    return {
        "n_words": found.last - found.first,
        "word_chars": per_text(~white & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(symbol[data]),
        "n_dup_lines": np.fromiter(map(_repeated_lines, texts), np.int64, len(texts)),
        "n_repeat_words": _running(np.cumsum(cover)[:-1] > 0, found.first, found.last),
        "n_upper": per_text((data >= 65) & (data <= 90)),
    }


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts; columns of the same names are replaced."""
    docs = docs.drop(*COUNTS)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            counts = count_text(texts)
            yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(counts[c]) for c in COUNTS)], [*rows.schema.names, *COUNTS])

    return docs.mapInArrow(count, schema)


def failed_limits() -> Column:
    """Whether the fixed limits reject a measured document."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _axes() -> dict[str, Column]:
    """Square roots and logarithms make the spread of a rate much alike at every level."""
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols": F.sqrt(F.col("n_symbols") / per_word),
        "length": F.log(letters / per_word),
        "capitals": F.sqrt(F.col("n_upper") / letters),
    }


PAIRS = list(combinations_with_replacement(AXES, 2))


def _distance(axes: dict[str, Column]) -> Column:
    """Squared Mahalanobis distance under the joined estimate."""
    off = {a: x - F.col(f"center_{a}") for a, x in axes.items()}
    terms = [F.col(f"inverse_{a}_{b}") * off[a] * off[b] * (1 if a == b else 2) for a, b in PAIRS]
    return sum(terms[1:], terms[0])


def _with_estimate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Join on language and source, where null equals null."""
    keys = estimate.select(*(F.col(g).alias(f"estimate_{g}") for g in GROUP), *(c for c in estimate.columns if c not in GROUP))
    same = [F.col(g).eqNullSafe(F.col(f"estimate_{g}")) for g in GROUP]
    return rows.join(keys, same, "left").drop(*(f"estimate_{g}" for g in GROUP))


def _estimate(moments: DataFrame, prior: Row | None) -> DataFrame:
    """Centres and inverse covariances from each group's moments, drawn towards the prior."""
    fields = [f"center_{a}" for a in AXES] + [f"inverse_{a}_{b}" for a, b in PAIRS]
    schema = T.StructType([*(moments.schema[g] for g in GROUP), *(T.StructField(f, T.DoubleType()) for f in fields)])
    prior = prior.asDict() if prior else {}

    def invert(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            weight = (part["docs"] / (part["docs"] + PRIOR_DOCS)).to_numpy()
            blend = lambda c: weight * part[c].to_numpy() + (1 - weight) * prior[c]
            spread = np.zeros((len(part), len(AXES), len(AXES)))
            for a, b in PAIRS:
                i, j = AXES.index(a), AXES.index(b)
                spread[:, i, j] = spread[:, j, i] = blend(f"spread_{a}_{b}")
            inverse = np.linalg.inv(spread + np.eye(len(AXES)) * LEAST_SPREAD**2)
            out = part[list(GROUP)].copy()
            for a in AXES:
                out[f"center_{a}"] = blend(f"center_{a}")
            for a, b in PAIRS:
                out[f"inverse_{a}_{b}"] = inverse[:, AXES.index(a), AXES.index(b)]
            yield out

    return saved(moments.mapInPandas(invert, schema), "quality-estimate")


def _pooled(moments: DataFrame) -> Row | None:
    """The mean of all groups' moments, weighted by documents: a single row."""
    names = [c for c in moments.columns if c not in (*GROUP, "docs")]
    row = moments.agg(F.sum("docs").alias("docs"), *((F.sum(F.col(c) * F.col("docs")) / F.sum("docs")).alias(c) for c in names)).first()
    return row if row["docs"] else None


def fit(measured: DataFrame) -> DataFrame:
    """One robust estimate for each language and source that passes the fixed limits."""
    axes = {a: F.col(a) for a in AXES}
    points = saved(measured.where(~failed_limits()).select(*GROUP, *(x.alias(a) for a, x in _axes().items())), "quality-points")
    quartiles = points.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("docs"), *(F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(a) for a in AXES))
    moments = quartiles.select(
        *GROUP,
        "docs",
        *(F.col(a)[1].alias(f"center_{a}") for a in AXES),
        *((F.pow((F.col(a)[2] - F.col(a)[0]) / 1.35, 2) if a == b else F.lit(0.0)).alias(f"spread_{a}_{b}") for a, b in PAIRS),
    )
    for _ in range(STEPS):
        moments = saved(moments, "quality-moments")
        near = _with_estimate(points, _estimate(moments, _pooled(moments))).withColumn("distance", _distance(axes))
        reach = saved(near.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE_SHARE).alias("reach")), "quality-reach")
        core = _with_estimate(near, reach).where(F.col("distance") <= F.col("reach"))
        moments = core.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("docs"),
            *(F.avg(a).alias(f"center_{a}") for a in AXES),
            *(F.covar_pop(a, b).alias(f"spread_{a}_{b}") for a, b in PAIRS),
        )
    moments = saved(moments, "quality-moments")
    return _estimate(moments, _pooled(moments))


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with counts, ``base_failed``, the squared ``distance`` and ``kept``."""
    known = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in GROUP]
    estimate = fit(measure(docs.select("text", *known)))
    judged = _with_estimate(measure(docs), estimate)
    distance = F.when(~failed_limits(), _distance(_axes()))
    return judged.select(
        *(c for c in judged.columns if not c.startswith(("center_", "inverse_"))),
        failed_limits().alias("base_failed"),
        distance.alias("distance"),
        (~failed_limits() & (F.coalesce(distance, F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    return keeping_columns(docs, ("text", *GROUP), lambda rows: judge(rows).where("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(documents(spark, tables_dir).select("doc_id", "text", *GROUP)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
