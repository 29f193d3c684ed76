"""Near-duplicate documents by an exact Jaccard join with PartEnum signatures.

A document is its set of word shingles.  If two sets reach the similarity, few elements differ.
So when hashing deals all elements out to parts, most parts of the two sets are the same.  Sets
are kept by size band; each band has its number of parts.  A set of n elements differs from any
partner in at most n/4 elements at similarity 0.8 (in general n(1-s)/s), and hence in as many
parts: of its parts, put in one order for all sets, it is enough to publish that many and one
more.  The order takes parts with many elements first, as those are rarely equal by chance.
There are half as many parts again as may differ, so that empty parts, which many sets have in
common, are hardly ever published.

Sets that share a signature are compared first with the hub of their bucket: the set that meets
most others, which among many edited copies is their original.  Only where a bucket still holds
sets of different components are these compared across.  Two such sets with a long passage in
common share many signatures; their pair is made only at the first of them.

Every set has a sketch of 2,048 bits, each the parity of the elements that fall on it.  Where the
sketches of two sets differ, so do the sets, at least as much.  Pairs that differ too much for the
similarity end there; all others are compared element by element.

Defined results for unusual input: null, empty and white-space texts have an empty set and are
linked with nothing; a text with fewer words than a shingle is one shingle; repeated rows share
a component; an empty table gives an empty result; null ids take no part in choosing the id of a
component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.components import components
from dayloom.llm.hashing import Rolling, flatten, grams, lower_ascii, mix, words
from dayloom.llm.tables import documents, keeping_columns, saved, slices

SHINGLE = 5
PERCENT = 80
"""Two sets are linked from this percentage of common elements on."""

SKETCH_BITS = 2048
LOWEST = 8
"""So many of its signatures a set carries along to find the first that it shares with another."""


def shingle_sets(texts: list[bytes], n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and the number of each text."""
    flat = flatten(texts)
    data = lower_ascii(flat.data)
    found = words(flat)
    hashes = Rolling(data).spans(found.start, found.stop)
    shingles, owner, _ = grams(found, hashes, n)
    short = np.flatnonzero((found.last > found.first) & (found.last - found.first < n))
    whole = Rolling(hashes).spans(found.first[short], found.last[short])
    shingles, owner = np.append(shingles, mix(whole)), np.append(owner, short)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[fresh], np.bincount(owner[fresh], minlength=len(texts))


def signatures(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The signatures of one set.

    Band b holds sizes from 2**b to 2**(b+1), and the smallest of the next band, which can
    still be similar to its largest.
    """
    size = len(elements)
    differ = size * (100 - percent) // percent
    band = size.bit_length() - 1
    bands = [band, band - 1] if band and size * percent <= (1 << band) * 100 else [band]
    made = []
    for b in bands:
        largest = (1 << (b + 1)) * 100 // percent + 1
        parts = 3 * largest * (100 - percent) // (2 * percent) + 2
        part = (elements % np.uint64(parts)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        with np.errstate(over="ignore"):
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, mix(elements))
            keys = mix(sums ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(b << 40)))
        made.append(keys[np.lexsort((keys, -counts))[: differ + 1]])
    return np.concatenate(made)


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text, the number of shingles, a hash ``node`` of the set, and its signatures.

    Equal sets are one node; each task gives a node's signatures once.
    """

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows, texts in slices(batches):
            elements, sizes = shingle_sets(texts)
            ends = np.cumsum(sizes)
            with np.errstate(over="ignore"):
                total = np.append(np.uint64(0), np.cumsum(mix(elements), dtype=np.uint64))
                nodes = mix(total[ends] - total[ends - sizes] + mix(sizes.astype(np.uint64)))
            found = []
            for node, end, size in zip(nodes.tolist(), ends.tolist(), sizes.tolist()):
                found.append(signatures(elements[end - size : end]) if size and node not in seen else np.zeros(0, np.uint64))
                seen.add(node)
            bounds = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
            keys = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(rows.schema.get_field_index(name)) for name in ("doc_id", "text_hash")),
                    pa.array(sizes.astype(np.int64)), pa.array(nodes.view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys)),
                ],
                ["doc_id", "text_hash", "n_shingles", "node", "signatures"],
            )

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string("text_hash long, n_shingles long, node long, signatures array<long>").fields])
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(describe_batches, schema)


def sketch(elements: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of elements falls on it."""
    counts = np.bincount((elements >> np.uint64(24)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _may_link(percent: int = PERCENT) -> Column:
    """Whether sets with ``size``, ``sketch`` and ``other_size``, ``other_sketch`` can reach the similarity."""
    apart = F.aggregate(F.zip_with("sketch", "other_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return apart * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def _sets(docs: DataFrame, described: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of each node in ``nodes``, from one document that has them.

    Ids may repeat or be null, so the document is found by its id and the hash of its text.
    """
    chosen = described.join(nodes, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            elements, sizes = shingle_sets(texts)
            parts = np.split(elements, np.cumsum(sizes)[:-1])
            columns = [pa.array(sizes.astype(np.int64)), pa.array([sketch(p) for p in parts], pa.list_(pa.int64())), pa.array([p.tobytes() for p in parts], pa.binary())]
            yield pa.RecordBatch.from_arrays([rows.column(rows.schema.get_field_index("node")), *columns], ["node", "size", "sketch", "elements"])

    same = F.col("doc_id").eqNullSafe(F.col("row.doc_id")) & (F.col("text_hash") == F.col("row.text_hash"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(chosen, same).select("node", "text")
    return saved(texts.mapInArrow(collect, "node long, size long, sketch array<long>, elements binary").dropDuplicates(["node"]), "shingle-sets")


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those pairs ``a``, ``b`` whose sets reach the similarity, compared element by element."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                common = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sketches = sets.selectExpr("node AS a", "size", "sketch"), sets.selectExpr("node AS b", "size AS other_size", "sketch AS other_sketch")
    near = saved(pairs.join(sketches[0], "a").join(sketches[1], "b").where(_may_link(percent)).select("a", "b"), "near-pairs")
    both = near.join(sets.selectExpr("node AS a", "elements AS left"), "a").join(sets.selectExpr("node AS b", "elements AS right"), "b")
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _with_hub(member: DataFrame) -> DataFrame:
    """Pairs of each node and the hub of each of its buckets."""
    sizes = member.groupBy("signature").count()
    score = member.join(sizes, "signature").groupBy("node").agg(F.sum("count").alias("score"))
    hubs = member.join(score, "node").groupBy("signature").agg(F.max(F.struct("score", "node")).alias("hub"))
    pairs = member.join(hubs, "signature").select("node", F.col("hub.node").alias("hub")).where("node != hub")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    described = saved(describe(docs), "described")
    published = described.select(F.explode("signatures").alias("signature"), "node")
    ordered = "(PARTITION BY signature ORDER BY node)"
    near = published.selectExpr("signature", "node", f"lag(node) OVER {ordered} AS before", f"lead(node) OVER {ordered} AS after")
    shared = saved(near.where("before != node OR after != node").select("signature", "node").distinct(), "shared-signatures")

    sets = _sets(docs, described, shared.select("node").distinct())
    first = saved(_with_hub(shared), "hub-pairs")
    links = saved(linked(first, sets), "near-links")
    found = saved(components(links), "near-components")

    member = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = member.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    member = saved(member.join(mixed.select("signature"), "signature", "left_semi"), "mixed-signatures")
    lowest = member.groupBy("node").agg(F.slice(F.array_sort(F.collect_list("signature")), 1, LOWEST).alias("lowest"))
    earlier = F.filter("lowest", lambda s: s < F.col("signature"))
    member = member.join(lowest, "node").withColumn("earlier", earlier).join(sets.select("node", "size", "sketch"), "node")
    others = member.selectExpr("signature AS same", "node AS b", "component AS other", "earlier AS other_earlier", "size AS other_size", "sketch AS other_sketch")
    first_met = (F.col("signature") == F.col("same")) & (F.col("component") < F.col("other")) & ~F.arrays_overlap("earlier", "other_earlier")
    across = member.withColumnRenamed("node", "a").join(others, first_met & _may_link()).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = saved(linked(across.distinct().join(first, ["a", "b"], "left_anti"), sets), "near-links")
    if not more.isEmpty():
        found = saved(components(links.union(more)), "near-components")

    rows = described.select("doc_id", "n_shingles", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of smallest id of each component."""
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id"))
    return keeping_columns(docs, ("doc_id", "text"), lambda rows: rows.join(kept, same, "left_semi"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, tables_dir))
