"""Token ids in Arrow files of equal-length sequences, with random access to every document.

Documents lie one after the other, in order of ``doc_id``, in rows of a fixed-size list; a mask
marks the ids that count, as the last row of a file is filled up.  A reader maps a file into
memory and takes any row, or any document, without copying or decoding.

Each task writes one file under a name of its own and reports where its documents begin.  Only
reported files belong to the result, so a task that runs again leaves nothing wrong behind.

Defined results for unusual input: a null or empty text is just its end id; null ids come first;
rows with the same id are ordered by their text; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.tables import documents, saved, slices, whole_text, work_dir
from dayloom.llm.token_ids import TextEncoder, shared_file, tokenizer_file

SEQUENCE = 1024
BATCH_ROWS = 256
END_ID = 2


class SequenceWriter:
    """Writes a stream of ids as rows of ``length`` ids and a mask."""

    def __init__(self, uri: str, length: int, dtype: np.dtype):
        self.length, self.rest = length, np.zeros(0, dtype)
        files, path = fs.FileSystem.from_uri(uri)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = files.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def write(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate((self.rest, ids.astype(self.rest.dtype)))
        full = self.length * BATCH_ROWS
        whole = len(self.rest) // full * full
        for at in range(0, whole, full):
            self._put(self.rest[at : at + full], full)
        self.rest = self.rest[whole:]

    def _put(self, ids: np.ndarray, count: int) -> None:
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < count)]
        self.file.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))

    def close(self) -> None:
        if count := len(self.rest):
            self._put(np.pad(self.rest, (0, -count % self.length)), count)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file; a local file is mapped, not read."""

    def __init__(self, uri: str):
        files, path = fs.FileSystem.from_uri(uri)
        local = isinstance(files, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from the ``start``-th on; a view into the file if they lie in one batch."""
        size, parts = self.length * BATCH_ROWS, []
        while count:
            batch, at = divmod(start, size)
            found = self.file.get_batch(batch).column(0).flatten().to_numpy()[at : at + count]
            parts.append(found)
            start, count = start + len(found), count - len(found)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE) -> DataFrame:
    """Write all documents to ``folder`` and return the index of what was written.

    The index has ``doc_id``, ``file``, the document's ``first`` id in its file, ``n_tokens`` and
    ``start``, the number of ids of all documents before it.
    """
    vocabulary = shared_file(docs.sparkSession, tokenizer)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string("part long, file string, first long, n_tokens long").fields])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = TextEncoder(vocabulary.value), None, 0
        part = TaskContext.get().partitionId()
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        for rows, texts in slices(batches):
            writer = writer or SequenceWriter(name, length, np.dtype(np.uint16 if max(encoder.size, end_id + 1) <= 1 << 16 else np.uint32))
            ids, sizes = encoder.encode(texts)
            writer.write(np.insert(ids, np.cumsum(sizes), end_id))
            ends = first + np.cumsum(sizes + 1)
            columns = [np.full(len(sizes), part), [name] * len(sizes), ends - sizes - 1, sizes + 1]
            yield pa.RecordBatch.from_arrays([rows.column(rows.schema.get_field_index("doc_id")), *map(pa.array, columns)], schema.names)
            first = int(ends[-1])
        if writer:
            writer.close()

    order = ["doc_id", F.xxhash64("text")]
    placed = docs.select("doc_id", whole_text().alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    index = saved(placed.mapInArrow(write, schema), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").select("doc_id", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def checksums(index: DataFrame) -> DataFrame:
    """``index`` with the CRC-32 of each document's ids, as read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.ids(first, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    spread = index.repartitionByRange("start").sortWithinPartitions("start")
    return spread.mapInArrow(read, T.StructType([*index.schema.fields, T.StructField("ids_crc32", T.LongType())]))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files and return what these hold."""
    index = write_token_files(documents(spark, tables_dir), work_dir(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"))
    return checksums(index).select("doc_id", "start", "n_tokens", "ids_crc32")
