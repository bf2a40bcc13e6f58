"""Token ids as Arrow files of equal-length sequences, for random access without copying.

A folder holds one pair of Arrow files per range of doc_id.  In
``*.sequences.arrow`` each row is a fixed-size list of ids and one of mask
bits; the ids of the range's documents follow each other and only its last
sequence is padded, with mask false.  Every record batch but a file's last has
the same number of rows, so sequence i is row i % rows of batch i // rows, and
a memory-mapped file serves it in place.  ``*.documents.arrow`` lists doc_id
and n_tokens in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm.encoder import word_encoder
from commitlake.llm.tables import slices
from commitlake.session import cut_lineage, scratch_path

MANIFEST = "part int, file string, n_documents long, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int, vocabulary: int) -> pa.Schema:
    """Fixed-size lists of the narrowest unsigned ids that hold the vocabulary."""
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Writes ids that arrive document by document as rows of equal length."""

    def __init__(self, sink: pa.NativeFile, schema: pa.Schema, rows: int):
        self.writer = ipc.new_file(sink, schema)
        self.schema, self.rows = schema, rows
        self.length = schema.field("ids").type.list_size
        self.dtype = schema.field("ids").type.value_type.to_pandas_dtype()
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        full = self.rows * self.length
        if self.n_waiting >= full:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // full * full
            for at in range(0, whole, full):
                self._write(ids[at:at + full], full)
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, n_tokens: int) -> None:
        mask = np.arange(len(ids)) < n_tokens
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), type=f.type)
                 for a, f in zip((ids, mask), self.schema)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                    length: int = 2048, rows: int = 64) -> DataFrame:
    """Encode whole texts and write them under ``folder`` in ascending doc_id order.

    Each document ends in ``end_id``; a null text is an empty one.  Returns the
    manifest, one row per pair of files: part (its place in the order), file,
    n_documents, n_tokens.  Only files in the manifest count: a retried task
    writes new ones and leaves those of the lost attempt unlisted.
    ``folder`` must be shared by all executors.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder, task = word_encoder(tokenizer_path), TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        schema = sequence_schema(length, encoder.tokenizer.get_vocab_size())
        end, n_documents, n_tokens = end_id.to_bytes(4, "little"), 0, 0
        with (store.open_output_stream(f"{root}/{name}.sequences.arrow") as sink,
              store.open_output_stream(f"{root}/{name}.documents.arrow") as index):
            sequences, documents = SequenceWriter(sink, schema, rows), ipc.new_file(index, DOCUMENTS)
            for batch in slices((b for part in ([first], batches) for b in part)):
                ids = [np.frombuffer(i + end, "<u4")
                       for i in encoder.encode(batch.column("text").to_pylist())]
                for i in ids:
                    sequences.add(i)
                sizes = pa.array(map(len, ids), pa.int64())
                documents.write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes],
                                                                 schema=DOCUMENTS))
                n_documents += len(ids)
                n_tokens += sum(map(len, ids))
            sequences.close()
            documents.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([task.partitionId()], pa.int32()), pa.array([name]),
             pa.array([n_documents], pa.int64()), pa.array([n_tokens], pa.int64())],
            ["part", "file", "n_documents", "n_tokens"])

    rows_in_order = (docs.select(F.col("doc_id").cast("long"),
                                 F.coalesce("text", F.lit("")).alias("text"))
                     .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return cut_lineage(rows_in_order.mapInArrow(write, MANIFEST), "manifest")


class SequenceFile:
    """Random access to the sequences of one file, mapped into memory and never copied.

    ``path`` is a local ``*.sequences.arrow`` file; close it by leaving its ``with`` block.
    """

    def __init__(self, path: str):
        self.source = pa.memory_map(path)
        self.file = ipc.open_file(self.source)
        batches = self.file.num_record_batches
        self.rows = self.file.get_batch(0).num_rows if batches else 0
        self.size = (batches - 1) * self.rows + self.file.get_batch(batches - 1).num_rows if batches else 0

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of sequence ``i``, as views of the file."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        batch = self.file.get_batch(i // self.rows).slice(i % self.rows, 1)
        ids, mask = (batch.column(name).flatten() for name in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *error: object) -> None:
        self.source.close()


def stored_documents(store: fs.FileSystem, path: str) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of each document of one pair of files, in order."""
    opener = store.open_input_file
    with (opener(f"{path}.sequences.arrow") as source, opener(f"{path}.documents.arrow") as index):
        sequences, documents = ipc.open_file(source), ipc.open_file(index)
        held, at = np.array([], np.uint32), 0
        for i in range(documents.num_record_batches):
            batch = documents.get_batch(i)
            for doc, size in zip(*(c.to_pylist() for c in batch.columns)):
                parts, missing = [held[:size]], size - len(held)
                held = held[size:]
                while missing > 0:
                    held = sequences.get_batch(at).column("ids").flatten().to_numpy()
                    at += 1
                    parts.append(held[:missing])
                    held, missing = held[missing:], missing - len(held)
                yield doc, np.concatenate(parts)


def read_sequences(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                digests = ((doc, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                           for doc, ids in stored_documents(store, f"{root}/{row['file']}"))
                while some := list(islice(digests, 10_000)):
                    rows = []
                    for doc, size, crc in some:
                        rows.append((doc, start, size, crc))
                        start += size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
                            .alias("start"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def sequence_folder(spark: SparkSession) -> str:
    """A new folder for sequence files that all executors share."""
    path = scratch_path(spark, "sequences")
    return path if "://" in path or path.startswith(("file:", "/")) else f"/{path}"
