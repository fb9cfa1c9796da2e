"""Training sequences of token ids in Arrow files.

Documents are encoded in ascending order of doc_id, each followed by an end id,
and packed without gaps into sequences of equal length.  A file holds the
sequences of one range of documents as record batches with two
fixed-size-list columns: ``ids`` (the smallest unsigned type that holds the
vocabulary) and ``mask`` (false where the file's last sequence is padded).
Every batch has the same number of sequences, so sequence i of a memory-mapped
file is a view at a computed place.  A second Arrow file beside it lists the
documents with their first id and length.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.files import shared_folder
from stratus.llm.tokens import encoder
from stratus.session import materialize

SEQUENCES_A_BATCH = 256


class SequenceWriter:
    """Packs ids into equal-length sequences and writes them batch by batch."""

    def __init__(self, sink, id_type: np.dtype, length: int):
        self.length, self._left, self._type = length, np.zeros(0, id_type), id_type
        kinds = [pa.list_(pa.from_numpy_dtype(id_type), length), pa.list_(pa.bool_(), length)]
        self._schema = pa.schema(list(zip(("ids", "mask"), kinds)))
        self._file = pa.ipc.new_file(sink, self._schema)

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self._file.write_batch(pa.record_batch(lists, schema=self._schema))

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._left, ids.astype(self._type)])
        size = self.length * SEQUENCES_A_BATCH
        whole = len(ids) // size * size
        for at in range(0, whole, size):
            self._write(ids[at : at + size], size)
        self._left = ids[whole:]

    def close(self) -> None:
        if len(self._left):
            padded = np.zeros(-(-len(self._left) // self.length) * self.length, self._type)
            padded[: len(self._left)] = self._left
            self._write(padded, len(self._left))
        self._file.close()


def read_ids(source: pa.NativeFile) -> list[np.ndarray]:
    """The ids of each batch of a sequence file, as views of the file's memory where it is mapped."""
    file = pa.ipc.open_file(source)
    return [file.get_batch(i).column("ids").flatten().to_numpy() for i in range(file.num_record_batches)]


def write_sequences(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into sequence files below ``folder``.

    Returns one row per file: part (its place in the order), path and n_ids.
    Null texts count as empty and leave just the end id.  Rows with one doc_id
    are all kept, in order of their text; null ids come first.  Other columns
    are ignored, and no rows give no file.  A task that is run again writes
    new files; only those of the attempt that counted are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = shared_folder(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex[:8]}"
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(root, recursive=True)
                sink, listed = (store.open_output_stream(f"{path}{x}.arrow") for x in ("", "-documents"))
                writer = SequenceWriter(sink, np.min_scalar_type(encoder(tokenizer_json).vocabulary - 1), length)
                kinds = pa.schema([("doc_id", batch.column(0).type), ("start", pa.int64()), ("n_ids", pa.int64())])
                index, start = pa.ipc.new_file(listed, kinds), 0
            ids, counts = encoder(tokenizer_json).encode(batch.column(1))
            writer.add(np.insert(ids, np.cumsum(counts), end_id))
            ends = start + np.cumsum(counts + 1)
            index.write_batch(pa.record_batch([batch.column(0), pa.array(ends - counts - 1), pa.array(counts + 1)], schema=kinds))
            start = int(ends[-1])
        if writer is not None:
            for file in (writer, sink, index, listed):
                file.close()
            yield pa.record_batch([[part], [path], [start]], names=["part", "path", "n_ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, "part long, path string, n_ids long"))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Read sequence files back: one row per document, from the listing ``write_sequences`` returned.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 of its ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = shared_folder(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{row['path']}.arrow") as source:
                ids = read_ids(source)
                size = len(ids[0])
                with store.open_input_file(f"{row['path']}-documents.arrow") as listed:
                    index = pa.ipc.open_file(listed)
                    for i in range(index.num_record_batches):
                        docs = index.get_batch(i)
                        sums = []
                        for start, n in zip(docs["start"].to_pylist(), docs["n_ids"].to_pylist()):
                            crc = 0
                            while n:
                                found = ids[start // size][start % size :][:n]
                                crc = zlib.crc32(found.astype("<u4"), crc)
                                start, n = start + len(found), n - len(found)
                            sums.append(crc)
                        first = pc.add(docs["start"], row["before"])
                        yield pa.record_batch(
                            [docs["doc_id"], first, docs["n_ids"], pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                del ids

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    spread = placed.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
