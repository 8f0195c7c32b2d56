"""Token ids of documents in compact binary files, in the order of document ids.

Documents are sorted by id into ranges; each range becomes one file. A file
holds blocks of packed ids (see ``simple8b``) and ends with its index: the place
of each block, and the id and number of tokens of each document. Any block can
be decoded by itself.

A null text is a document with its end id only. Documents without an id come
first. Rows that repeat an id stay separate, ordered by a hash of their text,
then the text. An empty table gives no files.
"""

from __future__ import annotations

import io
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groupaudit.llm import simple8b
from groupaudit.llm.shared_files import new_file, open_input, open_output
from groupaudit.llm.tokenizing import WordEncoder
from groupaudit.llm.workers import per_worker
from groupaudit.session import new_output_path

MAGIC = b"TOKENS8B"

#: Token ids in a block.
BLOCK_IDS = 65_536


class TokenFileWriter:
    """Writes documents' packed ids one after the other."""

    def __init__(self, out, id_type: pa.DataType):
        self.out, self.id_type = out, id_type
        self.keys: list = []
        self.lengths: list[int] = []
        self.blocks: list[int] = []
        self.waiting, self.held, self.place = [], 0, 0

    def add(self, key, ids: bytes) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= BLOCK_IDS:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        whole = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            block = ids[at : min(at + BLOCK_IDS, whole)]
            words, raw = simple8b.encode(block)
            data = struct.pack("<III", len(block), len(words), len(raw)) + words.astype("<u8").tobytes() + raw.astype("<u8").tobytes()
            self.out.write(data)
            self.blocks.append(self.place)
            self.place += len(data)
        self.waiting, self.held = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> int:
        """Write the last block and the index; gives the number of ids in the file."""
        self._flush(True)
        sink = io.BytesIO()
        documents = pa.table({"key": pa.array(self.keys, self.id_type), "n_tokens": pa.array(self.lengths, pa.int64())})
        blocks = np.array(self.blocks, dtype="<i8").tobytes()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        self.out.write(blocks + sink.getvalue() + struct.pack("<QQ", len(blocks), sink.tell()) + MAGIC)
        self.out.close()
        return sum(self.lengths)


class TokenFile:
    """Reads a file of ``TokenFileWriter``."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        source.seek(end - 24)
        tail = source.read(24)
        if tail[16:] != MAGIC:
            raise ValueError("not a token file")
        n_blocks, n_documents = struct.unpack("<QQ", tail[:16])
        source.seek(end - 24 - n_documents - n_blocks)
        self.blocks = np.frombuffer(source.read(n_blocks), dtype="<i8").tolist()
        self.documents = pa.ipc.open_stream(source.read(n_documents)).read_all()

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        self.source.seek(self.blocks[number])
        n, n_words, n_raw = struct.unpack("<III", self.source.read(12))
        words = np.frombuffer(self.source.read(8 * n_words), dtype="<u8")
        return simple8b.decode(words, np.frombuffer(self.source.read(8 * n_raw), dtype="<u8"), n).astype("<u4")

    def __iter__(self) -> Iterator[tuple[object, np.ndarray]]:
        """Each document's id and token ids, one block in memory at a time."""
        rest, number = np.zeros(0, dtype="<u4"), 0
        for key, n in zip(self.documents.column("key").to_pylist(), self.documents.column("n_tokens").to_pylist()):
            parts = [rest]
            held = len(rest)
            while held < n:
                parts.append(self.block(number))
                held += len(parts[-1])
                number += 1
            joined = np.concatenate(parts) if len(parts) > 1 else rest
            yield key, joined[:n]
            rest = joined[n:]


def write_tokens(documents: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Tokenise and write all documents; gives ``path``, ``first_id`` and ``n_ids`` of each file.

    ``first_id`` is the number of token ids in all files before this one. The
    tokenizer file defaults to the word vocabulary in the folder that
    TOKENIZER_DIR names on each worker; ``folder`` to a new one in the shared
    work folder.
    """
    spark = documents.sparkSession
    folder = folder or new_output_path(spark, "tokens")
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        encoder = per_worker(("words", path), lambda: WordEncoder(path))
        part = TaskContext.get().partitionId()
        writer = name = None
        for batch in batches:
            if writer is None and batch.num_rows:
                name = new_file(folder, part, ".tok")
                writer = TokenFileWriter(open_output(name), batch.column("id").type)
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                writer.add(key, encoder.encode(text.as_py()) + end)
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [name], "n_ids": [writer.close()]})

    # Written at once: reading the list again must not write the files again.
    ordered.mapInArrow(run, "part long, path string, n_ids long").write.parquet(f"{folder}/files")
    files = spark.read.schema("part long, path string, n_ids long").parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"), "n_ids")


def read_tokens(files: DataFrame, id_type: T.DataType = T.LongType(), id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per document in the files: id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``with_ids`` adds the ids themselves, packed as ``ids``.
    """
    names = [id_column, "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist()):
                with open_input(path) as source:
                    stored = TokenFile(source)
                    key_type, rows = stored.documents.schema.field("key").type, []
                    for key, ids in stored:
                        data = ids.tobytes()
                        rows.append((key, start, len(ids), zlib.crc32(data)) + ((data,) if with_ids else ()))
                        start += len(ids)
                        if len(rows) == 1_000:
                            yield table(rows, key_type)
                            rows = []
                    if rows:
                        yield table(rows, key_type)

    def table(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        types = [key_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    fields = [T.StructField(id_column, id_type), *(T.StructField(n, T.LongType()) for n in names[1:4])]
    schema = T.StructType(fields + [T.StructField("ids", T.BinaryType())] * with_ids)
    # One file to a task, as far as there are tasks to go round.
    tasks = max(1, files.sparkSession.sparkContext.defaultParallelism * 4)
    return files.repartition(tasks, "path").mapInArrow(run, schema)
