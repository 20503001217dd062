"""Token ids in seekable Zstandard files.

Each document is an independent Zstandard frame of little-endian unsigned 32-bit ids. A skippable frame with the
document ids and the standard seek table (sizes and a checksum of each frame) end the file, so a reader fetches and
decompresses only the documents it wants, and any Zstandard tool can still unpack the whole file.

Files hold ascending ranges of doc_id. They are written under the cluster's shared folder through Arrow's file
systems, first under the attempt's own name and then moved, so that a lost or repeated task leaves one whole file.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.encoding import Encoder, text_blocks
from waitlens.session import scratch_path, stored

TOKENIZER = "word_bpe_49k.json"
#: From the Zstandard format: skippable frames, and the seek table's footer.
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUM_FLAG = 0x80
NO_ID = -(1 << 63)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` adds the index and the seek table."""

    def __init__(self, file):
        self.file, self.doc_ids, self.entries = file, [], []
        self.compressor = zstandard.ZstdCompressor(level=1, write_content_size=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.file.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(ids), checksum(ids)))

    def close(self) -> None:
        index = np.array(self.doc_ids, "<i8").tobytes()
        self.file.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        entries = self.entries + [(len(index) + 8, 0, checksum(b""))]  # the index is a frame without content
        table = np.array(entries, "<u4").tobytes() + struct.pack("<IBI", len(entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        self.file.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.file.close()


class TokenFileReader:
    """Random access to one token file; ``doc_ids`` lists its documents in order (null ids as None)."""

    def __init__(self, file):
        self.file, size = file, file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError("not a seekable token file with checksums")
        table = 12 * frames + 9
        self.entries = np.frombuffer(file.read_at(12 * frames, size - table), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        index = file.read_at(int(self.entries[-1, 0]) - 8, int(self.starts[-2]) + 8)
        self.doc_ids = [None if i == NO_ID else i for i in np.frombuffer(index, "<i8").tolist()]

    def read(self, places: Iterable[int]) -> Iterator[bytes]:
        """The ids of the documents at these places in the file, each checked against its checksum."""
        unpack = zstandard.ZstdDecompressor()
        for i in places:
            frame = self.file.read_at(int(self.entries[i, 0]), int(self.starts[i]))
            ids = unpack.decompress(frame, max_output_size=max(1, int(self.entries[i, 1])))
            if checksum(ids) != self.entries[i, 2]:
                raise ValueError(f"document {self.doc_ids[i]} is damaged")
            yield ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) below ``path``; returns the files: file_no, file, n_documents, n_tokens.

    A null text is empty and yields the end id only. Rows with a null doc_id come first; rows that share a doc_id
    follow each other in the order of their texts.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context = Encoder(tokenizer), TaskContext.get()
        system, root = fs.FileSystem.from_uri(path)
        system.create_dir(root, recursive=True)
        name = f"tokens-{context.partitionId():06d}.zst"
        draft = f"{root}/.{name}-{context.taskAttemptId()}"
        writer, total, end = TokenFileWriter(system.open_output_stream(draft)), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids, row = batch.column(0).to_pylist(), 0
            for block in text_blocks(batch.column(1)):
                ids, starts = encoder.encode(block)
                for i in range(len(block)):
                    writer.add(doc_ids[row], ids[starts[i]:starts[i + 1]].astype("<u4").tobytes() + end)
                    row += 1
                total += len(ids) + len(block)
        writer.close()
        system.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist([{"file_no": context.partitionId(), "file": f"{path}/{name}",
                                           "n_documents": len(writer.doc_ids), "n_tokens": total}])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text"))
    files = ordered.select("doc_id", "text").mapInArrow(write, "file_no long, file string, n_documents long, n_tokens long")
    return stored(files, "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, token_ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            system, name = fs.FileSystem.from_uri(file["file"])
            with system.open_input_file(name) as source:
                reader, start = TokenFileReader(source), file["start"]
                for a in range(0, len(reader.doc_ids), 1000):
                    ids = list(reader.read(range(a, min(a + 1000, len(reader.doc_ids)))))
                    lengths = np.array([len(x) // 4 for x in ids], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.doc_ids[a:a + 1000], pa.int64()), pa.array(start + np.cumsum(lengths) - lengths),
                         pa.array(lengths), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "token_ids"])
                    start += int(lengths.sum())

    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file_no", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = placed.repartitionByRange(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_no")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as token files, read them back, and give each document's place and checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), scratch_path(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
