"""Token-id files of independent zstandard frames with a trailing seek table.

A file holds one frame per document (its ids as little-endian unsigned 32-bit
integers), then a frame with the documents' ids, then the seek table of the
public seekable zstandard format: a skippable frame that lists each frame's
compressed and uncompressed size and the low 32 bits of its XXH64. A reader
fetches the table and the id frame, and decompresses only what it was asked for.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.text_arrays import slices
from jobsift.llm.tokens import piece_encoder

# Constants of the public seekable zstandard format.
SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = "<IBI"  # frames, flags, magic number

MANIFEST = "path string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all executors can reach."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, out, level: int = 1):
        import zstandard

        self.out, self.zstd = out, zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.zstd.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def add(self, doc_id: int, ids: bytes) -> None:
        self._frame(ids)
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        self._frame(np.array(self.doc_ids, "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack(FOOTER, len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class TokenFileReader:
    """Random access to one file; a frame that fails its checksum raises."""

    def __init__(self, path: str):
        import zstandard

        files, at = _open(path)
        self.zstd, self.file = zstandard.ZstdDecompressor(), files.open_input_file(at)
        size = self.file.size()
        n, flags, magic = struct.unpack(FOOTER, self._read(size - struct.calcsize(FOOTER), struct.calcsize(FOOTER)))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        length = n * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(size - struct.calcsize(FOOTER) - length, length), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self.frame(n - 1), "<i8")

    def _read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        return self.file.read(length)

    def frame(self, k: int) -> bytes:
        _, plain, checksum = self.entries[k].tolist()
        data = self.zstd.decompress(self._read(int(self.starts[k]), int(self.entries["packed"][k])), max_output_size=plain)
        if len(data) != plain or _checksum(data) != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def documents(self, doc_ids: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """All documents in file order, or only those asked for."""
        wanted = range(len(self.doc_ids)) if doc_ids is None else np.flatnonzero(np.isin(self.doc_ids, list(doc_ids)))
        for k in wanted:
            yield int(self.doc_ids[k]), self.frame(int(k))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text and write the ids, in ascending doc_id order over all files.

    `tokenizer` is the content of a tokenizer file; `end_id` follows each document. A null text
    gives that id alone; a row without doc_id is left out; repeated doc_ids are kept, ordered by
    text. Each task writes a file under a name of its own, and only files of tasks that succeeded
    enter the returned manifest (also saved as `<folder>/manifest`), so lost executors do no harm.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path, tokens = piece_encoder(tokenizer), None, f"{folder.rstrip('/')}/{uuid.uuid4().hex}.zst", 0
        for part in slices(batches, most=4 << 20):
            if writer is None:
                files, at = _open(path)
                files.create_dir(at.rpartition("/")[0], recursive=True)
                writer = TokenFileWriter(files.open_output_stream(at, compression=None))
            texts = part.column("text").fill_null("").to_pylist()
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                writer.add(doc_id, ids + end)
                tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            own = writer.doc_ids
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc_id": [own[0]], "last_doc_id": [own[-1]], "n_docs": [len(own)], "n_tokens": [tokens]})

    ordered = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in `folder`: doc_id, start (ids before it over all files), n_tokens, tokens (binary)."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file, so the running sum over files is short.
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
                rows, held = [], 0
                for doc_id, ids in TokenFileReader(path).documents():
                    rows.append((doc_id, start, len(ids) // 4, ids))
                    start, held = start + len(ids) // 4, held + len(ids)
                    if held > 8 << 20:
                        yield _rows(rows)
                        rows, held = [], 0
                if rows:
                    yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        doc_id, start, n_tokens, tokens = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "start", "n_tokens", "tokens"])

    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
