"""Token files: one zstandard frame per document and a seek table at the end.

Layout of a file, all numbers little-endian:

* for each document a zstandard frame of its token ids (unsigned 32-bit);
* a skippable frame with the documents' ids: 64-bit numbers, then a byte each that is 1 for a null id;
* a skippable frame with the seek table of the zstandard seekable format: compressed
  size, plain size and checksum (low half of XXH64) of each frame, then the footer.

Any zstandard tool can read the whole file, and :class:`TokenFile` reads and
checks single documents without touching the rest.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import prepare_workers, saved

_IDS_MAGIC, _TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
LEVEL = 3
#: Words whose ids are kept in each Python process.
KEPT_WORDS = 800_000

MANIFEST = "part int, path string, n_docs bigint, n_tokens bigint"


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path with or without a scheme, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes documents' token ids to a binary stream."""

    def __init__(self, stream):
        self._stream = stream
        self._pack = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, write_content_size=True).compress
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int | None] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        """Append a document; ``tokens`` are unsigned 32-bit ids."""
        frame = self._pack(tokens)
        self._stream.write(frame)
        self._entries.append((len(frame), len(tokens), _checksum(tokens)))
        self._ids.append(doc_id)

    def finish(self) -> None:
        ids = np.array([i or 0 for i in self._ids], "<i8").tobytes() + bytes(i is None for i in self._ids)
        self._stream.write(struct.pack("<II", _IDS_MAGIC, len(ids)) + ids)
        table = np.array(self._entries, _ENTRY).tobytes() + struct.pack("<IBI", len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)


class TokenFile:
    """Reads single documents of a token file; only their frames are read and decompressed."""

    def __init__(self, path: str):
        system, inner = _open(path)
        self._file = system.open_input_file(inner)
        end = self._file.size()
        n, _, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != _FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table_at = end - 9 - 12 * n
        self.entries = np.frombuffer(self._file.read_at(12 * n, table_at), _ENTRY)
        ids = self._file.read_at(9 * n, table_at - 8 - 9 * n)
        null = np.frombuffer(ids, np.uint8, offset=8 * n)
        self.doc_ids = [None if gone else i for i, gone in zip(np.frombuffer(ids, "<i8", n).tolist(), null)]
        self.starts = np.concatenate(([0], np.cumsum(self.entries["packed"], dtype=np.int64)))
        self._unpack = zstandard.ZstdDecompressor().decompress

    def read(self, i: int) -> bytes:
        """The token ids of the ``i``-th document, checked against the seek table."""
        tokens = self._unpack(self._file.read_at(int(self.entries["packed"][i]), int(self.starts[i])))
        if _checksum(tokens) != self.entries["checksum"][i]:
            raise ValueError(f"document {i} is damaged")
        return tokens

    def __len__(self) -> int:
        return len(self.entries)

    def close(self) -> None:
        self._file.close()


class WordEncoder:
    """Encodes texts word by word with a ``tokenizers`` file, keeping the ids of words seen.

    For tokenizers that drop white space and never let a token cross it, this
    gives the ids of the whole text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._kept: dict[str, bytes] = {}
        # Most words are plain letters, perhaps before a comma or a full stop. If the
        # tokenizer only lower-cases letters and keeps these marks apart, such words need no normalising.
        self._direct = self._split("Qz") == ["qz"] and self._split("Qz,") == ["qz", ","] and self._split("Qz.") == ["qz", "."]

    def _split(self, word: str) -> list[str]:
        parts = self._tokenizer
        plain = parts.normalizer.normalize_str(word) if parts.normalizer else word
        return [piece for piece, _ in parts.pre_tokenizer.pre_tokenize_str(plain)] if parts.pre_tokenizer else [plain]

    def _encode_word(self, word: str) -> bytes:
        letters = word[:-1] if word[-1:] in (",", ".") else word
        if self._direct and letters.isascii() and letters.isalpha():
            pieces = [letters.lower(), word[len(letters) :]]
            ids = [t.id for piece in pieces if piece for t in self._tokenizer.model.tokenize(piece)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Unsigned 32-bit ids, without added special tokens."""
        words, kept = text.replace("\n", " ").split(" "), self._kept
        if len(kept) > KEPT_WORDS:
            kept.clear()
        for word in set(words).difference(kept):
            kept[word] = self._encode_word(word)
        return b"".join(map(kept.__getitem__, words))


_loaded: dict[int, WordEncoder] = {}


def _encoder(spec) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if id(spec) not in _loaded:
        _loaded.clear()
        _loaded[id(spec)] = WordEncoder(spec.value)
    return _loaded[id(spec)]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and write them to token files in ascending order of id; return the manifest.

    ``folder`` must be reachable from all executors. Each task writes a
    file under a name of its own, and only files whose task succeeded are listed in
    the manifest (one row per file: its place in the order, path, documents
    and tokens), so a repeated or lost task leaves no trace in it. ``end_id`` closes each document; null
    texts count as empty. Null ids come first. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, stream, n_docs, n_tokens = _encoder(spec), None, None, 0, 0
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                system, inner = _open(path)
                system.create_dir(os.path.dirname(inner), recursive=True)
                stream = system.open_output_stream(inner, compression=None)
                writer = TokenFileWriter(stream)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = encoder.encode(text or "") + end
                writer.add(doc_id, tokens)
                n_docs += 1
                n_tokens += len(tokens) // 4
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [path], "n_docs": pa.array([n_docs]), "n_tokens": pa.array([n_tokens]),
            })

    tie = F.monotonically_increasing_id()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), tie.alias("tie"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    return saved(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the tokens of all documents before it, over all files in order.
    """
    prepare_workers(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                sizes = file.entries["plain"].astype(np.int64) // 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.doc_ids, pa.int64()),
                    "start": row["start"] + np.cumsum(sizes) - sizes,
                    "n_tokens": sizes,
                    "ids_crc32": pa.array([zlib.crc32(file.read(i)) for i in range(len(file))], pa.int64()),
                })
                file.close()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = files.select("path", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
