"""Files of token ids, each id in the fewest bits that hold the vocabulary.

A file holds the ids of many texts one after the other in blocks of BLOCK ids:

    blocks | index | length of the index (8 bytes) | b"BITTOKS1"

Each block is packed on its own, lowest bit first, and begins at a whole byte.
The index is a zlib-compressed JSON object with the bits of an id, the number
of ids, the byte offset of every block, and each text's id and first token.
To read any range of tokens, only the blocks that it touches are fetched, and
unpacking is a few numpy operations whatever the width.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tokenizing import TOGETHER, encoder
from eventide.llm.words import slices
from eventide.session import scratch_path

MAGIC = b"BITTOKS1"
BLOCK = 1 << 18
READ_TOKENS = 1 << 22


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below `vocabulary`."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side, lowest bit first. Eight ids fill `bits` whole bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = rows[:, k] << np.uint64(shift)
        for j in range(-(-(bits + shift) // 8)):
            out[:, first + j] |= ((value >> np.uint64(8 * j)) & np.uint64(255)).astype(np.uint8)
    return out.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of packed bytes, as uint32."""
    rows = -(-count // 8)
    raw = np.zeros(rows * bits, np.uint8)
    part = np.frombuffer(data, np.uint8)[:len(raw)]
    raw[:len(part)] = part
    raw, out = raw.reshape(rows, bits), np.empty((rows, 8), np.uint32)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = np.zeros(rows, np.uint64)
        for j in range(-(-(bits + shift) // 8)):
            value |= raw[:, first + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


class TokenWriter:
    """Writes one file; holds one block of ids in memory."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits, self.at = stream, bits, 0
        self.blocks, self.doc_ids, self.starts, self.tokens, self.waiting = [], [], [], 0, []

    def add(self, doc_ids: list, ids: np.ndarray, starts: np.ndarray) -> None:
        self.doc_ids += doc_ids
        self.starts += (self.tokens + starts[:-1]).tolist()
        self.tokens += len(ids)
        self.waiting.append(ids)
        if sum(map(len, self.waiting)) >= BLOCK:
            self.flush(BLOCK)

    def flush(self, whole: int = 1) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        end = len(ids) // whole * whole
        for begin in range(0, end, BLOCK):
            data = pack(ids[begin:min(begin + BLOCK, end)], self.bits)
            self.blocks.append(self.at)
            self.stream.write(data)
            self.at += len(data)
        self.waiting = [ids[end:]]

    def close(self) -> None:
        self.flush()
        index = zlib.compress(json.dumps({"bits": self.bits, "tokens": self.tokens, "block": BLOCK, "blocks": [*self.blocks, self.at],
                                          "doc_ids": self.doc_ids, "starts": self.starts}).encode())
        self.stream.write(index + len(index).to_bytes(8, "little") + MAGIC)
        self.stream.close()


class TokenReader:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, place = pafs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        length = int.from_bytes(tail[:8], "little")
        index = json.loads(zlib.decompress(self.file.read_at(length, size - 16 - length)))
        self.bits, self.tokens, self.block, self.blocks = (index[k] for k in ("bits", "tokens", "block", "blocks"))
        self.doc_ids, self.starts = index["doc_ids"], np.array([*index["starts"], self.tokens], np.int64)

    def read(self, begin: int, end: int) -> np.ndarray:
        """The ids from `begin` up to `end`."""
        parts = []
        for b in range(begin // self.block, -(-end // self.block)):
            first = b * self.block
            ids = unpack(self.file.read_at(self.blocks[b + 1] - self.blocks[b], self.blocks[b]), self.bits, min(self.block, self.tokens - first))
            parts.append(ids[max(0, begin - first):end - first])
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def write_token_files(docs: DataFrame, folder: str, vocabulary_file: str, *, end: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all texts' ids, each text closed by the id `end`, in ascending document order.

    Returns one row per file: path, first_token, tokens, docs. A task writes
    under a name of its own and its row names the file, so that what a lost or
    repeated task left behind is never read. A null text is an empty one and
    documents without an id come first. Other columns are not read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary_file)
        bits = bits_for(max(coder.tokenizer.get_vocab_size(), end + 1))
        part = TaskContext.get().partitionId()
        writer, path, docs_in = None, f"{folder}/tokens-{part:05d}-{uuid.uuid4().hex[:12]}.bits", 0
        for batch in batches:
            for piece in slices(batch, "text", TOGETHER):
                if writer is None:
                    store, place = pafs.FileSystem.from_uri(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    writer = TokenWriter(store.open_output_stream(place), bits)
                writer.add(piece["doc_id"].to_pylist(), *coder.encode(piece["text"], end))
                docs_in += piece.num_rows
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "tokens": [writer.tokens], "docs": [docs_in]})

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    rows = sorted(ordered.mapInArrow(write, "part int, path string, tokens long, docs long").collect())  # a row for each file
    first, files = 0, []
    for r in rows:
        files.append((r.path, first, r.tokens, r.docs))
        first += r.tokens
    return docs.sparkSession.createDataFrame(files, "path string, first_token long, tokens long, docs long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            reader, at = TokenReader(row["path"]), 0
            starts = reader.starts
            while at < len(reader.doc_ids):
                to = max(at + 1, int(np.searchsorted(starts, starts[at] + READ_TOKENS, side="right")) - 1)
                ids = reader.read(int(starts[at]), int(starts[to])).astype("<u4")
                bounds = (starts[at:to + 1] - starts[at]).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(reader.doc_ids[at:to], pa.int64()), "start": starts[at:to] + row["first_token"], "n_tokens": np.diff(bounds),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())})
                at = to

    # files are few and large: a task for each, which adaptive execution must not join
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_digest(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Write token files into a fresh folder under the checkpoint root and describe each document as read back."""
    return read_token_files(write_token_files(docs, scratch_path(docs.sparkSession, "token-files"), vocabulary_file))
