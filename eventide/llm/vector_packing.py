"""Pack pieces of documents into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments, and so many tokens that
bear loss. Pieces are placed by the dot-product rule of vector bin packing: of
all pieces that still fit, the next is the one whose needs point most in the
direction of the room that is left. Only the pieces' sizes travel, never their
tokens. Pieces are dealt at random into groups of bounded size, and each group
is packed on its own; it leaves one partly filled sequence or a few.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.tokenizing import REMEMBERED, TOGETHER, encoder
from eventide.llm.words import slices

#: Most pieces that are packed together.
GROUP_PIECES = 50_000


def place(needs: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and position within the bin of each row of `needs`; no row may exceed `limits`.

    Every piece needs something of the first column, so a piece that takes all
    of it has a bin to itself.
    """
    bins, positions = np.arange(len(needs)), np.zeros(len(needs), np.int64)
    rest = np.flatnonzero(needs[:, 0] < limits[0])
    number, position = len(needs), 0
    kinds, kind, left = np.unique(needs[rest], axis=0, return_inverse=True, return_counts=True)
    members = rest[np.argsort(kind.reshape(-1), kind="stable")].tolist()
    taken = (np.cumsum(left) - left).tolist()
    columns = np.ascontiguousarray(kinds.T)
    shares = columns / limits[:, None]
    room = full = limits.tolist()
    for _ in range(len(rest)):
        fits = left > 0
        for column, space in zip(columns, room):
            fits &= column <= space
        best = int(np.argmax(fits * (np.array([r / m for r, m in zip(room, full)]) @ shares + 1e-9)))
        if not fits[best]:
            number, position, room = number + 1, 0, full
            best = int(np.argmax((left > 0) * shares.sum(0)))
        row = members[taken[best]]
        taken[best] += 1
        left[best] -= 1
        room = [r - int(c) for r, c in zip(room, kinds[best])]
        bins[row], positions[row] = number, position
        position += 1
    return bins, positions


def pack_pieces(pieces: DataFrame, limits: Mapping[str, int], *, tokens: str = "length") -> DataFrame:
    """The pieces with sequence_id and offset (tokens before the piece in its sequence).

    `limits` names integer columns of `pieces` and the most that a sequence may
    hold of each; `tokens` is one of them. Name a column of ones to limit the
    number of segments. Every piece has a token at least; one that exceeds a
    limit by itself raises an error. Equal pieces may change places; empty input
    gives an empty result.
    """
    names = [tokens, *(c for c in limits if c != tokens)]
    most = np.array([limits[c] for c in names], np.int64)
    # the dealing must not change when a lost task is repeated, so the numbered rows are stored first
    numbered = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-numbered.count() // GROUP_PIECES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("__row", ignore_index=True)
        needs = rows[names].to_numpy(np.int64)
        if (needs > most).any():
            raise ValueError("a piece is larger than a sequence")
        number, position = place(needs, most)
        rows["sequence_id"] = rows["__group"].to_numpy(np.int64) * (1 << 32) + number
        order = np.lexsort((position, number))
        before = np.cumsum(needs[order, 0]) - needs[order, 0]
        first = np.r_[True, np.diff(number[order]) > 0]
        offset = np.empty(len(rows), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return rows.assign(offset=offset).drop(columns=["__row", "__group"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"])
    dealt = numbered.withColumn("__group", F.pmod(F.xxhash64("__row"), F.lit(groups)))
    return dealt.groupBy("__group").applyInPandas(pack, fields)


def token_pieces(docs: DataFrame, vocabulary_file: str, longest: int, *, end: int = 0, doc_id: str = "doc_id", text: str = "text",
                 remembered: int = REMEMBERED) -> DataFrame:
    """Cut each document's ids into pieces of `longest` ids and a rest.

    Columns: doc_id, start, length, ids_crc32, doc_tokens. A null text is an
    empty one: a single `end` id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary_file, remembered)
        for part in (p for b in batches for p in slices(b, "text", TOGETHER)):
            ids, bounds = coder.encode(part["text"], end)
            ids, sizes = ids.astype("<u4", copy=False), np.diff(bounds)
            counts = -(-sizes // longest)
            doc = np.repeat(np.arange(len(sizes)), counts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * longest
            length = np.minimum(longest, sizes[doc] - start)
            begin = bounds[doc] + start
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"].take(pa.array(doc)), "start": start, "length": length,
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())], pa.int64()),
                "doc_tokens": sizes[doc]})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, vocabulary_file: str, *, tokens: int = 1024, segments: int = 256, loss_tokens: int | None = None,
                   remembered: int = REMEMBERED) -> DataFrame:
    """Whole documents in sequences of at most `tokens` ids; all ids of plain text bear loss.

    `remembered` pieces of text are kept with their ids in each Python process: fewer take less memory and more time.
    """
    pieces = token_pieces(docs, vocabulary_file, min(tokens, loss_tokens or tokens), remembered=remembered)
    sized = pieces.withColumns({"segments": F.lit(1), "loss_tokens": F.col("length")})
    return pack_pieces(sized, {"length": tokens, "segments": segments, "loss_tokens": loss_tokens or tokens}).drop("segments", "loss_tokens")
