"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the bytes of a text. A chunk begins where its value is
the smallest within REACH bytes to both sides, so boundaries depend only on
the bytes around them: what is inserted before a passage shifts its chunks and
does not change them. Chunks that several documents hold are found by digest,
and neighbouring ones form a repeated passage.

A passage's first and last bytes fall into chunks with other text, about eight
words on each side. A run of repeated chunks is reported from RUN_WORDS words
on, which passages of 50 words reach and repeated single lines do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import inner_name, stored
from eventide.llm.words import mix, slices

REACH = 20
RUN_WORDS = 25
#: Zero bytes between texts, so that no hash sees two of them.
GAP = 64
GEAR = (mix(np.arange(256, dtype=np.uint64), 1) >> np.uint64(32)).astype(np.uint32)
BYTES = mix(np.arange(256, dtype=np.uint64), 2)
BASE = 0x9E3779B97F4A7C15 | 1


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash at each byte: h = 4 h + GEAR[byte], which the last 16 bytes determine."""
    h = GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] = h[step:] + (h[:-step] << np.uint32(2 * step))
    return h


def smallest_before(h: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of the `reach` values before each place."""
    top = np.uint32(0xFFFFFFFF)
    least, width = np.concatenate([[top], h[:-1]]), 1
    while width < reach:
        step = min(width, reach - width)
        moved = np.full(len(h), top)
        moved[step:] = least[:-step]
        least, width = np.minimum(least, moved), width + step
    return least


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """True where a chunk begins. Of equal values the first counts, so a repeated byte makes one long chunk."""
    h = gear_hash(data)
    return (h < smallest_before(h, REACH)) & (h <= smallest_before(h[::-1], REACH)[::-1])


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all chunks: text, start byte, length, words that begin in it, and digest."""
    data = np.frombuffer(b"".join(t + bytes(GAP) for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.concatenate([[0], np.cumsum(sizes + GAP)[:-1]])
    starts = chunk_starts(data)
    inside = np.zeros(len(data) + 1, np.int8)
    filled = sizes > 0
    inside[begin[filled]] += 1
    inside[(begin + sizes)[filled]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    starts &= inside
    starts[begin[filled]] = True
    first = np.flatnonzero(starts)
    text = np.searchsorted(begin, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(data)), (begin + sizes)[text])
    blank = data <= 32
    word = ~blank & np.concatenate([[True], blank[:-1]])
    words = np.concatenate([[0], np.cumsum(word, dtype=np.int64)])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * powers(BASE, len(data)), dtype=np.uint64)])
    back = powers(pow(BASE, -1, 1 << 64), len(data))
    digest = mix((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    return text, first - begin[text], last - first, words[last] - words[first], digest


def document_chunks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, place (number of the chunk in its document), start, length, words, digest."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", 2 << 20)):
            of, start, length, words, digest = text_chunks(part["text"].cast(pa.binary()).to_pylist())
            at = np.arange(len(of))
            place = at - np.maximum.accumulate(np.where(np.r_[True, np.diff(of) > 0], at, 0)) if len(of) else at
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].take(pa.array(of)), "place": place.astype(np.int32), "start": start.astype(np.int32),
                                              "length": length.astype(np.int32), "words": words.astype(np.int32), "digest": digest.view(np.int64)})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text != ''")
    return rows.mapInArrow(cut, "doc_id long, place int, start int, length int, words int, digest long")


def repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """One row per occurrence of a repeated passage: doc_id, start, length (bytes of UTF-8), n_words, first_doc_id, kept.

    `kept` marks the occurrence in the document with the smallest id, which a
    corpus without repeats retains. A passage from an earlier document is an
    occurrence of its own where new text beside it repeats later. What only one document repeats does not
    count. Null and empty texts have none; rows without an id are left out and
    rows with the same id are one document. Other columns are not read.
    """
    chunks = stored(document_chunks(docs, doc_id, text), "text-chunks")
    repeated = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last").select("digest", "first")
    again = chunks.join(repeated, "digest")
    again = again.withColumn("known", F.col("first") < F.col("doc_id"))
    # neighbours keep the same distance between their place and their rank
    apart = lambda *keys: F.col("place") - F.dense_rank().over(Window.partitionBy(*keys).orderBy("place"))
    parts = again.withColumn("run", apart("doc_id")).withColumn("part", apart("doc_id", "known")).groupBy("doc_id", "run", "known", "part").agg(
        F.min("start").alias("start"), F.sum("length").alias("length"), F.sum("words").alias("n_words"), F.min("first").alias("first"))
    # of a run that later documents copy, only what is itself a passage of earlier ones is a repeat here
    run = Window.partitionBy("doc_id", "run")
    old = F.col("known") & (F.col("n_words") >= run_words)
    parts = parts.withColumn("run_words", F.sum("n_words").over(run)).where(F.col("run_words") >= run_words).withColumn("old", old)
    parts = parts.withColumn("before", F.count(F.when(F.col("old"), 1)).over(run.orderBy("start", "part", "known")))
    return parts.groupBy("doc_id", "run", "old", "before").agg(
        F.min("start").cast("long").alias("start"), F.sum("length").alias("length"), F.sum("n_words").alias("n_words"), F.min("first").alias("first")).select(
        "doc_id", "start", "length", "n_words", F.when(F.col("old"), F.col("first")).otherwise(F.col("doc_id")).alias("first_doc_id"), (~F.col("old")).alias("kept"))


def without_repeats(docs: DataFrame, passages: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all but the first occurrence of each repeated passage cut out; columns as they were."""
    spans, names = inner_name(docs, "spans"), docs.columns
    cuts = passages.where("not kept").groupBy(F.col("doc_id").alias("__of")).agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias(spans))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = []
            for body, gone in zip(batch[text].to_pylist(), batch[spans].to_pylist()):
                data, parts, at = (body or "").encode(), [], 0
                for span in gone or []:
                    parts.append(data[at:span["start"]])
                    at = span["start"] + span["length"]
                new.append(body if not gone else b"".join([*parts, data[at:]]).decode(errors="ignore"))
            columns = [pa.array(new, pa.string()) if c == text else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.join(cuts, F.col(doc_id) == F.col("__of"), "left").drop("__of").mapInArrow(cut, docs.schema)
