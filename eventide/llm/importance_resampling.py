"""Documents drawn so that they resemble a target: importance resampling over hashed words.

The words of all documents and of the target are counted in hash buckets. A
bucket's gain, the logarithm of how much more frequent it is in the target, is
looked up in an array for each word of a document; the mean is the document's
weight. Gumbel noise from a seeded hash turns the highest scores into a weighted
draw without replacement.

How many documents to draw is known, but not which score is the last one drawn.
This cutoff is selected, not sorted for: every partition reports the median of
its remaining scores, and the median of these medians, each weighted by the
partition's remaining rows, is compared with all rows. At least a quarter of the
remaining rows lies on either side of it, so each round discards that share for
good, until few enough are left to look at. Only the winners are then sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import inner_name, stored
from eventide.llm.words import slices

BUCKETS = 10_000
#: Remaining rows that the selection may look at on the driver in the end.
LAST_ROWS = 1000
#: Bytes as word characters: ASCII letters in lower case, digits and all bytes of other characters; blanks for the rest.
WORD_BYTES = np.array([b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint8)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and the text of each. Null texts have none."""
    texts = pc.fill_null(texts, "")
    bodies = texts.cast(pa.binary()).to_pylist()
    sizes = np.array([len(b) for b in bodies], np.int64)
    data = WORD_BYTES[np.frombuffer(b"".join(bodies), np.uint8)]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    clean = pa.Array.from_buffers(pa.large_string(), len(bodies), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    parts = pc.split_pattern(clean, " ")
    words, text = parts.flatten(), np.repeat(np.arange(len(bodies)), np.diff(parts.offsets.to_numpy()))
    filled = pc.not_equal(words, "")
    return words.filter(filled), text[filled.to_numpy(zero_copy_only=False)]


def word_buckets(texts: pa.Array, buckets: int, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of each feature, a run of up to `run_words` words, and the number of words of each text."""
    words, text = split_words(texts)
    found, of = [], []
    for length in range(1, run_words + 1):
        count = max(0, len(words) - length + 1)
        runs = pc.binary_join_element_wise(*[words.slice(k, count) for k in range(length)], pa.scalar(" ", pa.large_string())) if length > 1 else words
        coded = runs.dictionary_encode()
        crc = np.array([zlib.crc32(w) % buckets for w in coded.dictionary.cast(pa.large_binary()).to_pylist()], np.int64)
        inside = text[:count] == text[length - 1:length - 1 + count]  # a run lies within one text
        found.append(crc[coded.indices.to_numpy(zero_copy_only=False)][inside] if count else np.empty(0, np.int64))
        of.append(text[:count][inside])
    return np.concatenate(found), np.concatenate(of), np.bincount(text, minlength=len(texts))


def bucket_counts(docs: DataFrame, text: str, buckets: int, run_words: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in (p for b in batches for p in slices(b, "text")):
            total += np.bincount(word_buckets(part["text"], buckets, run_words)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in rows.collect():  # one row for each bucket at most
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's frequency in the target over that in the source, rounded down."""
    n, s, t = float(len(source)), source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, doc_id: str, text: str, run_words: int) -> DataFrame:
    """doc_id, n_words, n_features, weight (mean gain of a document's features, rounded down; 0 without features)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            bucket, of, words = word_buckets(part["text"], len(gains), run_words)
            n = np.bincount(of, minlength=len(words))
            ends = np.concatenate([[0], np.cumsum(gains[bucket[np.argsort(of, kind="stable")]] if run_words > 1 else gains[bucket])])
            last = np.cumsum(n)
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_words": words, "n_features": n,
                                              "weight": (ends[last] - ends[last - n]) // np.maximum(n, 1)})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def side_medians(keys: DataFrame, pivot: tuple[int, int] | None) -> list:
    """For each partition and side of the pivot: how many keys, and their median. The pivot itself is on no side."""
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [np.stack([b["score"].to_numpy(), b["order"].to_numpy()]) for b in batches]
        score, order = np.concatenate(read, axis=1) if read else np.empty((2, 0), np.int64)
        above = (score > pivot[0]) | ((score == pivot[0]) & (order > pivot[1])) if pivot else np.ones(len(score), bool)
        below = ~above & ~((score == pivot[0]) & (order == pivot[1])) if pivot else ~above
        for side, held in ((True, above), (False, below)):
            s, o = score[held], order[held]
            if len(s):
                mid = np.lexsort((o, s))[len(s) // 2]
                yield pa.RecordBatch.from_pydict({"above": [side], "n": [len(s)], "score": [s[mid]], "order": [o[mid]]})

    return keys.mapInArrow(medians, "above boolean, n long, score long, order long").collect()  # two rows for each partition at most


def cutoff(keys: DataFrame, wanted: int, last_rows: int = LAST_ROWS) -> tuple[int, int]:
    """The key (score, order) that `wanted` rows reach or exceed; copies of a key count. `keys` is a stored table."""
    written, above = None, 0  # rows of the table, and rows already known to lie above all of it
    found = side_medians(keys, None)
    while (remaining := sum(r.n for r in found)) > last_rows:
        written = written or remaining
        medians, half = sorted((r.score, r.order, r.n) for r in found), 0
        for score, order, n in medians:
            half += n
            if 2 * half >= remaining:
                break
        pivot = score, order
        sides = side_medians(keys, pivot)
        higher = sum(r.n for r in sides if r.above)
        equal = remaining - sum(r.n for r in sides)
        if above + higher < wanted <= above + higher + equal:
            return pivot
        up = wanted <= above + higher
        above += 0 if up else higher + equal
        limit = F.struct(F.lit(score).cast("long").alias("score"), F.lit(order).cast("long").alias("order"))
        here = F.struct("score", "order")
        keys = keys.where(here > limit if up else here < limit)
        found = [r for r in sides if r.above == up]
        if 4 * sum(r.n for r in found) < written:  # read no discarded rows again
            keys, written = stored(keys, "remaining-scores"), None
            found = side_medians(keys, None)
    last = sorted(map(tuple, keys.collect()), reverse=True)
    return last[wanted - above - 1]


def ranked(rows: DataFrame) -> DataFrame:
    """Add rank, from 1, in the order of the draw; sorted by ranges, so that no task holds all rows."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "drawn-documents")
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # one row for each range
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(F.broadcast(before), "part").select(*rows.columns, (F.col("before") + place).cast("long").alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
                     percent: int = 10, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS, run_words: int = 1,
                     last_rows: int = LAST_ROWS) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank (null: not drawn).

    Of the documents with at least `least_words` words, `percent` in a hundred
    are drawn, those with the highest scores; ties go to the smaller id. Null and
    empty texts weigh 0. Rows without an id have no score and are never drawn.
    Rows that repeat an id and score are drawn as long as places are left. An
    empty target or table gives a draw by length-independent chance or no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets, run_words), bucket_counts(target, target_text, buckets, run_words))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = stored(weighed(docs, gains, doc_id, text, run_words).withColumn("score", F.col("weight") + noise), "weighed-documents")
    able = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    wanted = percent * able.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, order = cutoff(able.select("score", (-F.col("doc_id")).alias("order")), wanted, last_rows)
    wins = (F.col("n_words") >= least_words) & F.coalesce(
        (F.col("score") > score) | ((F.col("score") == score) & (-F.col("doc_id") >= order)), F.lit(False))
    winners = ranked(scored.where(wins).select(*columns))
    others = scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))
    return winners.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).union(others)


def drawn_documents(docs: DataFrame, draw: DataFrame, *, doc_id: str = "doc_id") -> DataFrame:
    """The documents that `draw_like_target` drew, columns as they were."""
    drawn = inner_name(docs, "drawn_id")
    ids = draw.where("rank is not null").select(F.col("doc_id").alias(drawn))
    return docs.join(ids, F.col(doc_id) == F.col(drawn), "left_semi")
