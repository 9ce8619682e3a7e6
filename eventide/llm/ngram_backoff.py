"""Stupid-backoff scores of documents under the n-gram counts of the whole corpus.

The score of a word is the share of its n-gram among those with the same
beginning. If the n-gram occurs nowhere else, it is ALPHA times the score for
the n-gram that is one word shorter. What a document adds to the counts itself
is taken off, so that no text vouches for itself.

Documents are dealt into blocks. The distinct n-grams of each block, sorted and
packed, go to the tasks that add them up, each for a range of codes. Back come
the counts of the other blocks, in the order of the block's own n-grams, with
which it scores its words and sums over each document. The codes are handled in
SLICES, one after another, so that their shuffle files never add up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.words import mix, run_codes, word_codes

ORDER = 3
ALPHA = 0.4
#: Characters of text in a block.
BLOCK_CHARS = 6_000_000
#: Blocks whose n-grams, if all were different, a task adds up at a time.
BLOCKS_IN_PART = 4
SLICES = 2
#: Stands for all words together in the table of counts.
ANY_WORD = np.uint64(0)


def pack(numbers: np.ndarray) -> bytes:
    """How many bytes the largest number fills, then the lowest bytes of all numbers, the next ones and so on."""
    width = max(1, -(-int(numbers.max()).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :len(planes)] = planes.T
    return numbers.view("<u8").ravel()


def gram_codes(words: np.ndarray, before: np.ndarray, order: int) -> list[np.ndarray]:
    """Codes of the n-grams of each length that end at the words with enough words `before` them."""
    return [mix(run_codes(words, k), k)[before[k - 1:] >= k - 1] if len(words) >= k else np.empty(0, np.uint64) for k in range(1, order + 1)]


def words_before(offsets: np.ndarray) -> np.ndarray:
    """For each word, how many words of the same text come before it."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


class CodeParts:
    """Equal ranges of all 64-bit codes, numbered from 0; each slice holds as many of them."""

    def __init__(self, in_slice: int):
        self.in_slice = in_slice
        self.width = (1 << 64) // (in_slice * SLICES) + 1

    def start(self, part: int) -> np.uint64:
        return np.uint64(min(part * self.width, (1 << 64) - 1))

    def grams_in(self, texts: pa.Array, order: int, number: int) -> pa.Table:
        """The distinct n-grams of a slice, a row per part: packed steps from code to code, packed counts."""
        words, offsets = word_codes(texts)
        first, last = number * self.in_slice, (number + 1) * self.in_slice
        found = []
        for codes in gram_codes(words, words_before(offsets), order):
            inside = codes >= self.start(first)
            found.append(codes[inside if last == self.in_slice * SLICES else inside & (codes < self.start(last))])
        codes = np.sort(np.concatenate([np.full(int(first == 0), ANY_WORD), *found]))
        begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
        counts = np.diff(begins, append=len(codes))
        codes = codes[begins]
        if first == 0:
            counts[0] = len(words)
        cuts = [0, *np.searchsorted(codes, np.array([self.start(p) for p in range(first + 1, last)], np.uint64)), len(codes)]
        rows = [{"part": part, "steps": pack(np.diff(codes[a:b], prepend=self.start(part))), "counts": pack(counts[a:b])}
                for part, a, b in zip(range(first, last), cuts, cuts[1:]) if b > a]
        return pa.Table.from_pylist(rows, pa.schema({"part": pa.int32(), "steps": pa.binary(), "counts": pa.binary()}))

    @staticmethod
    def counts_elsewhere(steps: list[bytes], counts: list[bytes]) -> list[bytes]:
        """For each block's n-grams of a part, packed, how often all other blocks together hold them."""
        own = [unpack(c).astype(np.int64) for c in counts]
        codes = np.concatenate([np.cumsum(unpack(s), dtype=np.uint64) for s in steps])  # less the start of the part
        order = np.argsort(codes, kind="stable")  # merges what is sorted already
        codes, count = codes[order], np.concatenate(own)[order]
        new = np.concatenate([[True], codes[1:] != codes[:-1]])
        elsewhere = np.empty(len(codes), np.int64)
        elsewhere[order] = np.add.reduceat(count, np.flatnonzero(new))[np.cumsum(new) - 1] - count
        return [pack(e) for e in np.split(elsewhere, np.cumsum([len(c) for c in own])[:-1])]


class BlockGrams:
    """All n-grams of a block's texts: `codes` (distinct, sorted), `counts`, and where each place's n-gram is among them."""

    def __init__(self, texts: pa.Array, order: int):
        words, self.offsets = word_codes(texts)
        n = len(words)
        self.before = words_before(self.offsets)
        used = [self.before >= k for k in range(order)]
        codes, index, counts = np.unique(np.concatenate([[ANY_WORD], *gram_codes(words, self.before, order)]), return_inverse=True, return_counts=True)
        self.codes, self.counts = codes, counts.astype(np.uint32)
        self.counts[0] = n
        self.at, begin = [], 1
        for u in used:
            place = np.zeros(n, np.int64)
            place[u] = index[begin:begin + np.count_nonzero(u)]
            begin += np.count_nonzero(u)
            self.at.append(place)

    def own(self, place: np.ndarray) -> np.ndarray:
        """How often the text of each place holds the n-gram of that place."""
        text = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        _, index, counts = np.unique(text * len(self.codes) + place, return_inverse=True, return_counts=True)
        return counts[index]

    def scores(self, totals: np.ndarray, alpha: float) -> np.ndarray:
        """Log score of each word, given the corpus counts of `codes`."""
        sizes = np.diff(self.offsets)
        shorter = np.maximum(totals[0] - np.repeat(sizes, sizes), 1).astype(float)
        score = np.zeros(len(self.before))
        for k, place in enumerate(self.at):
            count = totals[place] - self.own(place)
            if k == 0:
                score = np.maximum(count, 0.5) / shorter  # a word that no other text has counts half
            else:
                context = np.concatenate([[1.0], shorter[:-1]])  # of the n-gram that ends one word earlier
                found = (self.before >= k) & (count > 0)
                score = np.where(found, count / np.maximum(context, 1), np.where(self.before >= k, alpha * score, score))
            shorter = count
        return np.log(score)


def score_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", order: int = ORDER, alpha: float = ALPHA,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (sum over its words), mean_log_score.

    Texts without words, null ones too, have a sum of 0 and no mean. Every row
    is a document, also where ids repeat; other columns are not read.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    parts = CodeParts(-(-blocks // BLOCKS_IN_PART))

    def list_grams(number: int):
        def run(table: pa.Table) -> pa.Table:
            found = parts.grams_in(table["text"].combine_chunks(), order, number)
            return found.add_column(0, "block", pa.repeat(table["block"][0], len(found)))

        return run

    def add_up(table: pa.Table) -> pa.Table:
        elsewhere = parts.counts_elsewhere(table["steps"].to_pylist(), table["counts"].to_pylist())
        return pa.table({"block": table["block"], "part": table["part"], "elsewhere": elsewhere})

    def score(table: pa.Table, shared: pa.Table) -> pa.Table:
        grams = BlockGrams(table["text"].combine_chunks(), order)
        in_order = shared.sort_by("part")["elsewhere"]
        totals = grams.counts + np.concatenate([unpack(e.as_py()) for e in in_order]).astype(np.int64)
        sums = np.diff(np.concatenate([[0.0], np.cumsum(grams.scores(totals, alpha))])[grams.offsets])
        sizes = np.diff(grams.offsets)
        return pa.table({"doc_id": table["doc_id"], "n_words": sizes, "log_score": sums,
                         "mean_log_score": pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)})

    shared = None
    for number in range(SLICES):
        grams = blocked.groupBy("block").applyInArrow(list_grams(number), "block int, part int, steps binary, counts binary")
        grams = grams.repartition(2 * parts.in_slice, "part")  # few parts in a task, as it sorts them together
        counted = stored(grams.groupBy("part").applyInArrow(add_up, "block int, part int, elsewhere binary"), "ngram-counts")
        shared = counted if shared is None else shared.union(counted)
    return blocked.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double")
