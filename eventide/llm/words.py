"""Words of many texts at once, as 64-bit codes in flat arrays.

A word is a run of letters, digits and underscores, in lower case. Codes are
stable across processes and machines, so that counts made by different tasks
can be joined. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

NOT_WORD = r"[^\pL\pN_]+"
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `max_bytes` of text, one row at least.

    Whole texts stay together; memory follows the longest text, not the batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' codes in reading order, and where each text's words begin (one more offset at the end)."""
    texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    parts = pc.split_pattern_regex(pc.utf8_lower(texts), NOT_WORD)
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = parts.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = pd.util.hash_array(words.astype(object), categorize=False)
    index = coded.indices.to_numpy(zero_copy_only=False)
    filled = (words != "")[index]
    if not filled.all():  # texts that begin or end with something else than a word
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
        index = index[filled]
    return codes[index], offsets


def mix(codes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit codes evenly; each salt gives another order."""
    x = codes + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of each run of `length` neighbouring items (shorter input: one run over all of it)."""
    n = len(codes) - length + 1
    if len(codes) == 0:
        return codes
    if n <= 0:
        length, n = len(codes), 1
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mix(out ^ codes[k:k + n])
    return out
