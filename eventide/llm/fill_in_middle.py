"""Documents rearranged for training a model to fill in the middle.

A text is cut at two line ends into prefix, middle and suffix, and written with
the middle last. Cuts are drawn as line numbers, so a text's line ends must be
found by their rank. A learned rank index answers this for all texts of a batch
at once: straight segments predict the offset of each line end within
MAX_ERROR bytes, and the small stored residuals make the prediction exact. The
index takes about one byte for each line instead of eight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import inner_name
from eventide.llm.words import slices

#: Largest distance between a segment and a line end before rounding, so that a residual takes one byte.
MAX_ERROR = 126
#: Marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
LINE_FEED = 10


class RankIndex:
    """Ascending offsets, looked up by rank: error-bounded segments and residuals."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        first, slope = [], []
        at, reach = 0, 64
        while at < len(offsets):
            # slopes that keep every offset so far within the error; the segment ends where none is left
            steps = np.arange(1, min(reach, len(offsets) - at))
            rise = offsets[at + 1:at + 1 + len(steps)] - offsets[at]
            low = np.maximum.accumulate((rise - max_error) / steps)
            high = np.minimum.accumulate((rise + max_error) / steps)
            fit = int(np.searchsorted(low > high, True))
            if fit == len(steps) and at + 1 + fit < len(offsets):
                reach *= 4
                continue
            first.append(at)
            slope.append((low[fit - 1] + high[fit - 1]) / 2 if fit else 0.0)
            at, reach = at + 1 + fit, max(64, 2 * fit)
        self.first, self.slope = np.array(first, np.int64), np.array(slope)
        self.base = offsets[self.first]
        self.residuals = (offsets - self.predicted(np.arange(len(offsets)))).astype(np.int8 if max_error <= MAX_ERROR else np.int64)

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.residuals[ranks]


def line_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all texts' beginnings and line ends, and the rank of each text's beginning (one more at the end).

    Text i is data[bounds[i]:bounds[i + 1]]. Its last line may lack a line feed.
    """
    feeds = np.flatnonzero(data == LINE_FEED) + 1
    begins, ends = bounds[:-1], bounds[1:]
    filled = ends > begins
    open_ends = ends[filled][data[ends[filled] - 1] != LINE_FEED]
    lines = np.searchsorted(feeds, ends, side="right") - np.searchsorted(feeds, begins, side="right")
    lines[filled] += data[ends[filled] - 1] != LINE_FEED
    return np.sort(np.concatenate([begins, feeds, open_ends])), np.concatenate([[0], np.cumsum(lines + 1)])


def drawn(seed: int, doc_id: str | Column) -> list[Column]:
    """Four numbers below 2**32 that seed and id determine."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", seed: int = 7,
                   percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """The documents with `text` rearranged, and n_lines, form, prefix_chars, middle_chars.

    `percent` of the documents are rearranged, `spm_percent` of these with the
    suffix first (form 'spm'), the others with the prefix first ('psm'). Empty
    texts and texts that hold a mark stay as they are ('plain', character counts
    null); a null text becomes an empty one. Rows without an id are cut like each
    other. A text without line feeds is one line. New columns replace input
    columns of the same name.
    """
    new = ["n_lines", "form", "prefix_chars", "middle_chars"]
    names = [c for c in docs.columns if c.lower() not in new]
    draws = [inner_name(docs, f"draw{k}") for k in range(4)]
    rows = docs.select(*[F.col(f"`{c}`") for c in names], *[c.alias(d) for c, d in zip(drawn(seed, doc_id), draws)])
    kept = docs.select(*[F.col(f"`{c}`") for c in names]).schema
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, text)):
            texts = pc.fill_null(part[text], "")
            bodies = texts.cast(pa.large_binary()).to_pylist()
            bounds = np.concatenate([[0], np.cumsum([len(b) for b in bodies], dtype=np.int64)])
            offsets, ranks = line_ends(np.frombuffer(b"".join(bodies), np.uint8), bounds)
            n = np.diff(ranks) - 1
            index = RankIndex(offsets)
            del offsets
            h = [part[d].to_numpy(zero_copy_only=False) for d in draws]
            one, two = h[0] % (n + 1), h[1] % (n + 1)
            cuts = [index[ranks[:-1] + c] - bounds[:-1] for c in (np.minimum(one, two), np.maximum(one, two))]
            marked = pc.match_substring_regex(texts, "|".join([PREFIX, SUFFIX, MIDDLE])).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (h[2] % 100 >= percent)
            out, forms, prefix_chars, middle_chars = [], [], [], []
            for body, a, b, as_is, spm in zip(bodies, cuts[0].tolist(), cuts[1].tolist(), plain.tolist(), (h[3] % 100 < spm_percent).tolist()):
                prefix, middle, suffix = body[:a], body[a:b], body[b:]
                p, s, m = marks
                out.append(body if as_is else b"".join([s, suffix, p, prefix, m, middle] if spm else [p, prefix, s, suffix, m, middle]))
                forms.append(PLAIN if as_is else SPM if spm else PSM)
                prefix_chars.append(None if as_is else len(prefix.decode()))
                middle_chars.append(None if as_is else len(middle.decode()))
            columns = [pa.array(out, pa.binary()).cast(pa.string()) if c == text else part[c] for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(prefix_chars, pa.int64()),
                                              pa.array(middle_chars, pa.int64())], [*names, *new])

    for name, kind in zip(new, ("long", "string", "long", "long")):
        kept = kept.add(name, kind)
    return rows.mapInArrow(rearrange, kept)


def restored(text: str | Column = "text", form: str | Column = "form") -> Column:
    """The text as it was before `fill_in_middle`, from the rearranged text and its form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    behind = lambda whole, mark: F.substring(whole, F.instr(whole, mark) + F.lit(len(mark)), F.length(whole))
    before = lambda whole, mark: F.substring(whole, F.lit(1), F.instr(whole, mark) - F.lit(1))
    middle = behind(text, MIDDLE)
    psm = F.concat(before(behind(text, PREFIX), SUFFIX), middle, before(behind(text, SUFFIX), MIDDLE))
    spm = F.concat(before(behind(text, PREFIX), MIDDLE), middle, before(behind(text, SUFFIX), PREFIX))
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(text)
