"""Token ids of whole texts, many texts at a time.

Byte-level tokenizers never join characters across the gap between two words:
a space always begins the next word's token. So texts are cut before their
spaces, each distinct piece is encoded once, and the ids are put together
again. The few texts where whitespace meets a cut in a way that could matter
are encoded whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces remembered between batches. When they are too many, those seen once are forgotten.
REMEMBERED = 1_000_000
#: Bytes of texts that are encoded together. Each takes about 30 bytes of memory meanwhile, and repeats are remembered anyway.
TOGETHER = 1 << 19
#: Whitespace at the beginning or end of a piece, or nothing at all.
SPACE = r"[\s\pZ\x{1c}-\x{1f}\x{85}]"

#: Pieces that can be encoded together, a line each.
PLAIN = re.compile(r" ?\S+")


class TextEncoder:
    """Encodes batches of texts with a byte-level vocabulary; remembers the ids of frequent pieces."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.most = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.model._resize_cache(0)  # it meets each piece once, as repeats are remembered here
        self.line = self.tokenizer.token_to_id("Ċ")
        self.known: dict[str, int] = {}
        self.ids, self.bounds, self.seen = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and the number of ids of each. Pieces hold no whitespace but one leading space."""
        if not pieces:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        lines = self.whole(["\n".join(pieces[i:i + 1000]) + "\n" for i in range(0, len(pieces), 1000)])
        flat = np.concatenate([np.array(x, np.uint32) for x in lines])
        ends = np.flatnonzero(flat == self.line)
        return flat[flat != self.line], np.diff(ends, prepend=-1) - 1

    def remember(self, pieces: list[str]) -> np.ndarray:
        """Places of the pieces among the remembered ones; encodes those that are new."""
        if len(self.known) + len(pieces) > self.most:
            keep = np.flatnonzero(self.seen > 1) if np.count_nonzero(self.seen > 1) < self.most // 2 else np.empty(0, np.int64)
            names = list(self.known)
            self.known = {names[k]: i for i, k in enumerate(keep.tolist())}
            self.ids, sizes = self.gather(keep)
            self.bounds, self.seen = np.concatenate([[0], np.cumsum(sizes)]), np.ones(len(keep), np.int32)
        at = np.fromiter((self.known.get(p, -1) for p in pieces), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            plain = np.fromiter((PLAIN.fullmatch(pieces[i]) is not None for i in missing.tolist()), bool, len(missing))
            missing = np.concatenate([missing[plain], missing[~plain]])
            new = [pieces[i] for i in missing.tolist()]
            ids, sizes = self.encoded(new[:np.count_nonzero(plain)])
            others = self.whole(new[len(sizes):])
            ids = np.concatenate([ids, *[np.array(x, np.uint32) for x in others]])
            sizes = np.concatenate([sizes, np.array([len(x) for x in others], np.int64)])
            at[missing] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(new, at[missing].tolist()))
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.seen = np.concatenate([self.seen, np.zeros(len(new), np.int32)])
        self.seen[at] += 1
        return at

    def gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered pieces in the given order, and the number of ids of each."""
        first, sizes = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        to = np.cumsum(sizes)
        return self.ids[np.repeat(first - to + sizes, sizes) + np.arange(to[-1] if len(to) else 0)], sizes

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids as uint32, and where each text's ids begin (one more offset at the end).

        `end` is appended to every text. A null text is an empty one.
        """
        n = len(texts)
        if n == 0:
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        texts = pc.fill_null(texts, "")
        cut = pc.split_pattern(texts, " ")
        bounds = cut.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        coded = cut.flatten().dictionary_encode()
        words, index = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # a cut between two whitespace characters, the second not before a word, may part what belongs together
        risky = np.zeros(len(index), bool)
        begins, ends = (pc.match_substring_regex(words, p).to_numpy(zero_copy_only=False) for p in (f"^({SPACE}|$)", f"(^|{SPACE})$"))
        risky[1:] = begins[index[1:]] & ends[index[:-1]]
        leading = bounds[:-1]  # a text's first piece has no space before it
        risky[leading] = False
        words = words.to_pylist()
        bare = index[leading]
        index += len(words)
        index[leading] = bare
        present = np.zeros(2 * len(words), bool)
        present[index] = True
        place = np.cumsum(present) - 1
        at = self.remember([words[k] if k < len(words) else " " + words[k - len(words)] for k in np.flatnonzero(present).tolist()])
        ids, sizes = self.gather(at[place[index]])
        starts = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        again = np.unique(np.searchsorted(bounds, np.flatnonzero(risky), side="right") - 1)
        if len(again):
            redone = dict(zip(again.tolist(), self.whole(texts.take(pa.array(again)).to_pylist())))
            parts = [np.array(redone[i], np.uint32) if i in redone else ids[starts[i]:starts[i + 1]] for i in range(n)]
            ids, starts = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        if end is None:
            return ids, starts
        out = np.full(len(ids) + n, end, np.uint32)
        kept = np.ones(len(out), bool)
        kept[starts[1:] + np.arange(n)] = False
        out[kept] = ids
        return out, starts + np.arange(n + 1)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_encoders: dict[tuple[str, int], TextEncoder] = {}


def encoder(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """One encoder for each vocabulary and Python process. A remembered piece takes about 250 bytes."""
    if (path, remembered) not in _encoders:
        _encoders[path, remembered] = TextEncoder(path, remembered)
    return _encoders[path, remembered]
