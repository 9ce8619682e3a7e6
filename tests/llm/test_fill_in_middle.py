"""Rearranged texts: exact cuts, digests and round trips."""

import hashlib
import re

import numpy as np

from eventide.llm.fill_in_middle import RankIndex, fill_in_middle, restored


def rearranged(doc_id, text, seed, percent=100, spm=50):
    """The definition, one text at a time."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_index_finds_every_offset():
    rng = np.random.default_rng(1)
    for steps in (rng.integers(0, 3, 5000), rng.integers(0, 20_000, 3000), np.full(9000, 80), np.r_[np.full(500, 1), 10**9, np.full(500, 7)], []):
        offsets = np.concatenate([[5], 5 + np.cumsum(steps)]).astype(np.int64)
        index = RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all() and index.residuals.dtype == np.int8
    assert len(RankIndex(np.arange(0, 80_000, 80)).first) == 1


def test_texts_are_cut_as_defined_and_come_back(spark):
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb", "ä\r\n日本\n\n😀 end", "has <P> in it\nx", "<S", "<\n<\n<P\n>", "\0\n\0", *["".join(f"line {i}\n" for i in range(n)) for n in range(40)],
             "x" * 300_000 + "\n" + "é\n" * 50_000]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(None, "a\nb\nc", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string, draw0 int")
    for percent in (100, 40):
        new = fill_in_middle(docs, percent=percent)
        assert new.columns == ["doc_id", "text", "draw0", "n_lines", "form", "prefix_chars", "middle_chars"]
        got = {r.doc_id: r for r in new.withColumn("old", restored()).collect()}
        for doc_id, text, _, extra in rows:
            r = got[doc_id]
            assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.text) == rearranged(doc_id, text, 7, percent)
            assert r.old == (text or "") and r.draw0 == extra
    assert fill_in_middle(docs.limit(0)).count() == 0
