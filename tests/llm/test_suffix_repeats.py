"""Repeated byte strings against brute force."""

import hashlib

import numpy as np
import pytest

from eventide.llm import suffix_repeats


def brute_force(texts, length):
    """(id, bytes, removed, runs, digest of the rest) by looking at every string of every text."""
    first, out = {}, []
    for i, body in texts:
        for k in range(len(body) - length + 1):
            first.setdefault(body[k:k + length], i)
    for i, body in texts:
        gone = np.zeros(len(body) + 2, bool)
        for k in range(len(body) - length + 1):
            if first[body[k:k + length]] < i:
                gone[k + 1:k + 1 + length] = True
        kept = bytes(b for b, g in zip(body, gone[1:-1]) if not g)
        out.append((i, len(body), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed):
    """Texts that copy each other's passages, with edits, repeats within a text, other scripts and a NUL character."""
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(60):
        text = "".join(rng.choice(list("ab cdé\n"), rng.integers(0, 200)))
        for _ in range(rng.integers(0, 4)):
            if texts and (old := texts[rng.integers(len(texts))]):
                at = rng.integers(len(old))
                text += old[at:at + rng.integers(10, 150)] + rng.choice(["", "x", "\0"])
        texts.append(text)
    return [*texts, texts[5], texts[5], "a" * 300, "b" + "a" * 120, "a" * 49, "a" * 50, "", None]


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, version string")
    left = suffix_repeats.without_repeated_strings(docs, suffix_repeats.repeated_spans(docs, **options))
    return [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in left.collect()]


@pytest.mark.parametrize("seed, options", [(1, {}), (2, {"bucket_fragments": 5}), (3, {"bucket_fragments": 1})])
def test_removed_bytes_equal_brute_force(spark, seed, options):
    texts = made_up_texts(seed)
    ids = np.random.default_rng(seed).permutation(len(texts)).tolist()
    got = found(spark, [(i, t, "x", None) for i, t in zip(ids, texts)], **options)
    want = brute_force(sorted((i, (t or "").encode()) for i, t in zip(ids, texts)), 50)
    assert sorted(got) == want and sum(r[2] for r in want) > 1000


def test_long_texts_are_read_in_overlapping_parts(spark, monkeypatch):
    monkeypatch.setattr(suffix_repeats, "BLOCK", 64)
    parts = [p for p in suffix_repeats.text_blocks([b"x" * 49, bytes(range(200)), b"y" * 60], 50)]
    strings = [(of[k], begin[k] + i) for texts, of, begin in parts for k, t in enumerate(texts) for i in range(len(t) - 49)]
    assert sorted(strings) == [(1, i) for i in range(151)] + [(2, i) for i in range(11)]


def test_rows_without_id_stay_whole_and_rows_of_one_id_are_one_document(spark):
    long = "some made-up words that are longer than fifty bytes in all, as they should be"
    rows = [(None, long), (None, long), (1, long), (1, long + "!"), (1, long), (2, "new " + long)]
    got = sorted((r[0] or 0, r[2]) for r in found(spark, [(i, t, None, None) for i, t in rows]))
    assert got == [(0, 0), (0, 0), (1, 0), (1, 0), (1, 0), (2, len(long))]


def test_empty_table(spark):
    assert found(spark, []) == [] and found(spark, [(1, None, None, None)]) == [(1, 0, 0, 0, hashlib.sha256(b"").hexdigest())]


def test_maximal_repeats_come_with_all_occurrences():
    pieces = [b"xabcdefy", b"zabcdefw", b"abcdq"]
    group, piece, start, size = suffix_repeats.maximal_repeats(pieces, 3)
    groups = {}
    for g, p, s, n in zip(group.tolist(), piece.tolist(), start.tolist(), size.tolist()):
        groups.setdefault(g, set()).add(pieces[p][s:s + n] + b"@%d" % p)
    assert sorted(map(sorted, groups.values())) == [[b"abcd@0", b"abcd@1", b"abcd@2"], [b"abcdef@0", b"abcdef@1"]]
