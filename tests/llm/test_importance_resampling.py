"""The draw against its definition, one document at a time."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from eventide.llm import importance_resampling as resampling


def features(text, runs):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


def drawn(rows, target, runs, buckets, percent, least):
    count = lambda texts: np.bincount([zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, runs)[1]], minlength=buckets)
    s, t = count([r[1] for r in rows]), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + buckets) / ((a + 1) * (t.sum() + buckets)))) for a, b in zip(s.tolist(), t.tolist())]
    out, able = {}, []
    for i, text in rows:
        words, found = features(text, runs)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        able += [(-score, i)] if len(words) >= least else []
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("runs, buckets, last_rows, percent", [(1, 10_000, 1, 10), (1, 3, 7, 35), (3, 500, 1000, 100), (2, 50, 1, 0)])
def test_draw_follows_the_definition(spark, runs, buckets, last_rows, percent):
    rng = np.random.default_rng(buckets)
    words = ["Ab", "cd", "ÉF", "éf", "x1", "日本", "the", "b-c", "d_e", "f\0g", "THE,"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(900)] + [None, "", "  ", "word " * 50_000]
    target = ["the ab x1 " * 5, None, "éf"]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, score int, rank string").repartition(7)
    got = resampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), run_words=runs, buckets=buckets,
                                      last_rows=last_rows, percent=percent)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == drawn(list(enumerate(texts)), target, runs, buckets, percent, 20)
    assert resampling.drawn_documents(docs, got).columns == docs.columns


@pytest.mark.parametrize("wanted", [1, 2, 500, 999, 1000])
def test_cutoff_is_exact_with_ties_and_copies(spark, wanted):
    keys = [(k % 7, -(k // 3)) for k in range(1000)]
    table = spark.createDataFrame(keys, "score long, order long").repartition(5)
    assert resampling.cutoff(table, wanted, 1) == sorted(keys, reverse=True)[wanted - 1]


def test_rows_without_or_with_repeated_ids(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(None, text)] * 3 + [(1, text)] * 4 + [(2, "short")], "doc_id long, text string")
    got = resampling.draw_like_target(docs, docs.limit(0), percent=50).collect()
    assert len(got) == 8 and sorted(r.rank for r in got if r.rank) == [1, 2] and all(r.doc_id == 1 for r in got if r.rank)
    assert resampling.draw_like_target(docs.limit(0), docs).count() == 0
