"""Near duplicates by Order MinHash, verified by banded alignment.

A text is a sequence of five-word shingles, each labelled with the number of
its occurrence, so that repeats count. For each of SKETCHES hash functions the
ORDERED labelled shingles with the smallest hashes are taken and kept in text
order. Two texts fall into one bucket if such a sketch is the same: shared
content in another order does not collide.

Copies are handled once: texts with the same words are one member. In each
bucket all members are compared with the one that shares most buckets with
others, the likely original of a family of copies. Buckets whose members are
then all connected are done, however large. In the others, members of different
components are compared if they can be similar at all: what a text shares with
nobody, or with two others at most, bounds its similarity to the rest. So no
link is lost and no group is expanded into all its pairs.

The similarity of two texts is that of their shingles in an alignment: shared
shingles in the same order, over all shingles of both. An alignment that
reaches the threshold cannot stray from the diagonal by more than the number
of unshared shingles that the threshold allows; this is the band.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import inner_name, small_or_shuffled, stored
from eventide.llm.words import mix, run_codes, slices, word_codes

WORDS = 5
SIMILARITY = 0.8
#: With these, two texts of similarity 0.8 share no sketch once in 10,000 times, and texts that
#: have only one passage in common hardly ever share one.
SKETCHES = 24
ORDERED = 5
#: Up to so many shingles, texts also meet by single shingles, which misses no pair; sketches would miss more of them than of longer texts.
FEW = 25


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Codes of shingles together with the number of their occurrence, from 0."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    at = np.arange(len(ranked))
    number = np.empty(len(ranked), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return mix(shingles ^ mix(number, 7)) if len(shingles) else shingles


def sketch(items: np.ndarray, sketches: int = SKETCHES, ordered: int = ORDERED) -> np.ndarray:
    """One code for each hash function: the smallest items under it, in text order."""
    turns = mix(np.arange(sketches, dtype=np.uint64), 5) | np.uint64(1)
    places, at_once = [], max(1, (1 << 20) // len(items))
    for k in range(0, sketches, at_once):
        ranks = ((items[None, :] * turns[k:k + at_once, None]) >> np.uint64(32)).astype(np.uint32)
        least = np.argpartition(ranks, ordered - 1, axis=1)[:, :ordered] if len(items) > ordered else np.argsort(ranks, axis=1)
        places.append(np.sort(least, axis=1))
    out = mix(np.arange(sketches, dtype=np.uint64), 6)
    for place in np.concatenate(places).T:
        out = mix(out ^ items[place])
    return out


def single_items(items: np.ndarray, similarity: float) -> np.ndarray:
    """Codes of the smallest items: so many that two texts of at least this similarity have one in common.

    Such texts share at least `similarity` of the items of either, so the
    smallest shared one has few smaller ones beside it.
    """
    return mix(np.sort(mix(items, 8))[:len(items) - math.ceil(similarity * len(items) - 1e-9) + 1], 9)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared items in the same order over all items; 0 where the band shows that it is below `least`.

    Items are distinct within each side, so the best alignment is the longest
    increasing run of places in `b`, over the matches within the band.
    """
    total = len(a) + len(b)
    allowed = total * (1 - least) / (1 + least) + 1e-9  # unshared items of both sides together
    if abs(len(a) - len(b)) > allowed:
        return 0.0
    order = np.argsort(b)
    found = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places = order[found]
    match = (b[places] == a) & (np.abs(places - np.arange(len(a))) <= allowed)
    places = places[match]
    if total - 2 * len(places) > allowed:
        return 0.0
    ends: list[int] = []
    if len(places) and (np.diff(places) > 0).all():
        shared = len(places)
    else:
        for p in places.tolist():
            k = bisect_left(ends, p)
            ends[k:k + 1] = [p]
        shared = len(ends)
    return shared / (total - shared)


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which texts have words, and the labelled shingles of each of them."""
    words, offsets = word_codes(texts)
    rows = np.flatnonzero(np.diff(offsets))
    return rows, [labelled(run_codes(words[offsets[i]:offsets[i + 1]], WORDS)) for i in rows]


def sketched_texts(docs: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    """doc_id, a digest of its words, the number of shingles, and the sketches. Texts without words are left out."""
    def codes(items: np.ndarray) -> np.ndarray:
        found = sketch(items)
        return (np.append(found, single_items(items, similarity)) if len(items) <= FEW else found).view(np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            rows, items = labelled_shingles(part["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"].take(pa.array(rows)), "digest": pa.array([blake2b(x, digest_size=16).digest() for x in items], pa.binary()),
                "shingles": pa.array([len(x) for x in items], pa.int64()),
                "sketches": pa.array([codes(x) for x in items], pa.list_(pa.int64()))})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        read, "doc_id long, digest binary, shingles long, sketches array<long>")


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts (id, text) are at least so similar."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            rows, items = labelled_shingles(part["text"])
            yield pa.RecordBatch.from_pydict({"id": part["id"].take(pa.array(rows)), "items": pa.array([x.tobytes() for x in items], pa.binary())})

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch["items_a"].to_pylist(), batch["items_b"].to_pylist())
            good = [aligned_similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), similarity) >= similarity for x, y in sides]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    # only texts that stand in a pair are read into shingles and travel
    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "paired-ids")
    needed = stored(texts.join(small_or_shuffled(wanted, 500_000), "id", "left_semi").mapInArrow(read, "id long, items binary"), "paired-texts")
    first, second = (needed.select(F.col("id").alias(x), F.col("items").alias(f"items_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "items_a", "items_b").mapInArrow(keep, "a long, b long")


def rare_shingles(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, c, n): n shingles occur in the texts of exactly these ids, of which two or all three may be the same."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            rows, items = labelled_shingles(part["text"])
            if len(rows):
                yield pa.RecordBatch.from_pydict({"id": part["id"].take(pa.array(np.repeat(rows, [len(x) for x in items]))),
                                                  "shingle": np.concatenate(items).view(np.int64)})

    found = texts.join(small_or_shuffled(ids, 500_000), "id", "left_semi").mapInArrow(read, "id long, shingle long")
    # the smallest, the largest and the exclusive or of all tell three ids without collecting any
    holders = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("k"), F.min("id").alias("a"), F.max("id").alias("b"), F.bit_xor("id").alias("x"))
    third = F.when(F.col("k") == 3, F.col("x").bitwiseXOR(F.col("a")).bitwiseXOR(F.col("b"))).otherwise(F.col("a"))
    return holders.where("k <= 3").select("a", "b", third.alias("c")).groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("n"))


def possible_pairs(open_buckets: DataFrame, lengths: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components that can be similar, from buckets (bucket, id, component).

    Two texts share at most the rare shingles that name them both, and as many
    others as the one with fewer has. `lengths` holds (id, shingles), with null
    for an id of several texts, which is never ruled out.
    """
    share = similarity / (1 + similarity)  # of the shingles of both sides, what a link shares at least
    ids = stored(open_buckets.select("id", "component").distinct(), "open-ids")
    rare = stored(rare_shingles(ids.select("id"), texts), "rare-shingles")
    each = rare.select(F.explode(F.array_distinct(F.array("a", "b", "c"))).alias("id"), "n").groupBy("id").agg(F.sum("n").alias("rare"))
    members = stored(ids.join(lengths, "id").join(each, "id", "left").select(
        "id", "component", "shingles", (F.col("shingles") - F.coalesce("rare", F.lit(0))).alias("common")), "open-members")
    one, other = (members.select(*[F.col(c).alias(f"{c}_{x}") for c in members.columns]) for x in "ab")
    enough = lambda shared: F.coalesce(shared >= share * (F.col("shingles_a") + F.col("shingles_b")) - 1e-6, F.lit(True))
    common = F.when(F.col("common_a").isNotNull() & F.col("common_b").isNotNull(), F.least("common_a", "common_b"))
    pair = lambda x, y: F.struct(F.least(x, y).alias("id_a"), F.greatest(x, y).alias("id_b"))
    by_rare = (rare.where("a != b").select(F.explode(F.array_distinct(F.array(pair("a", "b"), pair("a", "c"), pair("b", "c")))).alias("p"), "n")
               .select("p.*", "n").where("id_a != id_b").groupBy("id_a", "id_b").agg(F.sum("n").alias("both"))
               .join(one, "id_a").join(other, "id_b").where((F.col("component_a") != F.col("component_b")) & enough(common + F.col("both"))))
    # members too far from even the shortest text of their bucket leave it before pairs are made
    placed = open_buckets.select("bucket", "id").join(members, "id")
    shortest = placed.groupBy("bucket").agg(F.min(F.coalesce("shingles", F.lit(0))).alias("shortest"))
    least = share * (F.col("shingles") + F.greatest(F.col("shortest"), similarity * F.col("shingles"))) - 1e-6
    near = placed.join(shortest, "bucket").where(F.coalesce(F.col("common") >= least, F.lit(True))).drop("shortest")
    mixed = near.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("bucket")
    near = stored(near.join(mixed, "bucket", "left_semi"), "open-buckets")
    one, other = (near.select("bucket", *[F.col(c).alias(f"{c}_{x}") for c in members.columns]) for x in "ab")
    by_bucket = one.join(other, (one["bucket"] == other["bucket"]) & (F.col("component_a") < F.col("component_b")) & enough(common))
    return by_rare.select("id_a", "id_b").union(by_bucket.select(F.least("id_a", "id_b"), F.greatest("id_a", "id_b"))).distinct().toDF("a", "b")


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, keep_id (smallest id of its group), kept.

    A group is what links of at least `similarity` connect. Texts of fewer than
    five words are one shingle and match texts with the same words. Null texts
    and texts without words have no near duplicates. Rows without an id are
    left out; an id that repeats is one document. Other columns are not read.
    """
    read = stored(sketched_texts(docs.where(F.col(doc_id).isNotNull()), doc_id, text, similarity), "sketched-texts")
    # texts with the same words: the smallest id stands for all of them
    same = stored(read.groupBy("digest").agg(F.min("doc_id").alias("id")), "same-words")
    members = read.select("doc_id", "sketches").join(same.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    buckets = members.select(F.col("doc_id").alias("id"), F.explode("sketches").alias("bucket")).distinct()
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(buckets.join(sizes, "bucket").select("bucket", "id", "n"), "shared-buckets")
    # the member of each bucket that meets the others most often is compared with all of them
    met = shared.groupBy("id").agg((-F.sum("n")).alias("met"))
    heads = shared.join(met, "id").groupBy("bucket").agg(F.min(F.struct("met", "id")).alias("h")).select("bucket", F.col("h.id").alias("head"))
    pairs = shared.join(heads, "bucket").where("id != head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b"))
    links = stored(verified(stored(pairs.distinct(), "head-pairs"), texts, similarity), "near-links")
    labels = stored(connected_components(links), "near-groups")
    placed = shared.join(labels, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("bucket")
    open_buckets = stored(placed.join(mixed, "bucket", "left_semi"), "open-buckets")
    lengths = read.groupBy(F.col("doc_id").alias("id")).agg(F.when(F.count(F.lit(1)) == 1, F.min("shingles")).alias("shingles"))
    pairs = stored(possible_pairs(open_buckets, lengths, texts, similarity), "open-pairs")
    more = stored(verified(pairs, texts, similarity), "near-links")
    labels = stored(connected_components(links.union(more)), "near-groups")
    found = (read.select("doc_id", "digest").join(same, "digest").join(labels, "id", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("found")))
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    return ids.join(found, "doc_id", "left").select("doc_id", F.coalesce("found", "doc_id").alias("keep_id"),
                                                    (F.coalesce("found", "doc_id") == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates; rows without an id stay."""
    of = inner_name(docs, "dropped")
    dropped = stored(near_duplicate_groups(docs, doc_id=doc_id, text=text).where("not kept").select(F.col("doc_id").alias(of)), "near-copies")
    return docs.join(dropped, F.col(doc_id) == F.col(of), "left_anti")
