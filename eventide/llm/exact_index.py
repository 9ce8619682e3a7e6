"""Exact duplicates through an extendible-hash index on shared files.

A text's key is a 64-bit hash of its normalised form. A directory maps the first
bits of a key to a bucket; it doubles and splits a bucket for as long as the
bucket holds too many rows. Texts go to their key's bucket, and the bucket's
owner reads them in the order of keys: it compares each text's bytes with those
already chained under the key, and adds it to the entry of its copies or chains
a new one. The entries are written as files in the shared folder, and every
document looks its copies up there.

Only texts whose key occurs more than once travel. A bit map, sent to all tasks,
tells which those are; it may let others through, which then form chains of one
document, and never misses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import inner_name, small_or_shuffled, stored

#: Rows of a bucket beyond which it is split.
BUCKET_ROWS = 4_000
#: Buckets beyond which larger ones are kept instead. Owners read their rows one by one, so that large buckets take time, not memory.
MAX_BUCKETS = 1 << 16
#: Bits of the map of shared keys for each of them, and of the largest map (32 MB).
KEY_BITS, MAX_MAP_BITS = 16, 1 << 28
#: Bytes of different texts that a task remembers to combine their copies before they travel.
MEET_BYTES = 16 << 20
#: Copies, 100 bytes each, whose ids and digests may be sent to all tasks; with more, the texts travel to them.
SENT_COPIES = 200_000
ENTRY = "bucket int, key long, body string, keep_id long, group_size long"


def normalised(text: str | Column) -> Column:
    """Null as empty text; each run of blanks and ASCII line or tab characters as one space."""
    # single spaces, nearly all of the runs, are already right and not matched
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def grow_directory(rows: dict[int, int], capacity: int, max_depth: int) -> list[int]:
    """Bucket of each of the 2**max_depth slots, given the rows of each slot.

    The directory starts with one bucket. While a bucket is overfull it is
    split at its next bit; a split deeper than the directory doubles it.
    """
    depth, directory, local = 0, [0], [0]
    fill = lambda first, bits: sum(rows.get(s, 0) for s in range(first << (max_depth - bits), (first + 1) << (max_depth - bits)))
    overfull = [(0, 0, 0)] if fill(0, 0) > capacity else []
    while overfull:
        bucket, prefix, bits = overfull.pop()
        if bits == max_depth:
            continue
        if bits == depth:
            directory, depth = [b for b in directory for _ in range(2)], depth + 1
        new = len(local)
        local[bucket] = bits + 1
        local.append(bits + 1)
        right = 2 * prefix + 1
        for slot in range(right << (depth - bits - 1), (right + 1) << (depth - bits - 1)):
            directory[slot] = new
        overfull += [(b, p, bits + 1) for b, p in ((bucket, 2 * prefix), (new, right)) if fill(p, bits + 1) > capacity]
    return [b for b in directory for _ in range(1 << (max_depth - depth))]


def shared_key_map(shared: DataFrame, bits: int) -> DataFrame:
    """(word, set bits) for these keys: `bits` / 64 rows at most."""
    place = F.pmod("key", F.lit(bits))
    return shared.groupBy(F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {bits}) % 64 as int))")).alias("set"))


def least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def met_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each different text among those that a task reads in a row, so that a frequent text travels rarely."""
    held, size = {}, 0
    for batch in batches:
        for bucket, key, body, keep, n in zip(*(c.to_pylist() for c in batch.columns)):
            entry = held.get(body)
            if entry:
                entry[2], entry[3] = least(entry[2], keep), entry[3] + n
            else:
                held[body], size = [bucket, key, keep, n], size + len(body)
            if size > MEET_BYTES:
                yield entries((b, k, body, i, n) for body, (b, k, i, n) in held.items())
                held, size = {}, 0
    if held:
        yield entries((b, k, body, i, n) for body, (b, k, i, n) in held.items())


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of buckets whose rows come in the order of keys. A key's chain has one entry for each different text."""
    place, chain, done, size = None, [], [], 0
    for batch in batches:
        for bucket, key, body, keep, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (bucket, key) != place:
                done, place, chain = done + chain, (bucket, key), []
                if size > MEET_BYTES:
                    yield entries(done)
                    done, size = [], 0
            for entry in chain:
                if entry[2] == body:
                    entry[3], entry[4] = least(entry[3], keep), entry[4] + n
                    break
            else:
                chain.append([bucket, key, body, keep, n])
                size += len(body)
    if done or chain:
        yield entries(done + chain)


def entries(rows: Iterator) -> pa.RecordBatch:
    kinds = {"bucket": pa.int32(), "key": pa.int64(), "body": pa.string(), "keep_id": pa.int64(), "group_size": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))


def build_index(texts: DataFrame, keys: DataFrame, *, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The stored chains: bucket, key, body, keep_id, group_size.

    `texts` has doc_id, body and key; `keys` the same rows without the body.
    """
    spark = texts.sparkSession
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    held, rows = shared.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = min(MAX_MAP_BITS, 1 << (KEY_BITS * held).bit_length())
    capacity = max(bucket_rows, rows // MAX_BUCKETS)
    depth = (rows // capacity).bit_length() + 2  # four slots for each bucket: a row each on the driver
    slot = F.shiftrightunsigned("key", 64 - depth).cast("int")
    filled = {r.slot: r.n for r in shared.groupBy(slot.alias("slot")).agg(F.sum("n").alias("n")).collect()}
    directory = F.broadcast(spark.createDataFrame(list(enumerate(grow_directory(filled, capacity, depth))), "slot int, bucket int"))
    suspects = texts.join(F.broadcast(shared_key_map(shared, bits)), (F.floor(F.expr(f"pmod(key, {bits})") / 64) == F.col("word"))
                          & (F.expr(f"shiftright(`set`, cast(pmod(key, {bits}) % 64 as int)) & 1") == 1), "left_semi")
    placed = suspects.join(directory, slot == F.col("slot")).select(
        "bucket", "key", "body", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    owned = placed.mapInArrow(met_copies, ENTRY).repartition("bucket").sortWithinPartitions("bucket", "key")
    return stored(owned.mapInArrow(chained, ENTRY), "text-index")


def looked_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of `keys` (doc_id, key, digest) with keep_id and group_size of their text's entry in the index; null without one."""
    groups = stored(index.where("group_size > 1").select(F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size"), "text-groups")
    return keys.join(groups, "digest", "left")


def exact_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", key_bits: int = 64,
                 bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the smallest id is kept. A null text equals an
    empty one. Rows that repeat an id and text count as rows of the group and
    are all marked kept if their id is. Documents without an id are kept only
    where no document of the group has one. `key_bits` below 64 makes keys
    collide, which costs time and changes no result. Other columns are not read.
    """
    body = normalised(F.col(text))
    key = F.xxhash64("body")
    if key_bits < 64:
        key = F.shiftleft(F.shiftrightunsigned(key, 64 - key_bits), 64 - key_bits)
    texts = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body")).withColumn("key", key)
    keys = stored(texts.select("doc_id", "key", F.unhex(F.sha2("body", 256)).alias("digest")), "text-keys")
    found = looked_up(keys, build_index(texts, keys, bucket_rows=bucket_rows))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, columns as they were: one row of each text, also where ids are null or repeat."""
    groups = exact_groups(docs, doc_id=doc_id, text=text).where("group_size > 1")
    rows = stored(groups.groupBy("doc_id", "text_sha256", "kept").count(), "copied-texts")
    same_id, same_text = inner_name(docs, "same_id"), inner_name(docs, "same_text")
    names = F.col("doc_id").alias(same_id), F.col("text_sha256").alias(same_text)
    dropped = small_or_shuffled(rows.where("not kept").select(*names), SENT_COPIES)
    again = small_or_shuffled(rows.where("kept and count > 1").select(*names), SENT_COPIES)
    digest = inner_name(docs, "digest")
    read = docs.withColumn(digest, F.sha2(normalised(F.col(text)), 256))
    same = (F.col(digest) == F.col(same_text)) & F.col(doc_id).eqNullSafe(F.col(same_id))
    left = read.join(dropped, same, "left_anti")
    if not again.isEmpty():
        left = left.join(again, same, "left_anti").unionByName(left.join(again, same, "left_semi").dropDuplicates([digest]))
    return left.drop(digest)
