"""Byte strings that repeat across documents, from enhanced suffix arrays.

Every string of LENGTH bytes is assigned to the smallest-ranked of the short
grams in it. Neighbouring strings with the same gram make one fragment of text,
so all occurrences of a string, wherever they are, lie in fragments under the
same gram. Grams that occur once in the corpus cannot hold repeats; only the
others' fragments are cut out, and equal fragments are combined before they
travel.

Each bucket of grams is small enough for one task, which sorts all suffixes of
its fragments and computes the common prefix of neighbours. A scan with a stack
gives the tree of common-prefix intervals. An interval whose suffixes are
preceded by different bytes cannot be extended to the left: it is a maximal
repeat, and its suffixes are all of its occurrences. What a maximal repeat covers
in a document after its first one is a repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.words import mix, slices

#: Bytes of the shortest repeat.
LENGTH = 50
#: Bytes of the grams that assign strings to buckets.
GRAM = 20
#: Bytes of text whose grams are ranked at once.
BLOCK = 1 << 18
#: Bytes of texts that are searched for shared grams together.
BLOCK_BYTES = 8 << 20
#: Different fragments that one suffix array holds, about 70 bytes each.
BUCKET_FRAGMENTS = 10_000

#: Bytes of a fragment's digest. With 12, two of 10**13 fragments share one once in a thousand corpora.
NAME_BYTES = 12

BYTES = mix(np.arange(256, dtype=np.uint64), 11).astype(np.uint32)
#: A number below the k-th of these has a zero byte more at its front.
BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of the `size` bytes from each place on."""
    shift = lambda places: np.uint32(pow(0x9E3779B1, places, 1 << 32))
    code, length = np.zeros(len(data), np.uint32), 0
    power, width = BYTES[data], 1  # hashes of 1, 2, 4, 8, ... bytes; those that add up to `size` are joined
    while True:
        if size & width:
            code = code[:len(data) - length - width + 1] + power[length:] * shift(length)
            length += width
        if length == size:
            return code
        power, width = power[:-width] + power[width:] * shift(width), 2 * width


def gram_codes(data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A 48-bit code of the `size` bytes from each of these places on. That different grams may share one does no harm."""
    grams = np.zeros((len(places), -(-size // 8) * 8), np.uint8)
    grams[:, :size] = np.lib.stride_tricks.sliding_window_view(data, size)[places]
    code = np.zeros(len(places), np.uint64)
    for word in grams.view(np.uint64).T:
        code = mix(code ^ word)
    return (code >> np.uint64(16)).astype(np.int64)


def smallest_within(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of the `reach` values from each place on."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        values, width = np.minimum(values[:-step], values[step:]), width + step
    return values


def text_blocks(texts: list[bytes], length: int) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """Blocks of about BLOCK bytes: their parts of texts, the text of each, and where in it the part begins.

    Long texts are cut into parts that overlap, so that each string of `length` bytes lies in exactly one of them.
    """
    parts, of, begin, size = [], [], [], 0
    for i, body in enumerate(texts):
        for at in range(0, len(body) - length + 1, BLOCK):
            part = body[at:at + BLOCK + length - 1]
            parts.append(part)
            of.append(i)
            begin.append(at)
            size += len(part)
            if size >= BLOCK:
                yield parts, of, begin
                parts, of, begin, size = [], [], [], 0
    if parts:
        yield parts, of, begin


def block_fragments(parts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all fragments: part, start in it, length, and code of the gram. Parts have at least `length` bytes."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes)
    # rank and place in one number: the first of equal grams counts
    ranks = gram_hashes(data, gram).astype(np.uint64)
    ranks *= np.uint64(0x9E3779B97F4A7C15)
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    best = smallest_within(ranks, length - gram + 1)
    # a fragment begins with each text and where the gram changes; strings do not reach over a text's end
    start = np.union1d(np.flatnonzero(best[1:] != best[:-1]) + 1, ends - sizes)
    part = np.searchsorted(ends, start, side="right")
    strings = np.minimum(np.append(start[1:], len(data)), ends[part] - length + 1) - start
    held = strings > 0
    start, part, strings = start[held], part[held], strings[held]
    places = (best[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return part, start - (ends - sizes)[part], strings + length - 1, gram_codes(data, places, gram)


def shared_codes(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The codes that stand in several rows, ascending. `rows` is ascending."""
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], rows[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.empty(0, np.int64)
    last = np.append(first[1:], len(codes)) - 1
    return codes[first[rows[first] != rows[last]]]


def repeated_fragments(texts: DataFrame, length: int, gram: int, block_bytes: int) -> DataFrame:
    """The fragments under grams that several texts hold: name, doc_id, version, start.

    `name` is a digest of the fragment. One row of each block's equal fragments
    also has gram, piece (the fragment), and the block's first and last doc_id with it.
    `texts` has doc_id, version and body.
    """
    size = texts.agg(F.sum(F.length("body"))).first()[0] or 0
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "version"), F.lit(size // block_bytes + 1)).cast("int"))

    def cut(bodies: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for parts, of, begin in text_blocks(bodies, length):
            part, start, size, code = block_fragments(parts, length, gram)
            yield np.array(of)[part], np.array(begin)[part] + start, size, code

    def list_grams(table: pa.Table) -> pa.Table:
        codes = np.unique(np.concatenate([np.empty(0, np.int64), *(code for *_, code in cut(table["body"].to_pylist()))]))
        return pa.table({"block": np.full(len(codes), table["block"][0].as_py(), np.int32), "gram": codes})

    def name_pieces(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, versions, bodies = table["doc_id"].to_numpy(), table["version"].to_numpy(), table["body"].to_pylist()
        row, start, size, code = (np.concatenate(x) for x in zip((np.empty(0, np.int64),) * 4, *cut(bodies)))
        held = np.flatnonzero(np.isin(code, np.union1d(shared_codes(code, row), elsewhere["gram"].to_numpy())))
        row, start, size, code = row[held], start[held], size[held], code[held]
        pieces = pa.array([bodies[i][a:a + n] for i, a, n in zip(row.tolist(), start.tolist(), size.tolist())], pa.binary()).dictionary_encode()
        of, different = pieces.indices.to_numpy(), pieces.dictionary
        names = pa.array([md5(p).digest()[:NAME_BYTES] for p in different.to_pylist()], pa.binary())
        # rows are in the order of ids, so that the first row of a fragment has the smallest and the last row the largest
        first, at = np.unique(of, return_index=True)[1], np.arange(len(of))
        last = np.zeros(len(different), np.int64)
        np.maximum.at(last, of, at)
        once = np.ones(len(of), bool)
        once[first] = False
        return pa.table({"name": names.take(pieces.indices), "doc_id": ids[row], "version": versions[row], "start": start,
                         "gram": pa.array(code, mask=once), "piece": pc.if_else(pa.array(once), None, pieces.cast(pa.binary())),
                         "first": pa.array(ids[row], mask=once), "last": pa.array(ids[row[last[of]]], mask=once)})

    # a gram has one row for each block at most, so that frequent ones crowd no task
    grams = blocked.groupBy("block").applyInArrow(list_grams, "block int, gram long").repartition("gram")
    several = grams.groupBy("gram").agg(F.min("block").alias("x"), F.max("block").alias("y")).where("x != y")
    elsewhere = grams.join(several, "gram").select("block", "gram")  # an inner join, as both of its sides can read the same shuffle
    return stored(blocked.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        name_pieces, "name binary, doc_id long, version int, start long, gram long, piece binary, first long, last long"), "text-fragments", "zstd")


def sorted_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several unsigned keys, the first one first: keys become ranks, several of which fit into one number."""
    bits = max(1, len(keys[0]).bit_length())
    while len(keys) > 1:
        ranks = []
        for key in keys:
            order = np.argsort(key)
            rank = np.empty(len(key), np.uint64)
            rank[order] = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
            ranks.append(rank)
        keys = []
        for k in range(0, len(ranks), 64 // bits):
            keys.append(ranks[k])
            for rank in ranks[k + 1:k + 64 // bits]:
                keys[-1] = (keys[-1] << np.uint64(bits)) | rank
    return np.argsort(keys[0])


def suffix_array(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of at least `length` bytes in order: piece, start, common prefix with the suffix before, and the byte before.

    Common prefixes are counted up to the end of a piece. A suffix that begins its piece has a number of its own instead of a byte.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    width = -(-int(sizes.max()) // 8) * 8
    table = np.zeros((len(pieces), 2 * width), np.uint8)
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    row = np.repeat(np.arange(len(pieces)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[row, column] = flat
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    # eight bytes at a time as numbers that sort like text
    words = [np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(table, 8, axis=1)[piece, start + k]).view(">u8").ravel().astype(np.uint64)
             for k in range(0, width, 8)]
    order = sorted_order([*words, (sizes[piece] - start).astype(np.uint64)])
    piece, start = piece[order], start[order]
    common, same = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for word in words:
        apart = word[order[same]] ^ word[order[same - 1]]
        equal = apart == 0
        common[same] += 7 - np.searchsorted(BYTE_STEPS, apart, side="right") + equal
        same = same[equal]
    left = sizes[piece] - start
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    before = np.where(start > 0, table[piece, start - 1].astype(np.int64), -1 - np.arange(len(order)))
    return piece, start, common, before


def common_prefix_intervals(common: np.ndarray, length: int) -> np.ndarray:
    """(first, last, prefix) of all intervals of suffixes that share a longest prefix of at least `length` bytes."""
    found, stack = [], []
    near = np.flatnonzero(common >= length)
    last = -2
    for i, prefix in zip(near.tolist(), common[near].tolist()):
        if i != last + 1:  # the suffixes between share less: all open intervals end
            found += [(first, last, p) for first, p in stack]
            stack = []
        first = i - 1
        while stack and stack[-1][1] > prefix:
            first, p = stack.pop()
            found.append((first, last, p))
        if not stack or stack[-1][1] < prefix:
            stack.append((first, prefix))
        last = i
    found += [(first, last, p) for first, p in stack]
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All occurrences of all maximal repeats: group, piece, start and length."""
    piece, start, common, before = suffix_array(pieces, length)
    found = common_prefix_intervals(common, length)
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    found = found[changes[found[:, 1]] > changes[found[:, 0]]]
    sizes = found[:, 1] - found[:, 0] + 1
    group = np.repeat(np.arange(len(found)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + found[group, 0]
    return group, piece[at], start[at], found[group, 2]


def known_spans(pieces: list[bytes], first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, from, to): what repeats in a document before the piece's first one."""
    group, piece, start, size = maximal_repeats(pieces, length)
    earliest = np.full(int(group.max()) + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, first[piece])
    late = first[piece] > earliest[group]
    piece, start, size = piece[late], start[late], size[late]
    width = max(map(len, pieces)) + 2
    cover = np.zeros(len(pieces) * width, np.int32)
    np.add.at(cover, piece * width + start + 1, 1)
    np.add.at(cover, piece * width + start + size + 1, -1)
    edge = np.flatnonzero(np.diff((np.cumsum(cover) > 0).astype(np.int8)))  # every piece begins and ends uncovered
    begin, end = edge[::2], edge[1::2]
    return begin // width, begin % width, end % width


def known_in_single_strings(pieces: DataFrame, length: int) -> DataFrame:
    """name, from, to like `known_spans`, by grouping all strings of the pieces; for grams with too many pieces for one suffix array."""
    places = F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("from")
    strings = pieces.select("name", "first", "piece", places).withColumn("string", F.substring("piece", F.col("from") + 1, F.lit(length))).drop("piece")
    earliest = strings.groupBy("string").agg(F.min("first").alias("earliest"))
    return strings.join(earliest, "string").where("earliest < first").select("name", F.col("from").cast("long"), (F.col("from") + length).cast("long").alias("to"))


def repeated_spans(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM,
                   bucket_fragments: int = BUCKET_FRAGMENTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, version, start, end): bytes covered by a string of `length` bytes that also starts in a document with a smaller id.

    Spans may overlap. `version` is the hash of the text, which tells rows apart
    that share an id; they count as one document. Rows without an id neither
    repeat others nor are repeated. Null texts are empty. No other column is read.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.hash(F.col(text)).alias("version"), F.col(text).cast("binary").alias("body")).where(
        F.col("doc_id").isNotNull() & (F.length("body") >= length))
    found = repeated_fragments(texts, length, gram, block_bytes)
    pieces = stored(found.where("piece is not null").groupBy("gram", "piece").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                    .withColumn("name", F.substring(F.unhex(F.md5("piece")), 1, NAME_BYTES)), "different-fragments", "zstd")
    crowded = stored(pieces.groupBy("gram").count().where(F.col("count") > bucket_fragments).select("gram"), "crowded-grams")
    buckets = pieces.count() // bucket_fragments + 1

    def search(table: pa.Table) -> pa.Table:
        piece, begin, end = known_spans(table["piece"].to_pylist(), table["first"].to_numpy(), length)
        return pa.table({"name": table["name"].combine_chunks().take(pa.array(piece)), "from": begin, "to": end})

    # strings with one gram meet only each other: a gram with a single fragment needs no search
    shared = pieces.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    # in its first document a fragment repeats where others hold its strings earlier, in later documents it repeats as a whole
    known = stored(pieces.join(shared, "gram", "left_semi").join(crowded, "gram", "left_anti").select(F.pmod(F.xxhash64("gram"), F.lit(buckets)).alias("bucket"), "name", "piece", "first")
                   .groupBy("bucket").applyInArrow(search, "name binary, `from` long, `to` long")
                   .union(known_in_single_strings(pieces.join(crowded, "gram", "left_semi"), length)), "repeats-in-fragments", "zstd")
    early = known.groupBy("name").agg(F.collect_list(F.struct("from", "to")).alias("early"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to")))
    # only the length of a fragment travels from here on
    sized = pieces.select("name", "first", "last", F.length("piece").cast("long").alias("size"))
    spans = stored(sized.join(early, "name", "left").where("last > first or early is not null").select("name", "first", "early", whole.alias("whole")), "known-fragments")
    places = found.select("name", "doc_id", "version", "start").join(spans, "name")
    span = F.explode(F.when(F.col("doc_id") > F.col("first"), F.col("whole")).otherwise(F.col("early"))).alias("span")
    return stored(places.select("doc_id", "version", "start", span).select(
        "doc_id", "version", (F.col("start") + F.col("span.from")).alias("start"), (F.col("start") + F.col("span.to")).alias("end")), "repeated-spans", "zstd")


def without_repeated_strings(docs: DataFrame, spans: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (binary: the bytes that stay).

    `spans` comes from `repeated_spans`. What stays may be cut within a character.
    """
    cuts = spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.hash(F.col(text)).alias("version"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "body")):
            removed, runs, kept = [], [], []
            starts, bodies = part["cuts"], part["body"].to_pylist()
            bounds, flat = starts.offsets.to_numpy(), starts.values
            begin, end = flat.field("start").to_numpy(), flat.field("end").to_numpy()
            for i, body in enumerate(bodies):
                a, b = begin[bounds[i]:bounds[i + 1]], end[bounds[i]:bounds[i + 1]]
                if len(a):
                    reach = np.maximum.accumulate(b)
                    new = np.flatnonzero(np.r_[True, a[1:] > reach[:-1]])  # spans that touch make one run
                    a, b = a[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]
                removed.append(int((b - a).sum()))
                runs.append(len(a))
                kept.append(b"".join(body[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(body)])) if len(a) else body)
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_bytes": pa.array([len(b) for b in bodies], pa.int64()),
                                              "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return rows.join(cuts, ["doc_id", "version"], "left").withColumn("cuts", F.coalesce("cuts", none)).select("doc_id", "body", "cuts").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
