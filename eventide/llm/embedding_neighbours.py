"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours found so far. The first
lists come from small cells that random hyperplanes cut out. Then, round by
round, all vectors that stand on one list, or have it in theirs, are compared
with each other: a neighbour's neighbour is likely a neighbour. The search begins
again with other hyperplanes until that adds no vector to a group and joins no
groups. Where a group grew, vectors whose list is full of links (neighbours of
at least the wanted cosine) get a longer one.

Links are then counted exactly within the groups that they form. Where all
vectors of a group lie so close to its centre that any two of them must be
linked, counting needs no comparison; the others of a group are compared with
its members in blocks. A sample that holds enough linked vectors is compared
with all rows and gives the recall; while it is too low, the search goes on with
longer lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import small_or_shuffled, stored

COSINE = 0.9
NEIGHBOURS = 10
#: Vectors of a cell on average, and at most in one comparison.
CELL, CELL_MOST = 48, 256
TREES = 4
ROUNDS = 6
#: Linked vectors that the audit of the recall needs, vectors compared with all rows at once, and what the recall must reach.
AUDITED, AT_ONCE, RECALL = 200, 2048, 0.99
#: Lists travel in half precision; links are decided in double precision afterwards.
SLACK = 0.005


def unit_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """id and vector scaled to length 1, as bytes of doubles. Unusable vectors are left out."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for i, v in zip(batch["id"].to_pylist(), batch["v"].to_pylist()):
                x = np.array([math.nan if c is None else c for c in v or []], np.float64)
                top = np.abs(x).max(initial=0.0)
                if 0 < top < math.inf:
                    x = x / top
                    ids.append(i)
                    out.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "v": pa.array(out, pa.binary())})

    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v")).where("id is not null")
    return rows.mapInArrow(scale, "id long, v binary")


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Packed vectors as rows; all have the same length."""
    data = column.to_pylist()
    return np.frombuffer(b"".join(data), kind).reshape(len(data), -1)


def best_pairs(ids: np.ndarray, v: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of some vectors its `keep` nearest among them: (id, neighbour, cosine)."""
    close = v @ v.T
    close[ids[:, None] == ids[None, :]] = -2
    k = min(keep, len(ids) - 1)
    near = np.argpartition(-close, k - 1, axis=1)[:, :k] if k < len(ids) - 1 else np.argsort(-close, axis=1)[:, :k]
    row = np.repeat(np.arange(len(ids)), k)
    near = near.reshape(-1)
    good = close[row, near] > -2
    return ids[row[good]], ids[near[good]], close[row, near][good]


def compared(rows: DataFrame, keep: int) -> DataFrame:
    """Compare the vectors that share a `cell`, and keep each one's nearest. `block` spreads cells over tasks."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cell", "ascending"), ("id", "ascending")])
        ids, v = table["id"].to_numpy(), matrix(table["v"], np.float16).astype(np.float32)
        cell = table["cell"].to_numpy()
        ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
        found = [best_pairs(ids[a:b], v[a:b], keep) for a, b in zip(np.append(0, ends[:-1]), ends) if b - a > 1]
        a, b, c = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        order = np.lexsort((b, a, -c))
        a, b, c = a[order], b[order], c[order]
        _, once = np.unique(np.stack([a, b]), axis=1, return_index=True) if len(a) else (None, np.empty(0, np.int64))
        return pa.table({"a": a[once], "b": b[once], "c": c[once].astype(np.float32)})

    return rows.groupBy("block").applyInArrow(compare, "a long, b long, c float")


def first_lists(small: DataFrame, size: int, dims: int, keep: int, salt: int) -> DataFrame:
    """Neighbours within the cells of a few random trees."""
    depth = max(0, round(math.log2(max(1, size / CELL))))
    planes = np.random.default_rng(salt).standard_normal((TREES, depth, dims)).astype(np.float32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch["v"], np.float16).astype(np.float32)
                for t in range(TREES):
                    code = ((v @ planes[t].T > 0) << np.arange(depth)).sum(1) if depth else np.zeros(len(v), np.int64)
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([t] * len(v), pa.int32()), "code": code.astype(np.int64), "id": batch["id"], "v": batch["v"]})

    placed = small.mapInArrow(place, "tree int, code long, id long, v binary")
    # a crowded cell is dealt into parts of bounded size
    parts = placed.groupBy("tree", "code").agg(F.ceil(F.count(F.lit(1)) / CELL_MOST).alias("parts"))
    cell = F.xxhash64("tree", "code", F.pmod(F.xxhash64("id", "tree"), "parts"))
    return compared(blocks(placed.join(parts, ["tree", "code"]).select(cell.alias("cell"), "id", "v"), size * TREES), keep)


def blocks(rows: DataFrame, count: int) -> DataFrame:
    return rows.withColumn("block", F.pmod(F.xxhash64("cell"), F.lit(max(1, count // 50_000))))


def trimmed(found: DataFrame, room: DataFrame | None, keep: int) -> DataFrame:
    """The nearest of each vector: as many as its list has room for."""
    best = found.groupBy("a", "b").agg(F.max("c").alias("c"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("c"), "b"))
    if room is None:
        return best.withColumn("n", place).where(F.col("n") <= keep).drop("n")
    most = F.coalesce("room", F.lit(keep))
    return best.join(room, "a", "left").withColumn("n", place).where(F.col("n") <= most).select("a", "b", "c")


def descend(lists: DataFrame, small: DataFrame, size: int, room: DataFrame | None, keep: int) -> DataFrame:
    """Refine the lists through neighbours of neighbours until few of them change."""
    for _ in range(ROUNDS):
        back = trimmed(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "c"), room, keep)
        around = lists.select(F.col("a").alias("cell"), F.col("b").alias("id")).union(back.select("a", "b")).union(small.select("id", "id")).distinct()
        found = compared(blocks(around.join(small, "id"), size * 2 * keep), keep)
        after = stored(trimmed(lists.union(found), room, keep), "neighbours")
        changed = after.join(lists, ["a", "b"], "left_anti").count()
        lists = after
        if changed < 0.01 * size:
            break
    return lists


def exact_links(lists: DataFrame, units: DataFrame, cosine: float) -> DataFrame:
    """Pairs of the lists with at least the wanted cosine in double precision."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                good = np.einsum("ij,ij->i", matrix(batch["x"]), matrix(batch["y"])) >= cosine
                yield batch.select(["a", "b"]).filter(pa.array(good))

    pairs = lists.where(F.col("c") >= cosine - SLACK).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    x, y = (units.select(F.col("id").alias(k), F.col("v").alias(n)) for k, n in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").mapInArrow(keep, "a long, b long") if pairs.columns == ["a", "b"] else pairs


def count_links(groups: DataFrame, units: DataFrame, cosine: float) -> DataFrame:
    """(id, n): links of each member of the groups (id, component), exactly."""
    near = math.sqrt((1 + cosine) / 2) + 1e-9  # two vectors within this cosine of a third are linked
    members = stored(groups.join(units, "id"), "group-members")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch["v"])
                ids, at = np.unique(batch["component"].to_numpy(), return_inverse=True)
                total = np.zeros((len(ids), v.shape[1]))
                np.add.at(total, at, v)
                yield pa.RecordBatch.from_pydict({"component": ids, "total": pa.array(list(total), pa.list_(pa.float64()))})

    def centre(table: pa.Table) -> pa.Table:
        total = np.array(table["total"].to_pylist()).sum(0)
        return pa.table({"component": table["component"][:1], "centre": pa.array([(total / max(1e-300, np.sqrt(total @ total))).tobytes()], pa.binary())})

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                inner = np.einsum("ij,ij->i", matrix(batch["v"]), matrix(batch["centre"])) >= near
                yield pa.RecordBatch.from_arrays([batch["id"], batch["component"], batch["v"], pa.array(inner)], ["id", "component", "v", "inner"])

    # a task sends one sum for each group it has seen
    centres = members.mapInArrow(add, "component long, total array<double>").groupBy("component").applyInArrow(centre, "component long, centre binary")
    sorted_out = stored(members.join(centres, "component").mapInArrow(sort_out, "id long, component long, v binary, inner boolean"), "sorted-members")
    inner = sorted_out.where("inner").groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    certain = sorted_out.where("inner").join(inner, "component").select("id", (F.col("size") - 1).alias("n"))
    outer = sorted_out.where("not inner").select("component", F.struct("id", "v").alias("o"), F.pmod(F.xxhash64("id"), F.lit(1 << 20)).alias("h"))
    sizes = outer.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / 512).alias("parts"))
    packed = outer.join(sizes, "component").groupBy("component", F.pmod("h", "parts").alias("part")).agg(F.collect_list("o").alias("outer"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, v, inside, others in zip(*(batch[c].to_pylist() for c in ("id", "v", "inner", "outer"))):
                ids = np.array([o["id"] for o in others])
                linked = (np.frombuffer(b"".join(o["v"] for o in others)).reshape(len(ids), -1) @ np.frombuffer(v) >= cosine) & (ids != i)
                gained = ids[linked] if inside else ids[:0]  # the outer ones count their links with inner ones too
                yield pa.RecordBatch.from_pydict({"id": np.append(gained, i), "n": np.append(np.ones(len(gained), np.int64), linked.sum())})

    rest = sorted_out.join(packed, "component").select("id", "v", "inner", "outer").mapInArrow(compare, "id long, n long")
    return certain.union(rest).groupBy("id").agg(F.sum("n").alias("n"))


def audited_recall(counts: DataFrame, units: DataFrame, cosine: float, audited: int = AUDITED) -> float:
    """Share of its links that `counts` has for a linked vector on average, against a comparison with all rows.

    The sample grows until it holds `audited` linked vectors or is the whole
    table. Each vector weighs the same, so that large groups do not outweigh pairs.
    """
    parts = -(-units.count() // AT_ONCE)
    linked, shares = 0, 0.0
    for part in range(parts):
        sample = units.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        if sample.num_rows == 0:
            continue
        ids, v = sample["id"].to_numpy(), matrix(sample["v"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            true = np.zeros(len(ids), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, AT_ONCE):
                    rows = batch.slice(at, AT_ONCE)
                    true += ((matrix(rows["v"]) @ v.T >= cosine) & (rows["id"].to_numpy()[:, None] != ids[None, :])).sum(0)
            yield pa.RecordBatch.from_pydict({"id": ids[true > 0], "true": true[true > 0]})

        true = units.mapInArrow(compare, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
        got = true.join(counts, "id", "left").agg(F.count(F.lit(1)), F.sum(F.least("true", F.coalesce("n", F.lit(0))) / F.col("true"))).first()
        linked, shares = linked + got[0], shares + (got[1] or 0.0)
        if linked >= audited:
            break
    return shares / linked if linked else 1.0


def linked_embeddings(vectors: DataFrame, *, cosine: float = COSINE, neighbours: int = NEIGHBOURS, vec_id: str = "vec_id", embedding: str = "embedding",
                      report: Callable[[dict], None] = lambda found: None) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing. Ids must be distinct and vectors of one length; rows
    without an id are left out. `report` gets the audited recall of each search.
    """
    units = stored(unit_vectors(vectors, vec_id, embedding), "unit-vectors")
    size = units.count()
    every = vectors.select(F.col(vec_id).cast("long").alias("id")).where("id is not null")
    if size == 0:
        return every.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    dims = len(units.first().v) // 8

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"id": batch["id"], "v": pa.array([x.tobytes() for x in matrix(batch["v"]).astype(np.float16)], pa.binary())})

    small = stored(units.mapInArrow(halve, "id long, v binary"), "small-vectors")
    lists, groups, sizes, room, keep, salt = None, None, None, None, neighbours, 1
    while True:
        fresh = first_lists(small, size, dims, keep, salt)
        lists = descend(stored(trimmed(fresh if lists is None else lists.union(fresh), room, keep), "neighbours"), small, size, room, keep)
        salt += 1
        links = exact_links(lists, units, cosine)
        # what was connected stays so, also where closer neighbours have taken a link's place
        groups = stored(connected_components(links if groups is None else links.union(groups)), "groups")
        before, sizes = sizes, stored(groups.groupBy("component").count(), "group-sizes")
        grown = stored(sizes if before is None else sizes.join(before, ["component", "count"], "left_anti"), "grown-groups")
        if not grown.isEmpty():
            # full lists may hide links to other groups: let them grow
            full = lists.groupBy("a").agg(F.min("c").alias("c"), F.count(F.lit(1)).alias("n")).where((F.col("c") >= cosine) & (F.col("n") >= keep))
            members = groups.join(small_or_shuffled(grown), "component", "left_semi").select(F.col("id").alias("a"))
            room = stored(full.join(members, "a", "left_semi").select("a", (F.col("n") * 2).cast("int").alias("room")), "longer-lists")
            continue
        counts = stored(count_links(groups, units, cosine), "link-counts")
        recall = audited_recall(counts, units, cosine)
        report({"neighbours": keep, "recall": recall})
        if recall >= RECALL or keep >= size:
            break
        keep, room = keep * 2, None
    component = F.coalesce("component", F.col("id"))
    return every.join(groups, "id", "left").join(counts, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
