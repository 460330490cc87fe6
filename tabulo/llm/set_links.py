"""Links between sets of shingles whose Jaccard similarity reaches the threshold, confirmed on full sets.

A task compares one or two blocks of sets. Its rows are ``(task, low, high, own, set_key, shingles)``: ``own``
is the block of a set, and blocks ``low`` and ``high`` are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.llm.components import connected_components
from tabulo.llm.stages import growing, stored
from tabulo.llm.textarrays import mix

SIMILARITY_PERCENT = 75
BLOCK_DOCS = 256
BLOCK_SHINGLES = 250_000
COPIES_BEFORE_SPLIT = 16  # splitting parts costs about as much as comparing each set with this many blocks


def blocks_needed(sets: Column, shingles: Column) -> Column:
    """Into how many blocks so many sets with so many shingles are cut."""
    return F.greatest(F.ceil(sets / BLOCK_DOCS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def link_tasks(rows: DataFrame) -> DataFrame:
    """Compare the sets of every task; edges ``(a, b)`` that span the linked sets."""
    return rows.groupBy("task", "low", "high").applyInArrow(_link_blocks, "a binary, b binary")


def links_in_large_groups(sets: DataFrame, full: DataFrame) -> DataFrame:
    """Edges that span the linked sets of groups too large for one task.

    ``sets`` has ``(set_key, group, n_shingles, bands)``, ``full`` the ``shingles`` of each set as bytes.

    1. Each set is compared with the member that it shares most buckets with. A family of near-copies,
       however large, mostly becomes one cluster here, at one comparison a set: a linked set belongs to its
       centre's centre, if that is linked, or else to its centre.
    2. Groups with several clusters are split. Two linked sets always share one of the rarest quarter of
       their shingles (prefix filter), so sets that share none with another cluster are done, and the rest
       falls apart into parts. Passages that all pages of a site carry are not rare and hold nothing together.
       This is repeated as long as it halves the work; where few blocks meet, it is left out.
    3. What is left is compared block by block, but never the largest cluster of a part with itself.
    """
    full = full.select("set_key", "shingles")
    stars = stored(link_tasks(_with_shingles(_star_roles(sets), full)), "star-links")
    further = stars.select(F.col("a").alias("b"), F.col("b").alias("further"))
    clusters = growing(stars).join(growing(further), "b", "left").select(F.col("a").alias("set_key"), F.coalesce("further", "b").alias("label"))
    parts = stored(sets.select("set_key", "group", "n_shingles").join(growing(clusters), "set_key", "left").select(
        "set_key", "n_shingles", F.xxhash64("group").alias("part"), F.xxhash64(F.coalesce("label", "set_key")).alias("cluster")), "parts")
    before = None
    while True:
        parts = stored(_in_blocks(parts), "part-blocks")
        size, copies = parts.agg(F.sum("n_shingles"), F.sum(F.col("n_shingles") * _partners())).first()
        if size is None:
            return stars
        if copies <= COPIES_BEFORE_SPLIT * size or (before and 2 * copies > before):
            break
        before, parts = copies, stored(_split(parts, full), "parts")
    other = F.explode(F.sequence(F.when(F.col("own") < F.col("main"), F.col("main")).otherwise(0), F.col("blocks") - 1))
    roles = parts.withColumn("other", other).select(
        F.col("part").alias("task"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "set_key")
    return stars.unionByName(link_tasks(_with_shingles(roles, full)))


def _with_shingles(roles: DataFrame, full: DataFrame) -> DataFrame:
    return growing(full).join(growing(roles), "set_key")


def _star_roles(sets: DataFrame) -> DataFrame:
    """Tasks that compare each set with the centre it shares most buckets with; a popular centre gets several tasks.

    A bucket's centre is its member with the smallest hash, so that the buckets of one family agree on it.
    """
    members = sets.select("set_key", "n_shingles", F.xxhash64("set_key").alias("rank"), F.explode("bands").alias("bucket"))
    centres = stored(members.groupBy("bucket").agg(F.min_by("set_key", "rank").alias("centre"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "star-centres")
    shared = growing(members).join(growing(centres), "bucket").where("set_key <> centre").groupBy("set_key", "n_shingles", "centre").count()
    nearest = stored(shared.groupBy("set_key", "n_shingles").agg(
        F.max_by("centre", F.struct("count", F.negative(F.xxhash64("centre")))).alias("centre")), "nearest")
    tasks = stored(nearest.groupBy("centre").agg(blocks_needed(F.count("*"), F.sum("n_shingles")).alias("tasks")), "star-tasks")
    members = growing(nearest).join(growing(tasks), "centre").select(
        "set_key", "centre", F.pmod(F.xxhash64("set_key"), F.col("tasks")).cast("int").alias("turn"), F.lit(1).alias("own"))
    centres = tasks.select(F.col("centre").alias("set_key"), "centre", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("turn"),
                           F.lit(0).alias("own"))
    return members.unionByName(centres).select(F.xxhash64("centre", "turn").alias("task"), F.lit(0).alias("low"), F.lit(1).alias("high"),
                                               "own", "set_key")


def _in_blocks(parts: DataFrame) -> DataFrame:
    """Number the blocks of every part with several clusters; blocks below ``main`` hold its largest cluster."""
    clusters = parts.groupBy("part", "cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    sizes = clusters.groupBy("part").agg(F.max(F.struct("size", "n", "cluster")).alias("top"), F.sum("n").alias("n"),
                                         F.sum("size").alias("size"), F.count("*").alias("clusters")).where("clusters > 1")
    main = blocks_needed(F.col("top.n"), F.col("top.size"))
    rest = blocks_needed(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size"))
    sizes = stored(sizes.select("part", F.col("top.cluster").alias("largest"), main.alias("main"), (main + rest).alias("blocks")), "part-sizes")
    turn = F.xxhash64("set_key")
    own = F.when(F.col("cluster") == F.col("largest"), F.pmod(turn, F.col("main"))).otherwise(
        F.col("main") + F.pmod(turn, F.col("blocks") - F.col("main")))
    return growing(parts.select("set_key", "n_shingles", "part", "cluster")).join(growing(sizes), "part").withColumn(
        "own", own.cast("int")).drop("largest")


def _partners() -> Column:
    """With how many blocks a set is compared."""
    return F.when(F.col("own") < F.col("main"), F.col("blocks") - F.col("main")).otherwise(F.col("blocks"))


def _split(parts: DataFrame, full: DataFrame) -> DataFrame:
    """Split parts so that linked sets of different clusters stay together; sets that can't have such a link go."""
    parts = parts.withColumn("node", F.xxhash64("set_key"))
    rows = _with_shingles(parts.select("set_key", "node", "part", "cluster", "own", "blocks"), full)
    sample = rows.where(F.pmod(F.xxhash64(F.lit(1), "set_key"), F.col("blocks")) == 0)
    common = stored(sample.select("part", "blocks", "shingles").groupBy("part").applyInArrow(
        _common_shingles, "part bigint, blocks int, common binary, counts binary"), "common-shingles")
    common = common.select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own"), "common", "counts")
    rare = stored(rows.drop("blocks").groupBy("part", "own").cogroup(common.groupBy("part", "own")).applyInArrow(
        _rarest_shingles, "token bigint, node bigint, cluster bigint"), "rarest-shingles")
    shared = stored(rare.groupBy("token").agg(F.min("node").alias("first"), F.min("cluster").alias("low"), F.max("cluster").alias("high"))
                    .where("low <> high").select("token", "first"), "shared-shingles")
    labels = connected_components(growing(rare).join(growing(shared), "token").select(F.col("node").alias("a"), F.col("first").alias("b")))
    return growing(parts.select("set_key", "n_shingles", "cluster", "node")).join(growing(labels), "node").select(
        "set_key", "n_shingles", F.col("label").alias("part"), "cluster")


def _common_shingles(table: pa.Table) -> pa.Table:
    """Shingles that at least two sets of a part's sample hold, with their counts."""
    values, counts = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), dtype=np.uint64), return_counts=True)
    often = counts > 1
    return pa.table({"part": table["part"][:1], "blocks": table["blocks"][:1], "common": pa.array([values[often].tobytes()], pa.binary()),
                     "counts": pa.array([counts[often].astype(np.int32).tobytes()], pa.binary())})


def _rarest_shingles(sets: pa.Table, common: pa.Table) -> pa.Table:
    """The shingles of each set, rarest first, of which a linked set must share one."""
    columns = ["token", "node", "cluster"]
    if not len(sets):
        return pa.table({c: pa.array([], pa.int64()) for c in columns})
    shingles = [np.frombuffer(s, dtype=np.uint64) for s in sets["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in shingles], dtype=np.int64)
    owner, values = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(shingles)
    seen = np.zeros(len(values), dtype=np.int32)
    known = np.frombuffer(common["common"][0].as_py() if len(common) else b"", dtype=np.uint64)
    if len(known):
        place = np.minimum(np.searchsorted(known, values), len(known) - 1)
        seen = np.where(known[place] == values, np.frombuffer(common["counts"][0].as_py(), dtype=np.int32)[place], 0)
    order = np.lexsort((values, seen, owner))
    needed = -(-SIMILARITY_PERCENT * sizes // 100)
    rank = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = order[rank < np.repeat(sizes - needed + 1, sizes)]
    part = np.array([sets["part"][0].as_py()], dtype=np.int64).view(np.uint64)
    node, cluster = sets["node"].to_numpy(), sets["cluster"].to_numpy()
    return pa.table([mix(values[chosen] ^ mix(part)).view(np.int64), node[owner[chosen]], cluster[owner[chosen]]], names=columns)


def _link_blocks(table: pa.Table) -> pa.Table:
    """Link the sets of two blocks (or within one); returns each linked set with one of its cluster, of block ``low``."""
    table = table.take(pa.array(np.argsort(table["own"].to_numpy(), kind="stable")))
    own = table["own"].to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
    left = np.flatnonzero(own == table["low"][0].as_py())
    right = np.flatnonzero(own == table["high"][0].as_py())
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    shared = _intersections([sets[i] for i in left], [sets[i] for i in right])
    union = sizes[left][:, None] + sizes[right][None, :] - shared
    linked = 100 * shared >= SIMILARITY_PERCENT * union
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label.copy()
        if len(left) and len(right):
            label[left] = np.minimum(label[left], np.where(linked, label[right][None, :], len(sets)).min(axis=1))
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], len(sets)).min(axis=0))
    moved = np.flatnonzero(label != np.arange(len(sets)))
    keys = table["set_key"].combine_chunks()
    return pa.table({"a": keys.take(pa.array(moved)), "b": keys.take(pa.array(label[moved]))})


def _intersections(left: list[np.ndarray], right: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``, by products of membership matrices."""
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    if not left or not right:
        return total
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    if not len(common):
        return total
    cells = []
    for side, values in ((left, a), (right, b)):
        owner = np.repeat(np.arange(len(side)), [len(s) for s in side])
        place = np.minimum(np.searchsorted(common, values), len(common) - 1)
        hit = common[place] == values
        by = np.argsort(place[hit], kind="stable")
        cells.append((owner[hit][by], place[hit][by]))
    for start in range(0, len(common), columns):
        parts = []
        for (owner, place), side in zip(cells, (left, right), strict=True):
            lo, hi = np.searchsorted(place, [start, start + columns])
            matrix = np.zeros((len(side), min(columns, len(common) - start)), dtype=np.float32)
            matrix[owner[lo:hi], place[lo:hi] - start] = 1
            parts.append(matrix)
        total += (parts[0] @ parts[1].T).astype(np.int64)
    return total
