"""Embedding near-duplicates: exact threshold links by dual traversal of cover trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.components import connected_components
from tabulo.llm.stages import stored
from tabulo.session import ship_package

COSINE = 0.95
BLOCK_VECTORS = 4096
MAX_CELLS = 4096
SHELF_COMPONENTS = 2**22  # 65,536 vectors of 64 dimensions
LEAST_SHELVES = 8
RADII = (1.0, 0.5, 0.25, 0.125)

_SLACK = 1e-4  # more than rounding can move a single-precision distance


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link all pairs of ``vectors(vec_id, embedding)`` whose cosine is at least ``cosine``.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (whether it is that one).

    * Equal vectors are compared once and counted with their number.
    * About 4,096 centres at most, drawn from the table, split the space into cells; larger cells
      are split into blocks of about 4,096 vectors. A vector visits the blocks of another
      cell only if its distance to that centre is within the cell's covering radius plus
      the link distance, so no link is lost whatever the centres.
    * Each block is a tree of nested nets with radii halving from 1 to 1/8. Neighbouring blocks stand on
      one shelf, and a task takes two shelves, so a vector is sent once per shelf, not once per block.
      Tasks walk down the trees of both together, drop node pairs that the covering radii keep apart,
      take pairs that lie within reach as a whole, and compare the rest in double precision.

    Only counts and one edge per linked vector leave a task. Where nothing can be pruned, as for unrelated
    vectors of many dimensions, all their nodes are compared, by matrix products: that work is quadratic.

    Vectors that are NULL, empty, zero, or hold NULL, NaN or infinite components link with nothing,
    nor do vectors of different lengths with each other. Rows with a NULL ``vec_id`` take part and are
    kept only if no member of their component has an id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.expr("size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf')) "
                    "AND exists(embedding, x -> x <> 0)")
    rows = stored(vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
                  .withColumn("vec_key", F.md5(F.col("embedding").cast("string"))), "vectors")
    distinct = stored(rows.where("vec_key IS NOT NULL").groupBy("vec_key").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("weight")), "distinct-vectors")
    found = stored(_compare(distinct, math.sqrt(max(0.0, 2 - 2 * cosine)), cosine), "vector-links")
    links = stored(found.groupBy("vec_key").agg((F.sum("links") - 1).alias("n_links")), "link-counts")
    edges = found.select(F.col("vec_key").alias("a"), F.col("near_key").alias("b")).where("a <> b")
    labels = stored(connected_components(edges).withColumnRenamed("node", "vec_key"), "vector-labels")
    linked = stored(rows.select("vec_id", "vec_key").where("vec_key IS NOT NULL").join(links, "vec_key").join(labels, "vec_key", "left")
                    .withColumn("label", F.coalesce("label", "vec_key")), "labelled-vectors")
    smallest = stored(linked.groupBy("label").agg(F.min("vec_id").alias("component_id")), "smallest-ids")
    alone = rows.where("vec_key IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.join(smallest, "label").select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compare(distinct: DataFrame, reach: float, cosine: float) -> DataFrame:
    """Per pair of shelves and vector: the number of vectors linked, and one of its cluster."""
    parts = []
    for size in [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]:
        same = distinct.where(F.size("embedding") == size)
        centres = _unit(_centres(same))
        placed = stored(same.mapInArrow(_nearest(centres), "vec_key string, weight bigint, unit array<double>, cell int, away double"), "cells")
        stats = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
        radii = np.array([stats[c]["radius"] if c in stats else -np.inf for c in range(len(centres))])
        blocks = np.array([-(-stats[c]["n"] // BLOCK_VECTORS) if c in stats else 0 for c in range(len(centres))])
        first = np.concatenate([[0], np.cumsum(blocks)])
        shelves = _shelves(np.array([stats[c]["n"] if c in stats else 0 for c in range(len(centres))]), blocks, size)
        count = F.element_at(F.lit(blocks.tolist()), F.col("cell") + 1)
        block = F.element_at(F.lit(first.tolist()), F.col("cell") + 1) + F.pmod(F.xxhash64("vec_key"), count)
        trees = placed.withColumn("block", block.cast("int")).groupBy("block").applyInArrow(
            _tree(centres, radii, first, shelves, reach), "vec_key string, weight bigint, unit array<double>, shelf int, path array<int>, visits array<int>")
        pairs = stored(trees, "trees").withColumn("other", F.explode("visits")).select(
            F.least("shelf", "other").alias("low"), F.greatest("shelf", "other").alias("high"), "shelf", "vec_key", "weight", "unit", "path")
        parts.append(pairs.groupBy("low", "high").applyInArrow(_dual_walk(reach, cosine), "vec_key string, links bigint, near_key string"))
    if not parts:
        return distinct.select("vec_key", F.col("weight").alias("links"), F.col("vec_key").alias("near_key"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _shelves(rows: np.ndarray, blocks: np.ndarray, dimensions: int) -> np.ndarray:
    """The shelf of each block, given the rows and blocks of each cell. Shelves hold a bounded number of components, and are
    several also for small tables, so that their pairs keep many tasks busy."""
    each = np.repeat(rows / np.maximum(blocks, 1), blocks)
    most = max(BLOCK_VECTORS, min(SHELF_COMPONENTS // dimensions, -(-int(rows.sum()) // LEAST_SHELVES)))
    return np.unique((np.cumsum(each) - each) // most, return_inverse=True)[1]


def _centres(vectors: DataFrame) -> np.ndarray:
    """About one vector in ``BLOCK_VECTORS``, or ``MAX_CELLS`` of them, picked by hash without an order: no more reach the Spark driver."""
    count = vectors.count()
    share = min(MAX_CELLS, -(-count // BLOCK_VECTORS)) / count
    picked = vectors.where(F.xxhash64("vec_key") <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))) if share < 1 else vectors
    rows = picked.select("embedding").collect() or vectors.select("embedding").limit(1).collect()
    return np.array([r[0] for r in rows])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _nearest(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put each vector into the cell of its nearest centre."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                rows = batch.slice(start, 2048)
                unit = _unit(_matrix(rows.column("embedding"), rows.num_rows))
                away = _distances(unit, centres)
                cell = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_key"), rows.column("weight"), _lists(unit), pa.array(cell, pa.int32()),
                     pa.array(away[np.arange(len(cell)), cell])], ["vec_key", "weight", "unit", "cell", "away"])
    return place


def _tree(centres: np.ndarray, radii: np.ndarray, first: np.ndarray, shelves: np.ndarray, reach: float) -> Callable[[pa.Table], pa.Table]:
    """Give each vector of a block its path (the block, then its node at every level), and the shelves it has to visit."""
    starts = np.flatnonzero(np.diff(shelves, prepend=-1))

    def build(table: pa.Table) -> pa.Table:
        unit, block = _matrix(table["unit"], table.num_rows), table["block"][0].as_py()
        near = _distances(unit, centres) <= radii + reach + _SLACK
        near[:, np.searchsorted(first, block, side="right") - 1] = True
        visits = np.logical_or.reduceat(near[:, np.repeat(np.arange(len(centres)), np.diff(first))], starts, axis=1)
        ends = np.concatenate([[0], np.cumsum(visits.sum(axis=1))]).astype(np.int32)
        return pa.table({"vec_key": table["vec_key"], "weight": table["weight"], "unit": table["unit"],
                         "shelf": pa.array(np.full(len(unit), shelves[block], dtype=np.int32)),
                         "path": _lists(np.insert(_nested_nets(unit), 0, block, axis=1)),
                         "visits": pa.ListArray.from_arrays(ends, np.nonzero(visits)[1].astype(np.int32))})
    return build


def _nested_nets(unit: np.ndarray) -> np.ndarray:
    """The node (by the row of its centre) that each vector belongs to at each level of ``RADII``."""
    single = unit.astype(np.float32)
    centres, owners = np.zeros(0, dtype=np.int64), []
    for radius in RADII:
        centres, owner = _net(single, centres, 1 - radius * radius / 2)
        owners.append(owner)
    path = [owners[-1]]
    for owner in owners[-2::-1]:
        path.insert(0, owner[path[0]])
    return np.stack(path, axis=1).astype(np.int32)


def _net(unit: np.ndarray, centres: np.ndarray, cosine: float, chunk: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Extend ``centres`` until every vector has one within the radius; also each vector's centre."""
    owner = np.full(len(unit), -1, dtype=np.int64)
    owner[centres] = centres
    centres = list(centres)
    for start in range(0, len(unit), chunk):
        rows = np.arange(start, min(start + chunk, len(unit)))
        rows = rows[owner[rows] < 0]
        if centres and len(rows):
            close = unit[rows] @ unit[centres].T
            best = close.argmax(axis=1)
            covered = close[np.arange(len(rows)), best] >= cosine
            owner[rows[covered]] = np.array(centres)[best[covered]]
            rows = rows[~covered]
        within = unit[rows] @ unit[rows].T >= cosine
        for i, row in enumerate(rows):
            if owner[row] < 0:
                centres.append(row)
                free = rows[within[i] & (owner[rows] < 0)]
                owner[free] = row
                owner[row] = row
    return np.array(centres, dtype=np.int64), owner


@dataclass
class _Level:
    """Nodes of one level as ranges of sorted rows; a node's first row is its centre."""

    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    children: np.ndarray  # node i has children[i] to children[i + 1] of the next level


def _levels(unit: np.ndarray, path: np.ndarray) -> list[_Level]:
    """The levels of the trees over rows sorted by ``path``; the last level is the rows themselves."""
    size = len(unit)
    changed = np.logical_or.accumulate(path[1:] != path[:-1], axis=1)[:, 1:]
    starts = [np.flatnonzero(np.concatenate([[True], new])) for new in changed.T] + [np.arange(size)]
    levels = []
    for depth, start in enumerate(starts):
        end = np.append(start[1:], size)
        centre = unit[np.repeat(start, end - start)]
        away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", unit, centre)))
        radius = np.maximum.reduceat(away, start) if depth < len(starts) - 1 else np.zeros(size)
        finer = starts[min(depth + 1, len(starts) - 1)]
        levels.append(_Level(start, end, radius, np.searchsorted(finer, np.append(start, size))))
    return levels


class _Side:
    """One shelf in a walk: sorted vectors, their trees, and what has been found for them."""

    def __init__(self, rows: np.ndarray, unit: np.ndarray, path: np.ndarray, weight: np.ndarray) -> None:
        order = np.lexsort(path[rows].T[::-1])
        self.rows = rows[order]
        self.unit = unit[self.rows]
        self.levels = _levels(self.unit, path[self.rows])
        self.before = np.concatenate([[0], np.cumsum(weight[self.rows])])
        self.change = np.zeros(len(rows) + 1, dtype=np.int64)

    def add(self, level: _Level, nodes: np.ndarray, other: _Side, other_level: _Level, other_nodes: np.ndarray) -> None:
        """Link every vector of ``nodes[i]`` with every vector of ``other_nodes[i]``."""
        gained = other.before[other_level.end[other_nodes]] - other.before[other_level.start[other_nodes]]
        np.add.at(self.change, level.start[nodes], gained)
        np.add.at(self.change, level.end[nodes], -gained)

    def glued(self, level: _Level, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges that join the vectors of each of ``nodes`` to its centre."""
        nodes = np.unique(nodes)
        sizes = level.end[nodes] - level.start[nodes]
        return self.rows[_ranges(level.start[nodes], sizes)], self.rows[np.repeat(level.start[nodes], sizes)]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(sizes) else starts


def _child_pairs(a: _Level, x: np.ndarray, b: _Level, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of ``x[i]`` with a child of ``y[i]``."""
    wide, high = a.children[x + 1] - a.children[x], b.children[y + 1] - b.children[y]
    rows = _ranges(a.children[x], wide)
    high_of_row, first_of_row = np.repeat(high, wide), np.repeat(b.children[y], wide)
    return np.repeat(rows, high_of_row), _ranges(first_of_row, high_of_row)


def _join(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Merge the clusters of ``u[i]`` and ``v[i]``; each cluster is labelled with its smallest row."""
    while len(u):
        x, y = label[u], label[v]
        apart = x != y
        u, v, x, y = u[apart], v[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _dual_walk(reach: float, cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Count the links between two shelves (or within one) and join linked vectors into clusters."""
    def walk(table: pa.Table) -> pa.Table:
        size, shelf = table.num_rows, table["shelf"].to_numpy()
        unit, path = _matrix(table["unit"], size), _matrix(table["path"], size)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        label, links = np.arange(size), np.zeros(size, dtype=np.int64)
        if low == high or len(np.unique(shelf)) == 2:
            a, b = (_Side(np.flatnonzero(shelf == side), unit, path, table["weight"].to_numpy()) for side in (low, high))
            _walk_down(a, b, low != high, reach, cosine, label)
            for side in (a, b):
                links[side.rows] += np.cumsum(side.change)[:-1]
        out = pa.array(np.flatnonzero((links > 0) | (label != np.arange(size))))
        keys = table["vec_key"].combine_chunks()
        return pa.table({"vec_key": keys.take(out), "links": pa.array(links).take(out), "near_key": keys.take(pa.array(label).take(out))})
    return walk


def _walk_down(a: _Side, b: _Side, both: bool, reach: float, cosine: float, label: np.ndarray, step: int = 50_000) -> None:
    """Link what lies within reach, depth first, so that few pairs wait at a time."""
    def visit(depth: int, x: np.ndarray, y: np.ndarray) -> None:
        of_a, of_b = a.levels[depth], b.levels[depth]
        for i, j in ((x[at:at + step], y[at:at + step]) for at in range(0, len(x), step)):
            close = np.einsum("ij,ij->i", a.unit[of_a.start[i]], b.unit[of_b.start[j]])
            if depth == len(a.levels) - 1:
                whole, part = close >= cosine, np.zeros(len(i), dtype=bool)
            else:
                away, spread = np.sqrt(np.maximum(0, 2 - 2 * close)), of_a.radius[i] + of_b.radius[j]
                whole = away + spread <= reach - _SLACK
                part = ~whole & (away - spread <= reach + _SLACK)
            p, q = i[part], j[part]
            i, j = i[whole], j[whole]
            a.add(of_a, i, b, of_b, j)
            if both:
                b.add(of_b, j, a, of_a, i)
            _join(label, a.rows[of_a.start[i]], b.rows[of_b.start[j]])
            _join(label, *a.glued(of_a, i))
            _join(label, *b.glued(of_b, j))
            if len(p):
                below = np.cumsum((of_a.children[p + 1] - of_a.children[p]) * (of_b.children[q + 1] - of_b.children[q]))
                cuts = np.unique(np.searchsorted(below, np.arange(20 * step, below[-1], 20 * step)))
                for some, others in zip(np.split(p, cuts), np.split(q, cuts), strict=True):
                    visit(depth + 1, *_child_pairs(of_a, some, of_b, others))

    # Where coarse nodes hold few vectors each, they are hardly fewer than finer ones and keep less apart.
    pairs = [len(of_a.start) * len(of_b.start) for of_a, of_b in zip(a.levels, b.levels, strict=True)]
    top = max(depth for depth, count in enumerate(pairs) if count <= 4 * pairs[0])
    for x, y in _near_nodes(a, b, top, reach, step):
        visit(top, x, y)


def _near_nodes(a: _Side, b: _Side, depth: int, reach: float, enough: int, tile: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of nodes of one level that may hold links, in portions. Nodes are taken by radius, so that one bound fits a tile of them."""
    (x, far_x, unit_x), (y, far_y, unit_y) = (
        (order, level.radius[order], side.unit[level.start[order]].astype(np.float32))
        for side in (a, b) for level in (side.levels[depth],) for order in (np.argsort(level.radius),))
    found, count = [], 0
    for i in range(0, len(x), tile):
        for j in range(0, len(y), tile):
            bound = far_x[i:i + tile][-1] + far_y[j:j + tile][-1] + reach + 0.001
            close = unit_x[i:i + tile] @ unit_y[j:j + tile].T
            row, column = np.divmod(np.flatnonzero(close >= (1 - bound * bound / 2 if bound < 2 else -np.inf)), close.shape[1])
            near = np.sqrt(np.maximum(0, 2 - 2 * close[row, column])) <= far_x[i + row] + far_y[j + column] + (reach + 0.001)
            row, column = row[near], column[near]
            if len(row):
                found.append((x[i + row], y[j + column]))
                count += len(row)
            if count >= enough:
                yield tuple(np.concatenate(part) for part in zip(*found, strict=True))
                found, count = [], 0
    if found:
        yield tuple(np.concatenate(part) for part in zip(*found, strict=True))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links of every embedding at a cosine of 0.95 or more."""
    return linked_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
