"""A Merkle manifest of documents: one root digest vouches for every row, and a short proof ties each row to it.

Rows are leaves, ordered by id within their source. Runs of up to 16 neighbours are digested together,
level by level, until one digest per source is left; these digests form one more tree, whose top is the root.
Levels are stored as node rows that name their parent, so a recursive query can climb from any leaf to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.llm.stages import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
TOP = "^"   # the tree over all sources; trees of sources are named "" (NULL) or "=" and the source

CLIMB = """
WITH RECURSIVE climb (node, run, folds, above, subroot, root) AS (
  SELECT id, id, folds, X'', CAST(NULL AS STRING), CAST(NULL AS STRING) FROM {runs}
  UNION ALL
  SELECT n.parent, c.run,
         CASE WHEN n.parent IS NULL THEN c.folds
              ELSE transform(c.folds, f -> unhex(sha2(lower(hex(concat(n.before, f, n.after))), 256))) END,
         concat(c.above, n.before, n.after),
         coalesce(c.subroot, CASE WHEN n.tops_source THEN n.hash END),
         CASE WHEN n.parent IS NULL THEN n.hash END
  FROM climb c JOIN {nodes} n ON c.node = n.id)
SELECT run AS id, folds, above, subroot, root FROM climb WHERE node IS NULL
"""


def row_digest(values: dict[str, Column]) -> Column:
    """SHA-256 of a row: per field its length in UTF-8 bytes, a colon and the value, or ``-`` for NULL."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(values[f]) for f in FIELDS]), 256)


def verified(docs: DataFrame, found: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row, as found later, against its root.

    ``found`` gives, by field, values over the columns of ``docs`` that were read back later; other fields are
    taken as unchanged. Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``: the row's
    digest, its source's, the root, the digest of its proof (all siblings on the way up), the root that follows
    from the row as found, and whether it is the true one.

    Every row of ``docs`` gives one row; columns besides the fields of a leaf don't matter. Rows with the same id
    (or none) are ordered by digest, so equal rows have equal digests but places, and proofs, of their own. No rows give no rows.
    """
    now = {f: F.col(f) for f in FIELDS}
    later = {**now, **(found or {})}
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = stored(docs.select("doc_id", tree.alias("tree"), row_digest(now).alias("leaf"), row_digest(later).alias("found")).withColumn("found", F.expr("nullif(found, leaf)")), "leaves")
    runs = stored(_leaf_runs(_numbered(leaves, ["doc_id", "leaf"])), "leaf-runs")
    return _climbed(runs, stored(_linked_nodes(runs), "nodes"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place from 0 within its ``tree``; a tree may hold most rows, as it is numbered in slices."""
    sliced = stored(rows.repartitionByRange("tree", *order).withColumn("slice", F.spark_partition_id()), "slices")
    sizes = sliced.groupBy("tree", "slice").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(_by("tree").orderBy("slice")) - F.col("size")
    place = F.row_number().over(_by("tree", "slice").orderBy(*order)) - 1
    return sliced.withColumn("place", place).join(sizes.select("tree", "slice", before.alias("before")), ["tree", "slice"]).select(
        *rows.columns, (F.col("place") + F.col("before")).alias("at"))


def _by(*columns: str):
    from pyspark.sql import Window
    return Window.partitionBy(*columns)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _node_id(tree: Column, level: int | Column, at: Column) -> Column:
    return F.concat_ws("/", F.lit(level) if isinstance(level, int) else level, at, tree)


def _leaf_runs(leaves: DataFrame) -> DataFrame:
    """Runs of neighbouring leaves with their digest, and per leaf the digest that follows from the row as found."""
    runs = leaves.groupBy("tree", F.expr(f"at div {RUN}").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "found"))).alias("leaves"))
    # A first run of one leaf is a tree of one leaf, which stands for itself.
    lone = (F.col("at") == 0) & (F.size("leaves") == 1)
    digests = F.col("leaves.leaf")

    def fold(leaf: Column, i: Column) -> Column:
        found = F.coalesce(leaf["found"], leaf["leaf"])
        return F.unhex(F.sha2(F.concat(_joined(F.slice(digests, 1, i)), found, _joined(F.slice(digests, i + 2, RUN))), 256))
    return runs.select("tree", "at", _node_id(F.col("tree"), 1, F.col("at")).alias("id"), "leaves",
                       F.when(lone, digests[0]).otherwise(F.sha2(_joined(digests), 256)).alias("hash"),
                       F.when(lone, F.transform("leaves", lambda leaf: F.unhex(F.coalesce(leaf["found"], leaf["leaf"])))).otherwise(F.transform("leaves", fold)).alias("folds"))


def _levels(first: DataFrame, level: int) -> DataFrame:
    """All nodes ``(tree, level, at, hash, before, after, last)`` from ``first(tree, at, hash)`` up.

    ``before`` and ``after`` are the digests of a node's siblings, in bytes; ``last`` marks the node that its tree ends in.
    """
    found, nodes = None, first.select("tree", "at", "hash")
    while True:
        runs = stored(nodes.groupBy("tree", F.expr(f"at div {RUN}").alias("up")).agg(
            F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("run")), "level")
        last = (F.col("up") == 0) & (F.size("run") == 1)
        hashes = F.col("run.hash")
        rows = runs.select("tree", last.alias("last"), F.inline(F.transform("run", lambda node, i: F.struct(
            node["at"].alias("at"), node["hash"].alias("hash"), F.unhex(_joined(F.slice(hashes, 1, i))).alias("before"),
            F.unhex(_joined(F.slice(hashes, i + 2, RUN))).alias("after"))))).withColumn("level", F.lit(level))
        found = rows if found is None else found.unionByName(rows)
        nodes = runs.where(~last).select("tree", F.col("up").alias("at"), F.sha2(_joined(hashes), 256).alias("hash"))
        if nodes.isEmpty():
            return found
        level += 1


def _linked_nodes(runs: DataFrame) -> DataFrame:
    """Every node above the leaves, up to the root, with the id of its parent (NULL for the root)."""
    within = _levels(runs, 1)
    tops = _numbered(within.where("last").select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), "hash"), ["of"])
    above = _levels(tops, 0)
    up = _node_id(F.col("tree"), F.col("level") + 1, F.expr(f"at div {RUN}"))
    # The last node of a source's tree is a leaf of the tree above: it has that leaf's siblings and parent.
    entries = above.where("level = 0").join(tops.select("at", "of"), "at").select(
        F.col("of").alias("tree"), F.when(~F.col("last"), up).alias("top_parent"), F.col("before").alias("top_before"), F.col("after").alias("top_after"))
    node = _node_id(F.col("tree"), F.col("level"), F.col("at")).alias("id")
    ends = within.where("last").join(entries, "tree").select(
        node, F.col("top_parent").alias("parent"), F.col("top_before").alias("before"), F.col("top_after").alias("after"), "hash", F.lit(True).alias("tops_source"))
    return within.where("NOT last").select(node, up.alias("parent"), "before", "after", "hash", F.lit(False).alias("tops_source")).unionByName(ends).unionByName(
        above.where("level > 0").select(node, F.when(~F.col("last"), up).alias("parent"), "before", "after", "hash", F.lit(False).alias("tops_source")))


def _climbed(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climb from all leaves to the root, one level a step. The leaves of a run share every sibling above it, so they
    climb in one row, each folding its own digest. Rows carry digests as bytes and leave the leaves behind until the end."""
    spark = runs.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")   # the climb has as many rows as the corpus asks for
    try:
        done = stored(spark.sql(CLIMB, runs=runs.select("id", "folds"), nodes=nodes), "climb")
    finally:
        spark.conf.set(limit, before)
    digests = F.col("leaves.leaf")

    def outcome(leaf: Column, i: Column) -> Column:
        siblings = F.concat(_joined(F.slice(digests, 1, i)), _joined(F.slice(digests, i + 2, RUN)), _hex(F.col("above")))
        return F.struct(leaf["doc_id"].alias("doc_id"), leaf["leaf"].alias("leaf"), F.sha2(siblings, 256).alias("proof_sha256"),
                        _hex(F.get("folds", i)).alias("folded_root"))
    rows = runs.select("id", "leaves").join(done, "id").select("subroot", "root", F.inline(F.transform("leaves", outcome)))
    return rows.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
