"""Near-duplicate documents by one-permutation MinHash, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.components import connected_components
from tabulo.llm.set_links import blocks_needed, link_tasks, links_in_large_groups
from tabulo.llm.stages import growing, stored
from tabulo.llm.textarrays import mix, shingle_sets, text_slices
from tabulo.session import ship_package

SHINGLE_WORDS = 5
BANDS = 48
BAND_ROWS = 5

_BINS = BANDS * BAND_ROWS
# For each bin, the order in which it looks for a filled bin to copy from.
_PROBES = np.argsort(mix(np.arange(_BINS * _BINS, dtype=np.uint64) + np.uint64(1)).reshape(_BINS, _BINS), axis=1)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.75.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links), ``kept`` (whether the row has that id),
    and ``text_key`` (the text's MD5) and ``set_key`` (a digest of the set) to join on.

    * Each set is hashed once into 240 bins; an empty bin copies the first filled bin in its
      own fixed probing order (optimal densification). 48 bands of 5 bins give the buckets:
      a pair at the threshold shares none with probability 2e-6.
    * Each bucket adds edges from its members to one member, so edges never outnumber bucket
      entries. All pairs that share a bucket end up in the same connected group.
    * Small groups are compared on full sets in one task each. In larger ones each set is first
      compared with the member it shares most buckets with; then only sets that are still apart
      and share one of their rarest shingles are compared, block by block (see ``set_links``).
      Tasks return one edge per linked member, never the pairs.

    Equal sets are compared as one. NULL or blank texts have no shingles and link with nothing.
    Rows with a NULL ``doc_id`` take part; they get their group's smallest id, and are kept
    only if their group has no id at all. Rows that share an id stay separate documents.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    sketches = stored(docs.mapInArrow(_sketch, "doc_id bigint, text_key string, n_shingles bigint, set_key binary, bands array<bigint>"),
                      "sketches")
    sets = stored(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("text_key", "bands")).alias("one"), F.first("n_shingles").alias("n_shingles"))
        .select("set_key", "n_shingles", "one.*"), "sets")
    groups = stored(connected_components(_star_edges(sets)).withColumnsRenamed({"node": "set_key", "label": "group"}), "groups")
    links = _confirmed_links(docs, sets, groups)
    labels = connected_components(links).withColumnsRenamed({"node": "set_key"})
    rows = stored(sketches.drop("bands").join(stored(labels, "labels"), "set_key", "left")
                  .withColumn("label", F.coalesce("label", "set_key")), "labelled")
    linked = rows.where("n_shingles > 0")
    smallest = stored(linked.groupBy("label").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    found = linked.join(smallest, "label").unionByName(
        rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                        "text_key", "set_key")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            shingles, bounds = shingle_sets(texts, SHINGLE_WORDS)
            rows = batch.slice(texts.first, len(texts))
            bands = _bands(shingles, bounds).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("text_key"), pa.array(np.diff(bounds)),
                pa.array(_digests(shingles, bounds), pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
            ], ["doc_id", "text_key", "n_shingles", "set_key", "bands"])


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each set: two independent sums over its members."""
    sums = []
    for seed in (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(seed)), dtype=np.uint64)])
        sums.append(total[bounds[1:]] - total[bounds[:-1]])
    joined = np.stack(sums, axis=1).astype(">u8").tobytes()
    return [joined[i:i + 16] for i in range(0, len(joined), 16)]


def _bands(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One-permutation sketch of each set, densified, then hashed band by band."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    place = owner * _BINS + ((shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(place), dtype=bool)
    first[1:] = place[1:] != place[:-1]  # hashes are sorted, so the first in a bin is its smallest
    sketch, filled = np.zeros(n * _BINS, dtype=np.uint64), np.zeros(n * _BINS, dtype=bool)
    sketch[place[first]] = shingles[first]
    filled[place[first]] = True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(bounds) > 0, _BINS))
    for step in range(_BINS):
        if not len(empty):
            break
        source = empty - empty % _BINS + _PROBES[empty % _BINS, step]
        found = filled[source]
        sketch[empty[found]] = sketch[source[found]]
        empty = empty[~found]
    sketch = sketch.reshape(n, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, :, row])
    return keys


def _star_edges(sets: DataFrame) -> DataFrame:
    """Edges from the members of each bucket to one of them, another in each bucket."""
    members = sets.select("set_key", F.explode("bands").alias("bucket"))
    centres = stored(members.groupBy("bucket").agg(
        F.min_by("set_key", F.xxhash64("bucket", "set_key")).alias("centre"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "centres")
    return members.join(centres, "bucket").select(F.col("set_key").alias("a"), F.col("centre").alias("b")).where("a <> b")


def _confirmed_links(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare the sets of each group on their full shingles; edges ``(a, b)`` that span the linked sets."""
    sizes = stored(groups.join(sets, "set_key").groupBy("group").agg(
        blocks_needed(F.count("*"), F.sum("n_shingles")).alias("blocks")), "group-sizes")
    members = stored(groups.join(sizes, "group").join(sets.select("set_key", "text_key"), "set_key"), "members")
    texts = docs.select("text", "text_key").join(growing(members), "text_key").select("set_key", "group", "blocks", "text")
    full = texts.mapInArrow(_full_sets, "set_key binary, group binary, blocks int, shingles binary")
    full = stored(full.groupBy("set_key", "group", "blocks").agg(F.first("shingles").alias("shingles")), "full-sets")
    whole = full.where("blocks = 1").select(F.xxhash64("group").alias("task"), F.lit(0).alias("low"), F.lit(0).alias("high"),
                                            F.lit(0).alias("own"), "set_key", "shingles")
    links, large = link_tasks(whole), members.where("blocks > 1")
    if large.isEmpty():
        return links
    return links.unionByName(links_in_large_groups(sets.join(growing(large.select("set_key", "group")), "set_key"), full.where("blocks > 1")))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            shingles, bounds = shingle_sets(texts, SHINGLE_WORDS)
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            rows = batch.slice(texts.first, len(texts)).select(["set_key", "group", "blocks"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sets, pa.binary())],
                                             ["set_key", "group", "blocks", "shingles"])


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
