"""Mix sources to target weights by drawing fixed-length blocks of their words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.expressions import let
from tabulo.llm.stages import stored
from tabulo.llm.textarrays import find_words, mix, text_slices
from tabulo.session import ship_package

BLOCK_WORDS = 64
SHARD_SLOTS = 16_384
CHUNK_DOCS = 5_000
WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2

# A word with the white space after it; the first word also has what stands before it.
_SPACED_WORD = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Word targets per source from ``sizes(source, source_size)``: adds ``source_no`` and ``target``.

    Sources by code point, NULL last, take the weights in turn and share ``share`` times all words by
    weight. No target exceeds ``repeats`` times its source; the excess goes to the others by weight.
    In closed form: sources fill up in order of size over weight, so with those before it full, each
    source knows the level at which the rest would stand. One row per source is sorted, nothing else.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    number = F.row_number().over(by_name) - 1
    sizes = sizes.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.lit(list(weights)), (F.col("source_no") % len(weights) + 1).cast("int"))).withColumn(
        "cap", F.col("source_size") * F.lit(float(repeats)))
    everything = Window.partitionBy(F.lit(0))
    by_fill = everything.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    sizes = sizes.withColumn("level", rest / weight_left).withColumn(
        "level", F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything))
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return sizes.select("source", "source_size", "source_no", target.alias("target"))


def packed_blocks(docs: DataFrame) -> DataFrame:
    """Lay each source's documents end to end, so that their words can be cut into blocks.

    Takes ``docs(source, size, ...)``; each document gains ``first_word`` and ``last_word``, its place in its source
    (end exclusive). Documents are dealt by hash into chunks of a few thousand; places are summed
    within a chunk and offset by the totals of the chunks before it, so no task orders a whole source.
    """
    chunks = max(1, -(-docs.count() // CHUNK_DOCS))
    order = F.xxhash64("doc_id", "text_key")
    docs = docs.withColumn("chunk", F.pmod(order, F.lit(chunks)))
    totals = stored(docs.groupBy("source", "chunk").agg(F.sum("size").alias("words")), "chunk-words")
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(totals.select("source", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")), "chunk-offsets")
    inside = Window.partitionBy("source", "chunk").orderBy(order, "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = docs.withColumn("upto", F.sum("size").over(inside))
    same = placed["source"].eqNullSafe(offsets["source"]) & (placed["chunk"] == offsets["chunk"])
    return placed.join(offsets, same).select(*[placed[c] for c in docs.columns if c != "chunk"],
                                             (F.col("offset") + F.col("upto") - F.col("size")).alias("first_word"),
                                             (F.col("offset") + F.col("upto")).alias("last_word"))


def drawn_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """Draw the blocks of the mix: ``(shard, slot, source_no, block)``.

    Every output shard has ``SHARD_SLOTS`` slots. How many of them each source gets is a multinomial draw
    conditioned on the source's total, so that the whole mix ends at the targets: all slots are shuffled by
    a pseudorandom permutation of their numbers, and each source owns a range of the shuffled numbers. A
    source's n-th slot takes the n-th block of a permutation of its blocks, starting over when all are used.
    Both permutations are computed from the number alone; there is nothing to sort, store or send.
    """
    ship_package(targets.sparkSession)
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    rows = targets.where("source_size > 0").select("source_no", blocks.alias("blocks"), quota.alias("quota")).orderBy("source_no").toPandas()
    numbers, sizes, quotas = (rows[c].to_numpy(dtype=np.int64) for c in ("source_no", "blocks", "quota"))
    slots = targets.sparkSession.range(int(quotas.sum()))
    return slots.mapInArrow(_draw(numbers, sizes, quotas, seed), "shard bigint, slot bigint, source_no int, block bigint")


def _draw(numbers: np.ndarray, sizes: np.ndarray, quotas: np.ndarray, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    ends = np.cumsum(quotas)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            place = permuted(slot, np.full(len(slot), ends[-1]), np.full(len(slot), seed))
            source = np.searchsorted(ends, place, side="right")
            turn = place - (ends - quotas)[source]
            block = permuted(turn % sizes[source], sizes[source], seed + 1 + numbers[source])
            yield pa.RecordBatch.from_arrays([pa.array(slot // SHARD_SLOTS), pa.array(slot), pa.array(numbers[source], pa.int32()), pa.array(block)],
                                             ["shard", "slot", "source_no", "block"])
    return draw


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, rounds: int = 6) -> np.ndarray:
    """The place of each ``index`` in a pseudorandom permutation of ``0 .. size - 1`` chosen by ``key``.

    A Feistel network permutes the next power of four; numbers that land outside go through it again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    value, out = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while out.any():
        left, right, h, m, k = value[out] >> half[out], value[out] & low[out], half[out], low[out], key[out].astype(np.uint64)
        for turn in range(rounds):
            left, right = right, left ^ (mix(right + (k * np.uint64(rounds) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)) & m)
        value[out] = (left << h) | right
        out = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``text_key``.

    A word is a run of characters other than ASCII white space. ``taken`` counts words with repeats, at
    most twice the size. NULL and blank texts have no words and are not taken. Sources without words
    have target 0. Rows that repeat are separate documents. Reruns give the same mix.
    """
    placed, targets = _placed(docs)
    uses = stored(drawn_slots(targets, block_words).groupBy("source_no", "block").agg(F.count("*").alias("uses")), "block-uses")
    pieces = placed.where("size > 0").select("row_key", "source_no", "first_word", "last_word", F.explode(_blocks(block_words)).alias("block"))
    words = F.least("last_word", (F.col("block") + 1) * block_words) - F.greatest("first_word", F.col("block") * block_words)
    taken = stored(pieces.join(uses, ["source_no", "block"]).groupBy("row_key").agg(F.sum(words * F.col("uses")).alias("taken")), "taken")
    return placed.join(taken, "row_key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "text_key")


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``, one row per block drawn.

    A block holds ``block_words`` words from one or more documents of one source; the last block of a source may be
    shorter. Each document's part is a piece of its text as stored, line ends and indentation included; parts are
    joined by two line feeds. Longer blocks keep more of a document together; shorter ones come nearer to the targets of
    small sources. Shards can be written or read one by one.
    """
    placed, targets = _placed(docs)
    key = F.md5(F.concat_ws(":", "doc_id", "text_key")).alias("doc_key")  # one key for both steps, so texts are shuffled once
    texts = docs.withColumn("text_key", F.md5("text")).select(key, "text").dropDuplicates(["doc_key"])
    words = let(F.regexp_extract_all("text", F.lit(_SPACED_WORD), 0), lambda w: F.transform(_blocks(block_words), lambda b: let(
        F.greatest(b * block_words - F.col("first_word"), F.lit(0)), lambda start: F.struct(
            b.alias("block"), F.array_join(F.slice(w, (start + 1).cast("int"), ((b + 1) * block_words - F.col("first_word") - start).cast("int")), "").alias("text")))))
    pieces = placed.where("size > 0").select("*", key).join(texts, "doc_key").select(
        "doc_id", "source_no", "source", "first_word", F.explode(words).alias("at"))
    blocks = pieces.groupBy("source_no", "at.block").agg(
        F.first("source").alias("source"), F.array_sort(F.collect_list(F.struct("first_word", "doc_id", "at.text"))).alias("parts"))
    return drawn_slots(targets, block_words).join(blocks, ["source_no", "block"]).select(
        "shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n\n").alias("text"))


def _placed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in their source, and the sources with their targets."""
    ship_package(docs.sparkSession)
    sized = stored(docs.select("doc_id", "source", "text", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
                   .mapInArrow(_measured, "doc_id bigint, source string, text_key string, size bigint"), "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    packed = packed_blocks(sized)
    placed = packed.join(targets, packed["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    return stored(placed.withColumn("row_key", F.struct("source_no", "first_word", "last_word", "doc_id", "text_key")), "placed"), targets


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(find_words(texts).bounds) for texts in text_slices(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "source", "text_key")), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))],
            ["doc_id", "source", "text_key", "size"])


def _blocks(words: int) -> Column:
    """The blocks that a document with words lies in."""
    return F.sequence(F.floor(F.col("first_word") / words), F.floor((F.col("last_word") - 1) / words))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixed_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
