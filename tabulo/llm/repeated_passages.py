"""Remove passages that repeat anywhere in a corpus, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.stages import growing, stored
from tabulo.llm.textarrays import BYTE_CODES, TextSlice, Words, find_words, mix, powers, text_slices, word_hashes
from tabulo.session import ship_package

REACH_WORDS = 4
LEAST_WORDS = 20
GEAR_BYTES = 16
# More words than any chunk holds, so that growth always reaches the passage's end.
CONTEXT_WORDS = 64
# Every period of up to REACH_WORDS words fits into this many.
EVEN_WORDS = 12

_BASE = 0xA0761D6478BD642F
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:33] = 32
_FOLDED[65:91] += 32


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from ``docs(doc_id, text)``, keeping each once.

    Returns one row per row: ``doc_id``, ``text`` without the repeats, ``n_words`` (before) and ``n_removed``.

    * A gear hash rolls over the last 16 bytes at each word end. A chunk ends where that hash is the
      smallest among the 4 words before and after, so chunks have at least 5 words, about 9 on
      average, and depend on nearby text only: an insertion changes the chunks around it and no others. Where the same
      few words repeat over and over, hashes tie, and a chunk ends every 12 words instead.
    * Chunks are compared by a digest of their words; white space and the case of A-Z don't count. The copy
      with the smallest ``doc_id`` stays, the first in its text.
    * The first and last chunk of a passage may reach into other text. So each run of repeated chunks grows word by
      word, by up to 64 words on each side, as long as the words equal those around the copy that stays.
    * What has grown to 20 words or more is removed, so common short lines stay.

    A text left without words becomes empty. NULL stays NULL. Rows that repeat both id and text count as one
    document: all of them keep what it keeps. Rows without an id come first. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    chunks = stored(docs.mapInArrow(_chunk_digests, "doc_id bigint, text_code bigint, digests array<bigint>"), "chunks").select(
        "doc_id", "text_code", F.posexplode("digests").alias("chunk", "digest"))
    place = F.struct("doc_id", "text_code", "chunk")
    repeated = stored(chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first <> last").select("digest", "first"), "repeated-chunks")
    copies = stored(chunks.join(repeated, "digest").where(~place.eqNullSafe(F.col("first")))
                    .groupBy("doc_id", "text_code").agg(F.array_sort(F.collect_set(F.struct("chunk", "digest"))).alias("copies")), "copies")

    def at_edge(copy: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("copies", i - 1).chunk == copy.chunk - 1)
        return ~(F.coalesce(before, F.lit(False)) & F.coalesce(F.get("copies", i + 1).chunk == copy.chunk + 1, F.lit(False)))
    edges = stored(copies.select("doc_id", "text_code", F.inline(F.filter("copies", at_edge))), "edges")
    around = stored(_surroundings(docs, repeated.join(growing(edges.select("digest").distinct()), "digest")), "surroundings")
    edges = edges.join(growing(around), "digest").groupBy("doc_id", "text_code").agg(F.collect_list(F.struct("chunk", "before", "after")).alias("edges"))
    found = copies.select("doc_id", "text_code", F.col("copies.chunk").alias("copies")).alias("c").join(
        growing(edges).alias("e"), F.expr("c.doc_id <=> e.doc_id AND c.text_code = e.text_code")).select("c.*", "edges")
    return _with_places(docs, stored(found, "grown")).select("doc_id", "text", "copies", "edges").mapInArrow(
        _remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def _with_places(docs: DataFrame, places: DataFrame, how: str = "left") -> DataFrame:
    """Add to each document what ``places`` holds for its id and text."""
    same = docs["doc_id"].eqNullSafe(places["doc_id"]) & (docs["text_code"] == places["text_code"])
    return docs.join(growing(places), same, how).drop(places["doc_id"], places["text_code"])


def _surroundings(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Hashes of the words before and after the copy that stays, for each digest of ``repeated``."""
    wanted = stored(repeated.select("digest", "first.*").groupBy("doc_id", "text_code").agg(
        F.collect_list(F.struct("chunk", "digest")).alias("wanted")), "wanted")
    found = _with_places(docs, wanted, "inner").select("text", "wanted").mapInArrow(_words_around, "digest bigint, before binary, after binary")
    return found.dropDuplicates(["digest"])


def _words_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = find_words(texts)
            ends, codes = chunk_ends(texts, words), _short_hashes(texts, words)
            found = []
            for i, wanted in enumerate(batch.column("wanted").slice(texts.first, len(texts)).to_pylist()):
                low, high = words.bounds[i], words.bounds[i + 1]
                bounds, own = np.concatenate([[0], np.flatnonzero(ends[low:high]) + 1]), codes[low:high]
                for place in wanted:
                    start, end = bounds[place["chunk"]], bounds[place["chunk"] + 1]
                    found.append((place["digest"], own[max(0, start - CONTEXT_WORDS):start].tobytes(), own[end:end + CONTEXT_WORDS].tobytes()))
            digests, before, after = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                                             ["digest", "before", "after"])


def _short_hashes(texts: TextSlice, words: Words) -> np.ndarray:
    return (word_hashes(texts, words) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(texts: TextSlice, words: Words) -> np.ndarray:
    """Whether a chunk ends with each word; the last word of a text always ends one."""
    code = BYTE_CODES[_FOLDED[texts.data]]
    for width in (1, 2, 4, 8):
        shifted = np.zeros_like(code)
        shifted[width:] = code[:-width] << np.uint64(width)
        code = code + shifted
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    gear = mix(code[words.ends - 1])
    highest = np.uint64(2**64 - 1)
    gear[words.ends - texts.offsets[owner] < GEAR_BYTES] = highest  # the hash would hold bytes of the text before
    smallest = gear < highest
    for step in range(1, min(REACH_WORDS, len(gear) - 1) + 1):
        near = owner[step:] == owner[:-step]
        smallest[step:] &= ~near | (gear[step:] < gear[:-step])
        smallest[:-step] &= ~near | (gear[:-step] <= gear[step:])
    smallest |= _even_ends(gear, owner)
    smallest[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    return smallest


def _even_ends(gear: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Every 12th word of stretches in which words repeat within 4 words: no hash is the smallest there."""
    tied = np.zeros(len(gear), dtype=bool)
    for step in range(1, min(REACH_WORDS, len(gear) - 1) + 1):
        tied[step:] |= (owner[step:] == owner[:-step]) & (gear[step:] == gear[:-step])
    place = np.arange(1, len(gear) + 1)
    return tied & ((place - np.maximum.accumulate(np.where(tied, 0, place))) % EVEN_WORDS == 0)


def _chunk_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = find_words(texts)
            last = np.flatnonzero(chunk_ends(texts, words)) + 1
            first = np.concatenate([[0], last[:-1]]).astype(np.int64)[:len(last)]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes(texts, words) * powers(_BASE, len(words.starts)), dtype=np.uint64)])
            digests = mix((total[last] - total[first]) * powers(pow(_BASE, -1, 2**64), len(total))[first])
            rows = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_code"),
                 pa.ListArray.from_arrays(np.searchsorted(last, words.bounds, side="right").astype(np.int32), digests.view(np.int64))],
                ["doc_id", "text_code", "digests"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = find_words(texts)
            ends, codes = chunk_ends(texts, words), _short_hashes(texts, words)
            rows = batch.slice(texts.first, len(texts))
            kept, removed = [], []
            for i, (copies, edges) in enumerate(zip(rows.column("copies").to_pylist(), rows.column("edges").to_pylist(), strict=True)):
                low, high = words.bounds[i], words.bounds[i + 1]
                gone = _removed_words(np.flatnonzero(ends[low:high]) + 1, copies, edges, codes[low:high]) if copies else np.zeros(0, dtype=bool)
                removed.append(int(gone.sum()))
                kept.append(_cut(texts, i, words.starts[low:high], gone) if gone.any() else rows.column("text")[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(kept, pa.string()), pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])


def _removed_words(ends: np.ndarray, copies: list[int], edges: list[dict], codes: np.ndarray) -> np.ndarray:
    """The words in runs of repeated chunks, grown over equal words at their edges, that are long enough."""
    copied = np.zeros(len(ends), dtype=bool)
    copied[copies] = True
    bounds = np.concatenate([[0], ends])
    flags = np.repeat(copied, np.diff(bounds))
    for edge in edges:
        start, end = bounds[edge["chunk"]], bounds[edge["chunk"] + 1]
        flags[start - _equal_words(codes[:start][::-1], np.frombuffer(edge["before"], np.uint32)[::-1]):start] = True
        flags[end:end + _equal_words(codes[end:], np.frombuffer(edge["after"], np.uint32))] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        flags[start:end] = end - start >= LEAST_WORDS
    return flags


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share from their start."""
    size = min(len(a), len(b))
    return int(np.append(a[:size] == b[:size], False).argmin())


def _cut(texts: TextSlice, i: int, starts: np.ndarray, gone: np.ndarray) -> str:
    """The text without some of its words and the white space after them."""
    low, high = texts.offsets[i], texts.offsets[i + 1]
    keep = np.ones(high - low, dtype=bool)
    sizes = np.diff(np.append(starts, high))
    keep[starts[0] - low:] = np.repeat(~gone, sizes)
    text = texts.data[low:high][keep].tobytes().decode("utf-8", errors="replace")
    return text.strip(" \t\n\r\v\f") if gone[-1] or gone[0] else text


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that occur before."""
    return without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
