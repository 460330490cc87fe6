"""Find stretches of a document that repeat themselves word for word, such as looping text, and collapse them.

A run is a maximal stretch of words with one smallest period. Its root appears in the Lyndon array of the words
under their order or the opposite one, so both arrays together name every run (the runs theorem).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.session import ship_package

LEAST_WORDS, LEAST_REPEATS = 6, 4
SLICE_WORDS = 1_000_000
_SCHEMA = "doc_id {id}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Collapse repeating stretches in the whole text of ``docs(doc_id, text)``: ``(doc_id, runs, text)``, a row each.

    A run has at least 6 words and 4 periods; words are parted by ASCII white space and compared exactly. ``runs``
    lists start (a word number from 0), length and period, by start, then period. ``text`` keeps all words but those
    that some run holds after its first period, joined by single spaces. NULL and empty texts have no runs and the
    text ``''``. Repeated rows are judged alike; other columns don't matter. A document is worked on in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
            for first, words in _slices(texts):
                runs, kept = _collapsed(words)
                yield pa.record_batch([ids.slice(first, len(words)), pa.array(runs, kind), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString()))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one and digests of all runs and of the collapsed text.

    ``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256)``. Of runs of equal
    length the first counts, then the one with the smaller period; without runs these four columns are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("fine"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest.back"), F.col("longest.length"), -F.col("longest.fine")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
                        F.expr("1000 * longest.length div -longest.fine").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of each text, in slices of about a million words (a longer text stays whole)."""
    first, held, size = 0, [], 0
    for at, text in enumerate(texts):
        held.append((text.as_py() or b"").split())
        size += len(held[-1])
        if size >= SLICE_WORDS or at == len(texts) - 1:
            yield first, held
            first, held, size = at + 1, [], 0


def _collapsed(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """All runs of each text, and its collapsed text."""
    bounds = np.concatenate([[0], np.cumsum([len(words) for words in texts])]).astype(np.int64)
    number = {word: i for i, word in enumerate(set(chain.from_iterable(texts)))}
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, bounds[-1])
    found = defaultdict(set)
    for text, first, last in _recurring(words, bounds):
        low, high = bounds[text], bounds[text + 1]
        for start, end, period in runs_of(words[first:last]):
            start, end = first + start, first + end
            # A run that goes on outside this stretch is found whole in the stretch that holds it.
            if (start == low or words[start - 1] != words[start - 1 + period]) and (end == high or words[end] != words[end - period]):
                found[text].add((int(start - low), int(end - start), int(period)))
    kept = [b" ".join(words) for words in texts] if not found else [b" ".join(_first_periods(words, found[i]) if i in found else words) for i, words in enumerate(texts)]
    return [[dict(zip(("start", "length", "period"), run, strict=True)) for run in sorted(found.get(i, ()), key=lambda r: (r[0], r[2]))]
            for i in range(len(texts))], kept


def _first_periods(words: list[bytes], runs: set[tuple[int, int, int]]) -> list[bytes]:
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _recurring(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches ``(text, first, last)`` outside which no text has a run.

    In a run of period q every word but the last q recurs within q words, and these make up three quarters of the run.
    So a word whose next copy is farther off than a third of its stretch of such words ends that stretch.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, text))
    same = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    gap = np.full(len(words), len(words) + 1)
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]
    at = np.flatnonzero(gap <= len(words))
    share, least = LEAST_REPEATS - 1, LEAST_WORDS - LEAST_WORDS // LEAST_REPEATS
    while True:
        cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
        firsts = np.concatenate([[0], cuts]) if len(at) else cuts
        sizes = np.diff(np.append(firsts, len(at)))
        room = np.repeat(sizes, sizes)
        good = (gap[at] * share <= room) & (room >= least)
        if good.all():
            break
        at = at[good]
    return [(int(text[at[f]]), int(at[f]), int(min(at[f] + size + size // share, bounds[text[at[f]] + 1]))) for f, size in zip(firsts, sizes, strict=True)]


def runs_of(words: np.ndarray) -> set[tuple[int, int, int]]:
    """Runs ``(start, end, period)`` of one sequence of numbers, with at least 6 words and 4 periods."""
    found = set()
    for ordered in (words, -words):
        roots = np.array(lyndon_array(ordered.tolist()), dtype=np.int64)
        at = np.arange(len(roots))
        # A run repeats its root, so the next copy is a root too.
        again = (at + roots < len(roots)) & (roots[np.minimum(at + roots, len(roots) - 1)] == roots)
        reached: dict[int, int] = {}
        for start in np.flatnonzero(again).tolist():
            period = int(roots[start])
            if start + 2 * period <= reached.get(period, 0):
                continue   # a later copy of a root that was extended already
            end = start + period + _common(words[start:], words[start + period:])
            begin = start - _common(words[:start][::-1], words[:start + period][::-1])
            reached[period] = end
            if end - begin >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.add((begin, end, period))
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common start of two sequences, compared in pieces of doubling size."""
    done, step, size = 0, 16, min(len(a), len(b))
    while done < size:
        end = min(done + step, size)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return size


def lyndon_array(words: list[int]) -> list[int]:
    """For each position the length of the longest Lyndon word that starts there, by Baier's grouping.

    Positions are grouped by the Lyndon word known to start there, at first a single word. Groups are taken from the
    greatest down. Each member is appended to the nearest position before it that is still waiting: that position's
    Lyndon word ends just there and is smaller. Positions that take the same number of copies leave their group
    for a new one just above it. When a group's turn comes, its Lyndon words are the longest.
    """
    length, group = [1] * len(words), list(words)
    before, after = list(range(-1, len(words) - 1)), list(range(1, len(words) + 1))   # neighbours still waiting
    members: dict[int, list[int]] = defaultdict(list)
    for at, word in enumerate(words):
        members[word].append(at)
    levels = sorted(members)
    fresh = levels[-1] + 1 if levels else 0
    lower = dict(zip(levels[1:], levels, strict=False))
    upper = dict(zip(levels, levels[1:], strict=False))
    top = levels[-1] if levels else None
    while top is not None:
        copies: dict[int, int] = {}
        size = 0
        for at in members.pop(top):
            if group[at] != top:
                continue
            size = length[at]
            left, right = before[at], after[at]
            if left >= 0:
                after[left] = right
                copies[left] = copies.get(left, 0) + 1
            if right < len(words):
                before[right] = left
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at, times in copies.items():
            length[at] += times * size
            moved[group[at], -times].append(at)
        for (old, _), positions in sorted(moved.items()):
            above = upper[old]
            lower[above], upper[fresh], lower[fresh], upper[old] = fresh, above, old, fresh
            for at in positions:
                group[at] = fresh
            members[fresh] = positions
            fresh += 1
        top = lower.get(top)
    return length
