"""Small column helpers shared by operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def indexes(first: Column | int, last: Column | int) -> Column:
    """Whole numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    first, last = (F.lit(x) if isinstance(x, int) else x for x in (first, last))
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def split_words(text: Column, separators: str) -> Column:
    """The words between ``separators`` (a pattern for one or more), in order; none for NULL."""
    def inner(parts: Column) -> Column:
        head, tail = (F.element_at(parts, at) == "" for at in (1, -1))
        count = F.size(parts) - head.cast("int") - tail.cast("int")
        return F.slice(parts, F.when(head, 2).otherwise(1), F.greatest(count, F.lit(0)))
    return let(F.split(F.coalesce(text, F.lit("")), separators), inner)


def blocks_of(values: Column, size: int = 256) -> Column:
    """An array cut into arrays of ``size``."""
    return F.transform(indexes(0, F.ceil(F.size(values) / size).cast("int") - 1), lambda b: F.slice(values, b * size + 1, size))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all before it combined, from 0 on.

    A fold copies what it has so far at every step. So blocks are folded one by one, each from
    where those before it ended, and the time grows with the array's length, not its square.
    """
    def fold(array: Column, first: Column) -> Column:
        start = F.struct(first.alias("last"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(array, start, lambda seen, v: F.struct(
            combine(seen["last"], v).alias("last"), F.concat(seen["out"], F.array(seen["last"])).alias("out")), lambda seen: seen["out"])

    def joined(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, fold(whole, F.lit(0)), fold))
    return let(blocks_of(values), joined)
