"""Find license notices in documents: named licenses by phrase, reworded notices by a set-similarity join.

Everything here is Spark SQL functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.expressions import ascii_lower, indexes, let, split_words
from tabulo.llm.stages import stored

# Phrases that name a license, and its label.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))

# Sentences of widely used notices, and the label of their license.
NOTICES = (
    ("agpl-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
CONTAINMENT = 0.8

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLOCK_ENDS = r"(?<=[.!?])\s+|\n\s*\n"


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Find license phrases and notices in the whole texts of ``docs(doc_id, text)``, one row per document.

    Returns ``doc_id``, ``n_words``, ``places`` (array of start, a word number from 0, and label: where a phrase of
    ``PHRASES`` stands word for word) and ``matches`` (array of block, containment, shared and label: every block of the
    text, a sentence or paragraph numbered from 0, with every notice of whose distinct words it holds at least the share
    ``containment``; ``shared`` counts these words).

    The join is exact. Words of notices are ordered by the number of documents that hold them, rarest first. A block
    can reach the threshold only if it shares one of a notice's rarest words, has enough words of notices at all, and
    has enough of them left from that word on; the pairs that remain are counted in full. ``notices`` is a short list,
    as its words are part of the plan.

    Words are runs of digits, letters and non-ASCII characters, A-Z as a-z. NULL and empty texts have no words and
    match nothing. Repeated rows are judged alike, each on its own; other columns don't matter.
    """
    sets = [(label, set(re.findall("[a-z0-9\x80-\U0010ffff]+", _lowered(text)))) for label, text in notices]
    vocabulary = F.array(*[F.lit(w) for w in sorted(set().union(*[words for _, words in sets]))])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    scanned = stored(texts.select("doc_id", "text_key", let(_words("text"), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _phrase_places(F.col("text"), w).alias("places"),
        F.array_intersect(w, vocabulary).alias("known"))).alias("found")).select("doc_id", "text_key", "found.*"), "license-words")
    held = {r["word"]: r["count"] for r in scanned.select(F.explode("known").alias("word")).groupBy("word").count().collect()}

    order = sorted(set().union(*[words for _, words in sets]), key=lambda w: (held.get(w, 0), w))
    rows = [(label, sorted(words, key=order.index), math.ceil(containment * len(words) - 1e-9)) for label, words in sets]
    matches = stored(_matching_blocks(texts, order, rows).groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("block", "containment", "shared", "label"))).alias("matches")), "license-matches")
    return scanned.join(matches, "text_key", "left").select(
        "doc_id", "n_words", "places", F.coalesce("matches", F.array().cast("array<struct<block:int,containment:double,shared:int,label:string>>")).alias("matches"))


def _lowered(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def _words(text: str | Column) -> Column:
    return split_words(ascii_lower(F.col(text) if isinstance(text, str) else text), _SEPARATORS)


def _phrase_places(text: Column, words: Column) -> Column:
    """Where phrases stand among ``words``; only texts that hold one at all are searched word by word."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def here(i: Column) -> Column:
            same = F.get(words, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & (F.get(words, i + k) == part)
            return same
        return F.transform(F.filter(indexes(0, F.size(words) - len(parts)), here), lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
    any_phrase = "(?i)" + "|".join(phrase.replace(" ", _SEPARATORS) for phrase, _ in PHRASES)
    return F.when(text.rlike(any_phrase), F.array_sort(F.concat(*[places(*p) for p in PHRASES]))).otherwise(
        F.array().cast("array<struct<start:int,label:string>>"))


def _matching_blocks(texts: DataFrame, order: list[str], notices: list[tuple[str, list[str], int]]) -> DataFrame:
    """Every block and notice that share at least the notice's least number of words: ``(text_key, block, containment, shared, label)``."""
    rare = sorted({w for _, words, least in notices for w in words[:len(words) - least + 1]})
    beside = "[a-z0-9\\x80-\\x{10FFFF}]"
    holds_rare = F.col("text").rlike(f"(?i)(?<!{beside})(?:{'|'.join(rare)})(?!{beside})")
    known = F.array_intersect(F.array(*[F.lit(w) for w in order]), _words("words"))
    fewest = min(least for _, _, least in notices)
    blocks = (texts.where(holds_rare).select("text_key", F.posexplode(F.split("text", _BLOCK_ENDS)).alias("block", "words"))
              .select("text_key", "block", known.alias("known")).where(F.size("known") >= fewest)
              .select("text_key", "block", "known", F.posexplode("known").alias("at", "word")))
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.array(*[F.lit(w) for w in words]).alias("words"), F.lit(least).alias("least"))
                      for label, words, least in notices])
    wanted = texts.sparkSession.range(1).select(F.inline(table)).select("*", F.posexplode("words").alias("notice_at", "word"))
    left = F.least(F.size("known") - F.col("at"), F.size("words") - F.col("notice_at"))
    shared = F.size(F.array_intersect("known", "words"))
    return blocks.join(wanted, "word").where(left >= F.col("least")).where(shared >= F.col("least")).select(
        "text_key", "block", (shared / F.size("words")).alias("containment"), shared.alias("shared"), "label")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses of every document: ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``.

    ``n_base``, the words and ``base_labels`` tell of phrases; ``labels`` adds, per matching block, the license of the closest notice: the
    one with the highest containment, then with most words. ``score`` is 1 with a phrase, else the highest containment, else 0.
    """
    found = license_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def closeness(match: Column) -> Column:
        return F.struct(match["containment"], match["shared"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    closest = F.filter("matches", lambda m: ~F.exists("matches", lambda other: (other["block"] == m["block"]) & (closeness(other) > closeness(m))))
    score = F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.start").cast("long").alias("first_word"),
                        F.array_max("places.start").cast("long").alias("last_word"), joined(F.col("places.label")).alias("base_labels"),
                        joined(F.concat(F.col("places.label"), F.transform(closest, lambda m: m["label"]))).alias("labels"), score.alias("score"))
