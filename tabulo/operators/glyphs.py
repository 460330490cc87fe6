"""Glyph maps: cleaning, validation, first-match lookups, transliteration and fraction tables.

A glyph map row says that ASCII text ``ascii`` is written ``utf8`` in role ``kind``
(``P`` superscript, ``B`` subscript, ``F`` whole fraction). When a key repeats, the
earliest row (smallest ``row_no``) is authoritative.

Lookups join the cleaned map at every size. Spelling numbers reads only the map's rows
for the characters of numbers, which then become literals inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.fractions import fraction_key, ratio, with_gcd
from tabulo.functions.numeric import col
from tabulo.functions.text import FRACTION_SLASH, byte_length, char_index, char_length

NUMBER_CHARACTERS = "0123456789-"
KINDS = ("P", "B", "F")


def first_wins(glyph_map: DataFrame, keys: tuple[str, ...] = ("ascii", "kind")) -> DataFrame:
    """One row per distinct key (matched exactly), the one with the smallest ``row_no``.

    Rows with a NULL key part are ignored. A partial aggregate of ``min(struct(row_no, ...))``.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    others = [c for c in ("utf8", "kind", "ascii") if c not in keys]
    best = F.min(F.struct("row_no", *others)).alias("_b")
    out = glyph_map.where(cond).groupBy(*keys).agg(best)
    return out.select(F.col("_b.row_no").alias("row_no"), *[F.col(k) for k in keys],
                      *[F.col(f"_b.{o}").alias(o) for o in others])


def validate_glyph_map(glyph_map: DataFrame) -> DataFrame:
    """``(row_no, valid, reason)`` with the first failed check of: ``missing`` (a NULL field),
    ``empty_glyph``, ``bad_kind`` (not exactly P, B or F), ``duplicate`` (an earlier row has the
    same ascii and kind)."""
    earliest = (glyph_map.where(F.col("ascii").isNotNull() & F.col("kind").isNotNull())
                         .groupBy(F.col("ascii").alias("_a"), F.col("kind").alias("_k"))
                         .agg(F.min("row_no").alias("_first")))
    joined = glyph_map.join(earliest, (F.col("ascii") == F.col("_a")) & (F.col("kind") == F.col("_k")), "left")
    reason = (F.when(F.col("ascii").isNull() | F.col("utf8").isNull() | F.col("kind").isNull(), "missing")
               .when(F.col("utf8") == "", "empty_glyph")
               .when(~F.col("kind").isin(*KINDS), "bad_kind")
               .when(F.col("row_no") > F.col("_first"), "duplicate"))
    return joined.select("row_no", reason.alias("reason")).select(
        "row_no", F.col("reason").isNull().alias("valid"), "reason")


def lookup_first(df: DataFrame, mapping: DataFrame, on: str | Column, out_col: str,
                 fallback: Column | None = None, flag_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the ``utf8`` of the earliest ``mapping`` row whose ``ascii`` equals ``on``
    (any kind), else ``fallback``. ``flag_col`` tells whether a row matched."""
    first = first_wins(mapping, ("ascii",))
    key = col(on)
    right = first.select(F.col("ascii").alias("_k"), F.col("utf8").alias("_v"), F.lit(True).alias("_hit"))
    out = (df.withColumn("_key", key).join(right, F.col("_key") == F.col("_k"), "left")
             .withColumn("_hit", F.coalesce("_hit", F.lit(False)))
             .withColumn(out_col, F.col("_v")).drop("_key", "_k", "_v"))
    if fallback is not None:
        out = out.withColumn(out_col, F.when(F.col("_hit"), F.col(out_col)).otherwise(fallback))
    if flag_col:
        out = out.withColumnRenamed("_hit", flag_col)
    else:
        out = out.drop("_hit")
    return out


def code_points(s: str | Column) -> Column:
    """The code points of ``s`` as an array of one-character strings."""
    return F.regexp_extract_all(col(s), F.lit("(?s)."), 0)


def char_map(glyph_map: DataFrame, kind: str) -> DataFrame:
    """The cleaned single-character entries of one kind: ``(ascii, utf8)``."""
    clean = first_wins(glyph_map)
    return clean.where((F.col("kind") == kind) & (F.char_length("ascii") == 1)).select("ascii", "utf8")


def transliterate(df: DataFrame, source: str | Column, glyph_map: DataFrame, kind: str,
                  out_col: str, alphabet: str | None = None, on_missing: str = "null") -> DataFrame:
    """Add ``out_col``: every character of ``source`` replaced by its cleaned glyph of ``kind``.

    NULL when ``source`` is NULL; an empty glyph maps to nothing. If a character has no glyph, ``on_missing`` says
    what happens: ``null`` gives NULL, ``keep`` leaves the character as it is, ``error`` fails and names it.
    With an ``alphabet``, only its characters have glyphs: their few map rows are read
    first and spelling needs no join.
    """
    if on_missing not in ("null", "keep", "error"):
        raise ValueError(f"on_missing must be null, keep or error, not {on_missing}")
    mapping = char_map(glyph_map, kind)
    src = col(source)
    if alphabet:
        rows = mapping.where(F.col("ascii").isin(*alphabet) & F.col("utf8").isNotNull()).collect()
        return df.withColumn(out_col, _spelled(src, {r["ascii"]: r["utf8"] for r in rows}, on_missing))
    # Spell each distinct source text once by exploding its characters, joining
    # them to the map and reassembling them in order, then join the spellings back by text.
    base = df.withColumn("_src", src)
    texts = base.select("_src").where(F.col("_src").isNotNull()).distinct()
    chars = texts.select("_src", F.posexplode(code_points("_src")).alias("_pos", "_ch"))
    joined = chars.join(mapping.withColumnRenamed("ascii", "_ch"), "_ch", "left")
    rebuilt = joined.groupBy("_src").agg(
        F.array_sort(F.collect_list(F.struct("_pos", F.col("utf8").alias("_g"), "_ch"))).alias("_parts"),
        F.count(F.when(F.col("utf8").isNull(), 1)).alias("_miss"))
    whole = F.array_join(F.transform("_parts", lambda p: F.coalesce(p["_g"], p["_ch"])), "")
    if on_missing != "keep":
        lacking = F.filter("_parts", lambda p: p["_g"].isNull())[0]["_ch"]
        whole = F.when(F.col("_miss") == 0, whole).otherwise(_no_glyph(lacking) if on_missing == "error" else F.lit(None))
    spelled = rebuilt.select("_src", whole.alias("_spelled"))
    out = base.join(spelled, "_src", "left").withColumn(
        out_col, F.when(F.col("_src") == "", F.lit("")).otherwise(F.col("_spelled")))
    return out.drop("_src", "_spelled")


def _no_glyph(character: Column) -> Column:
    return F.raise_error(F.concat(F.lit("no glyph for "), character)).cast("string")


def _spelled(src: Column, glyphs: dict[str, str], on_missing: str = "null") -> Column:
    """``src`` with each character replaced by its glyph; NULL, the character or an error if one has none."""
    if on_missing != "null":
        pairs = F.create_map(*[F.lit(x) for pair in glyphs.items() for x in pair]) if glyphs else F.create_map().cast("map<string,string>")
        missing = F.filter(code_points(src), lambda c: F.try_element_at(pairs, c).isNull())
        if on_missing == "error":
            return F.when(src.isNotNull() & (F.size(missing) > 0), _no_glyph(missing[0])).otherwise(_spelled(src, glyphs))
        return F.array_join(F.transform(code_points(src), lambda c: F.coalesce(F.try_element_at(pairs, c), c)), "")
    if not glyphs:
        return F.when(src == "", F.lit(""))
    if any(len(g) > 1 for g in glyphs.values()):
        pairs = F.create_map(*[F.lit(x) for pair in glyphs.items() for x in pair])
        mapped = F.transform(code_points(src), lambda c: F.try_element_at(pairs, c))
        return F.when(~F.exists(mapped, lambda x: x.isNull()), F.array_join(mapped, ""))
    # Characters without a replacement come last: translate deletes them.
    keys = sorted(glyphs, key=lambda k: glyphs[k] == "")
    pattern = "^[" + "".join(f"\\x{{{ord(k):x}}}" for k in keys) + "]*$"
    return F.when(src.rlike(pattern), F.translate(src, "".join(keys), "".join(glyphs[k] for k in keys)))


def spell_fractions(df: DataFrame, glyph_map: DataFrame, n: str = "n", d: str = "d",
                    out_col: str = "f") -> DataFrame:
    """Spell ``n/d`` from a glyph map: the earliest row whose ascii is the text ``n/d`` (any
    kind), else the P glyphs of the digits of ``n``, U+2044, the B glyphs of the digits of
    ``d``; NULL if a digit has no glyph."""
    out = transliterate(df, F.col(n).cast("string"), glyph_map, "P", "_sup", NUMBER_CHARACTERS)
    out = transliterate(out, F.col(d).cast("string"), glyph_map, "B", "_sub", NUMBER_CHARACTERS)
    composed = F.concat(F.col("_sup"), F.lit(FRACTION_SLASH), F.col("_sub"))
    out = lookup_first(out, glyph_map, fraction_key(n, d), out_col, fallback=composed)
    return out.drop("_sup", "_sub")


# Digits, a slash and digits that stand alone: no part of a word, a longer number, a decimal or a date.
TEXT_FRACTION = r"(?<![\p{L}\p{Nd}/.,])[0-9]+/[0-9]+(?![\p{L}\p{Nd}/])"


def spell_text(df: DataFrame, glyph_map: DataFrame, text: str, count_col: str, on_missing: str = "keep") -> DataFrame:
    """Spell the fractions inside free text: replace ``text`` and add ``count_col``, how many were spelled.

    A fraction becomes the glyph of the earliest map row whose ascii equals it, else its digits' superscript and subscript
    glyphs around U+2044. Map rows with a NULL or empty field are ignored. If a digit has no glyph, the fraction stays as written, or
    with ``on_missing="error"`` the job fails and names the digit. Spelling a text again changes nothing. The map's
    rows for fractions and digits, a short list, become part of the plan.
    """
    filled = glyph_map.where("ascii <> '' AND utf8 <> '' AND kind <> ''")
    whole = {r["ascii"]: r["utf8"] for r in first_wins(filled, ("ascii",)).where(F.col("ascii").rlike("^[0-9]+/[0-9]+$")).collect()}
    digits: dict[str, dict[str, str]] = {"P": {}, "B": {}}
    for row in first_wins(filled).where(F.col("kind").isin(*digits) & F.col("ascii").rlike("^[0-9]$")).collect():
        digits[row["kind"]][row["ascii"]] = row["utf8"]
    glyphs = F.create_map(*[F.lit(x) for pair in whole.items() for x in pair]) if whole else F.create_map().cast("map<string,string>")
    missing = "null" if on_missing == "keep" else on_missing

    def spelled(fraction: Column) -> Column:
        parts = [_spelled(F.substring_index(fraction, "/", side), digits[kind], missing) for side, kind in ((1, "P"), (-1, "B"))]
        return F.coalesce(F.try_element_at(glyphs, fraction), F.concat(parts[0], F.lit(FRACTION_SLASH), parts[1]))
    found = df.withColumn("_found", F.regexp_extract_all(text, F.lit(TEXT_FRACTION), 0)).withColumn("_glyphs", F.transform("_found", spelled))
    shown = F.zip_with("_glyphs", "_found", lambda glyph, written: F.coalesce(glyph, written))
    gaps = F.split(text, TEXT_FRACTION, -1)
    pieces = F.zip_with(gaps, shown, lambda gap, fraction: F.concat(gap, F.coalesce(fraction, F.lit(""))))
    return found.withColumn(text, F.array_join(pieces, "")).withColumn(count_col, F.size(F.array_compact("_glyphs"))).drop("_found", "_glyphs")


def fraction_pairs(spark: SparkSession, max_denominator: int, partitions: int | None = None) -> DataFrame:
    """Every ``(n, d)`` with ``1 <= n < d <= D``, generated on the executors in even slices.

    Pairs are numbered in order of ``d`` then ``n``; the ``d - 1`` pairs of denominator
    ``d`` start at index ``(d - 1)(d - 2) / 2``, so index ``i`` maps back to
    ``k = d - 1 = floor((1 + sqrt(1 + 8i)) / 2)`` (corrected by one where the square root
    rounds). Numbering by pair rather than by denominator keeps every task the same
    size, although larger denominators have more numerators.
    """
    total = max_denominator * (max_denominator - 1) // 2
    i = F.col("id")
    k0 = F.floor((F.sqrt(i * 8 + 1) + 1) / 2).cast("bigint")
    k1 = F.when(k0 * (k0 - 1) > i * 2, k0 - 1).otherwise(k0)
    k = F.when((k1 + 1) * k1 <= i * 2, k1 + 1).otherwise(k1)
    first = F.shiftright(F.col("_k") * (F.col("_k") - 1), 1)
    return (spark.range(0, total, numPartitions=partitions).withColumn("_k", k)
                 .select((i - first + 1).alias("n"), (F.col("_k") + 1).alias("d")))


def reduced_fractions(spark: SparkSession, max_denominator: int = 12,
                      partitions: int | None = None) -> DataFrame:
    """All reduced ``n/d`` with ``1 <= n < d <= D``: ``(r, n, d)``, generated on the executors."""
    pairs = with_gcd(fraction_pairs(spark, max_denominator, partitions), "n", "d", "_g")
    return pairs.where(F.col("_g") == 1).select(ratio("n", "d").alias("r"), "n", "d")


def with_measures(df: DataFrame, f: str = "f") -> DataFrame:
    """Add ``bl`` (UTF-8 bytes), ``ul`` (code points) and ``xs`` (position of U+2044, 0 if absent)."""
    return df.withColumns({"bl": byte_length(f), "ul": char_length(f), "xs": char_index(f, FRACTION_SLASH)})
