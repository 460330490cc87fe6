"""Jobs that reduce, divide and spell fractions, and that clean the glyph map.

``quantities`` holds amounts written as fractions; ``glyph_map`` says how ASCII keys
are written as superscript (P), subscript (B) or whole-fraction (F) glyphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.fractions import fraction_key, format_fraction, ratio, reduce_fraction
from tabulo.functions.text import byte_length, char_length
from tabulo.operators import glyphs, profile
from tabulo.operators.totals import sum_fractions
from tabulo.sources import catalog, delimited, textfiles
from tabulo.sources.tables import QUANTITIES, read_table
from tabulo.session import fresh_dir

FRACTIONS_NAMESPACE = "tabulo_fractions"


def quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quantities")


def glyph_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "glyph_map")


def glyph_map_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """One authoritative row per (ascii, kind): the earliest in file order."""
    return glyphs.first_wins(glyph_map(spark, base_dir))


def glyph_map_validate(spark: SparkSession, base_dir: str, namespace: str = FRACTIONS_NAMESPACE) -> DataFrame:
    """``(row_no, valid, reason)`` per glyph map row; invalid rows go to a quarantine table."""
    checked = glyphs.validate_glyph_map(glyph_map(spark, base_dir))
    catalog.ensure_namespace(spark, namespace)
    bad = glyph_map(spark, base_dir).join(checked.where(~F.col("valid")).select("row_no", "reason"), "row_no")
    bad.write.mode("overwrite").saveAsTable(f"{namespace}.glyph_map_quarantine")
    return checked


def quantity_gcd(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(qty_id, g, numer_red, denom_red, is_reduced)``, exact in 64-bit integers."""
    q = reduce_fraction(quantities(spark, base_dir), "numer", "denom", "g", "numer_red", "denom_red")
    return q.select("qty_id", "g", "numer_red", "denom_red", (F.col("g") == 1).alias("is_reduced"))


def quantity_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(qty_id, ratio)``: true division in doubles, NULL for a zero or missing part."""
    return quantities(spark, base_dir).select("qty_id", ratio("numer", "denom").alias("ratio"))


def quantity_format_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(qty_id, f)``: each quantity spelled with the built-in glyphs, unreduced."""
    return quantities(spark, base_dir).select("qty_id", format_fraction("numer", "denom").alias("f"))


def quantity_digits_transliterate(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(qty_id, sup_numer, sub_denom)`` from the cleaned glyph map's P and B glyphs."""
    gm = glyph_map(spark, base_dir)
    q = quantities(spark, base_dir).select("qty_id", "numer", "denom")
    out = glyphs.transliterate(q, F.col("numer").cast("string"), gm, "P", "sup_numer", glyphs.NUMBER_CHARACTERS)
    out = glyphs.transliterate(out, F.col("denom").cast("string"), gm, "B", "sub_denom", glyphs.NUMBER_CHARACTERS)
    return out.select("qty_id", "sup_numer", "sub_denom")


def quantity_glyph_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(qty_id, key, glyph, from_map)``: the fraction text looked up in the glyph map, first
    row winning, with the text itself as fallback."""
    q = quantities(spark, base_dir).select("qty_id", fraction_key("numer", "denom").alias("key"))
    out = glyphs.lookup_first(q, glyph_map(spark, base_dir), "key", "glyph", fallback=F.col("key"),
                              flag_col="from_map")
    return out.select("qty_id", "key", "glyph", F.when(F.col("key").isNotNull(), F.col("from_map"))
                      .otherwise(F.lit(False)).alias("from_map"))


def quantity_unicode_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quantity reduced, then spelled with the built-in glyphs: ``(qty_id, f, bl, ul, xs)``."""
    q = quantities(spark, base_dir)
    ok = F.col("numer").isNotNull() & F.col("denom").isNotNull() & (F.col("numer") >= 0) & (F.col("denom") > 0)
    # One pass: every row is reduced (gcd once per row, in its own column); rows that are
    # not a fraction between 0 and infinity keep a NULL spelling.
    reduced = reduce_fraction(q, "numer", "denom", "_g", "_n", "_d")
    spelled = reduced.select("qty_id", F.when(ok, format_fraction("_n", "_d")).alias("f"))
    return glyphs.with_measures(spelled)


def reduced_fractions_list(spark: SparkSession, base_dir: str, max_denominator: int = 12) -> DataFrame:
    """Reduced fractions between 0 and 1 up to denominator D, spelled from the glyph map:
    ``(r, f, n, d)``."""
    fr = glyphs.reduced_fractions(spark, max_denominator)
    return glyphs.spell_fractions(fr, glyph_map(spark, base_dir)).select("r", "f", "n", "d")


def reduced_fractions_large(spark: SparkSession, base_dir: str, max_denominator: int = 2000) -> DataFrame:
    """All reduced fractions up to denominator 2000, spelled and measured."""
    fr = glyphs.reduced_fractions(spark, max_denominator, partitions=spark.sparkContext.defaultParallelism)
    spelled = glyphs.spell_fractions(fr, glyph_map(spark, base_dir)).select("r", "f", "n", "d")
    return glyphs.with_measures(spelled)


def fraction_glyph_measures(spark: SparkSession, base_dir: str, namespace: str = FRACTIONS_NAMESPACE) -> DataFrame:
    """The fraction table for D = 12 with byte length, character length and slash position,
    stored as ``<namespace>.uf``."""
    out = glyphs.with_measures(reduced_fractions_list(spark, base_dir, 12))
    catalog.ensure_namespace(spark, namespace)
    out.write.mode("overwrite").saveAsTable(f"{namespace}.uf")
    return spark.table(f"{namespace}.uf")


def fraction_bubble_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The D = 12 fraction table as labelled bubbles: x = d, y = n, size = r, label = f."""
    fr = reduced_fractions_list(spark, base_dir, 12)
    return profile.bubble_points(fr, "d", "n", "r", "f", (3.0, 12.0))


def item_label_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact item label with its UTF-8 bytes and code points: ``(item, n_rows, bl, ul)``."""
    q = quantities(spark, base_dir).where(F.col("item").isNotNull())
    return q.groupBy("item").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "item", "n_rows", byte_length("item").alias("bl"), char_length("item").alias("ul"))


def item_totals_print(spark: SparkSession, base_dir: str, namespace: str = FRACTIONS_NAMESPACE) -> DataFrame:
    """The exact total of every item and unit, printed as a mixed number with fraction glyphs: ``(item, unit, n, total, amount)``.

    Items that differ in case or outer blanks are one. Quantities without an item or a usable fraction go to
    ``<namespace>.quantities_left_out``. ``amount`` is NULL if the glyph map can't spell its fraction.
    """
    q = quantities(spark, base_dir)
    usable = F.coalesce(F.col("item").isNotNull() & (F.col("numer") >= 0) & (F.col("denom") > 0), F.lit(False))
    catalog.ensure_namespace(spark, namespace)
    catalog.save_managed(q.where(~usable), f"{namespace}.quantities_left_out", mode="overwrite")
    sums = sum_fractions(q.where(usable).withColumn("item", F.lower(F.trim("item"))), ["item", "unit"], "numer", "denom")
    whole = F.when((F.col("whole") != "0") | (F.col("n") == 0), F.col("whole")).otherwise("")
    return sums.join(reduced_fractions_list(spark, base_dir), ["n", "d"], "left").select(
        "item", "unit", F.col("n_rows").alias("n"), "total", F.concat(whole, F.when(F.col("n") == 0, "").otherwise(F.col("f"))).alias("amount"))


def quantities_delimited_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write quantities as ';'-separated UTF-8 files with a header and read them back with the
    declared schema."""
    path = fresh_dir(spark, "delimited", "quantities")
    delimited.write_delimited(quantities(spark, base_dir), path)
    return delimited.read_delimited(spark, path, QUANTITIES, multi_line=True)


def glyph_map_delimited_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the glyph map as one ';'-separated file (header ``ASCII;UTF8;TYPE``) in file order
    and return the file's lines ``(line_no, line)``."""
    path = fresh_dir(spark, "delimited", "glyph_map")
    gm = glyph_map(spark, base_dir).repartition(1).sortWithinPartitions("row_no")
    delimited.write_delimited(gm.select(F.col("ascii").alias("ASCII"), F.col("utf8").alias("UTF8"),
                                        F.col("kind").alias("TYPE")), path, single_file=True)
    lines = textfiles.read_lines(spark, path + "/*.csv")
    return lines.select("line_no", "line")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what some jobs return, over the raw tables as views.

_FIRST_BY_ASCII_KIND = """
SELECT row_no, ascii, utf8, kind FROM glyph_map WHERE ascii IS NOT NULL AND kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ascii, kind ORDER BY row_no) = 1
"""

FIRST_WINS_SQL = _FIRST_BY_ASCII_KIND

VALIDATE_SQL = """
SELECT row_no, reason IS NULL AS valid, reason FROM (
  SELECT row_no,
         CASE WHEN ascii IS NULL OR utf8 IS NULL OR kind IS NULL THEN 'missing'
              WHEN utf8 = '' THEN 'empty_glyph'
              WHEN kind NOT IN ('P', 'B', 'F') THEN 'bad_kind'
              WHEN row_no > min(row_no) OVER (PARTITION BY ascii, kind) THEN 'duplicate' END AS reason
  FROM glyph_map)
"""

GCD_SQL = """
SELECT qty_id, g, CASE WHEN g <> 0 THEN numer // g END AS numer_red,
       CASE WHEN g <> 0 THEN denom // g END AS denom_red, g = 1 AS is_reduced
FROM (SELECT qty_id, numer, denom, gcd(abs(numer), abs(denom)) AS g FROM quantities)
"""

RATIO_SQL = """
SELECT qty_id, CASE WHEN denom = 0 THEN NULL ELSE CAST(numer AS DOUBLE) / CAST(denom AS DOUBLE) END AS ratio
FROM quantities
"""

_VULGAR = "(VALUES " + ", ".join(f"('{k}', '{v}')" for k, v in
                                 __import__("tabulo.functions.fractions", fromlist=["x"]).VULGAR_FRACTIONS.items()) + \
          ") AS vulgar(vk, vg)"


def _spelled(n: str, d: str) -> str:
    return (f"CASE WHEN {n} IS NULL OR {d} IS NULL OR {n} < 0 OR {d} <= 0 THEN NULL ELSE "
            f"coalesce((SELECT vg FROM {_VULGAR} WHERE vk = CAST({n} AS VARCHAR) || '/' || CAST({d} AS VARCHAR)), "
            f"translate(CAST({n} AS VARCHAR), '0123456789', '⁰¹²³⁴⁵⁶⁷⁸⁹') || '⁄' || "
            f"translate(CAST({d} AS VARCHAR), '0123456789', '₀₁₂₃₄₅₆₇₈₉')) END")


FORMAT_FRACTION_SQL = f"SELECT qty_id, {_spelled('numer', 'denom')} AS f FROM quantities"

UNICODE_RENDER_SQL = f"""
WITH r AS (SELECT qty_id, numer, denom, gcd(abs(numer), abs(denom)) AS g FROM quantities),
s AS (SELECT qty_id, CASE WHEN numer >= 0 AND denom > 0 THEN {_spelled('(numer // g)', '(denom // g)')} END AS f FROM r)
SELECT qty_id, f, CAST(strlen(f) AS INTEGER) AS bl, CAST(length(f) AS INTEGER) AS ul,
       CAST(instr(f, '⁄') AS INTEGER) AS xs
FROM s
"""

GLYPH_LOOKUP_SQL = """
WITH first AS (SELECT ascii, utf8 FROM glyph_map WHERE ascii IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY ascii ORDER BY row_no) = 1),
q AS (SELECT qty_id, CAST(numer AS VARCHAR) || '/' || CAST(denom AS VARCHAR) AS key FROM quantities)
SELECT qty_id, key, CASE WHEN f.ascii IS NOT NULL THEN f.utf8 ELSE key END AS glyph,
       f.ascii IS NOT NULL AS from_map
FROM q LEFT JOIN first f ON q.key = f.ascii
"""

ITEM_LABEL_SQL = """
SELECT item, count(*) AS n_rows, CAST(strlen(item) AS INTEGER) AS bl, CAST(length(item) AS INTEGER) AS ul
FROM quantities WHERE item IS NOT NULL GROUP BY item
"""

ALL_QUANTITIES_SQL = "SELECT * FROM quantities"

DIGITS_TRANSLITERATE_SQL = f"""
WITH m AS ({_FIRST_BY_ASCII_KIND}),
q AS (SELECT qty_id, CAST(numer AS VARCHAR) AS sn, CAST(denom AS VARCHAR) AS sd FROM quantities),
cn AS (SELECT qty_id, i, substr(sn, i, 1) AS ch FROM q, range(1, 40) t(i) WHERE i <= length(sn)),
cd AS (SELECT qty_id, i, substr(sd, i, 1) AS ch FROM q, range(1, 40) t(i) WHERE i <= length(sd)),
jn AS (SELECT qty_id, CASE WHEN count(*) = count(m.utf8) THEN string_agg(m.utf8, '' ORDER BY i) END AS v
       FROM cn LEFT JOIN m ON m.kind = 'P' AND m.ascii = cn.ch GROUP BY qty_id),
jd AS (SELECT qty_id, CASE WHEN count(*) = count(m.utf8) THEN string_agg(m.utf8, '' ORDER BY i) END AS v
       FROM cd LEFT JOIN m ON m.kind = 'B' AND m.ascii = cd.ch GROUP BY qty_id)
SELECT q.qty_id, jn.v AS sup_numer, jd.v AS sub_denom
FROM q LEFT JOIN jn ON q.qty_id = jn.qty_id LEFT JOIN jd ON q.qty_id = jd.qty_id
"""

GLYPH_EXPORT_SQL = """
WITH f AS (
  SELECT row_no,
         list_transform([ascii, utf8, kind], lambda x:
           CASE WHEN x IS NULL THEN '\\N' WHEN x = '' THEN '""'
                WHEN x LIKE '%;%' OR x LIKE '%"%' OR x LIKE '%' || chr(13) || '%' OR x LIKE '%' || chr(10) || '%'
                  THEN '"' || replace(x, '"', '""') || '"'
                ELSE x END) AS parts
  FROM glyph_map)
SELECT 1 AS line_no, 'ASCII;UTF8;TYPE' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY row_no) AS INTEGER), array_to_string(parts, ';') FROM f
"""
