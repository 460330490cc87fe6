"""Fractions as Column expressions: gcd, true division and Unicode spelling.

Spark SQL has no ``gcd``; Euclid's algorithm runs as an ``aggregate`` fold over a
bounded sequence. By Lamé's theorem the number of steps is below
``log_phi(sqrt(5) * min(a, b)) + 2``, at most 92 for 64-bit values, and each row
folds only as many steps as its smaller value needs. The fold is interpreted, so
``with_gcd`` first runs a fixed number of steps as plain projections (inside
generated code) and leaves the fold to the rows that still need more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.functions.numeric import col
from tabulo.functions.text import FRACTION_SLASH

# Superscript and subscript forms of the digits 0-9.
SUPERSCRIPT_DIGITS = "⁰¹²³⁴⁵⁶⁷⁸⁹"
SUBSCRIPT_DIGITS = "₀₁₂₃₄₅₆₇₈₉"

# The 18 single-glyph vulgar fractions, U+00BC-U+00BE and U+2150-U+215E, by their n/d text.
VULGAR_FRACTIONS = {
    "1/4": "¼", "1/2": "½", "3/4": "¾",
    "1/7": "⅐", "1/9": "⅑", "1/10": "⅒", "1/3": "⅓", "2/3": "⅔", "1/5": "⅕", "2/5": "⅖",
    "3/5": "⅗", "4/5": "⅘", "1/6": "⅙", "5/6": "⅚", "1/8": "⅛", "3/8": "⅜", "5/8": "⅝", "7/8": "⅞",
}

_PHI = (1 + 5 ** 0.5) / 2
_MAX_STEPS = 92


def gcd(a: str | Column, b: str | Column) -> Column:
    """Greatest common divisor of |a| and |b|; ``gcd(x, 0) = |x|``; NULL if either is NULL."""
    x, y = F.abs(col(a).cast("bigint")), F.abs(col(b).cast("bigint"))
    small = F.least(x, y).cast("double")
    steps = F.least(F.lit(_MAX_STEPS),
                    (F.ceil(F.log(_PHI, small * math.sqrt(5) + 1)) + 2).cast("int"))
    start = F.struct(x.alias("x"), y.alias("y"))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.greatest(steps, F.lit(1))),
        start,
        lambda acc, _: F.when(acc["y"] == 0, acc).otherwise(
            F.struct(acc["y"].alias("x"), (acc["x"] % acc["y"]).alias("y"))),
        lambda acc: acc["x"],
    )
    return F.when(x.isNotNull() & y.isNotNull(), folded)


def is_coprime(a: str | Column, b: str | Column) -> Column:
    return gcd(a, b) == 1


# Euclid steps run as projections before the fold: every pair whose smaller value is
# below the 18th Fibonacci number (2,584) is finished within them.
UNROLLED_STEPS = 16


def with_gcd(df: DataFrame, a: str | Column, b: str | Column, out: str = "g") -> DataFrame:
    """Add ``out = gcd(|a|, |b|)`` (as ``gcd``), running the first Euclid steps in generated code.

    Each step is its own projection of two columns, so no expression is repeated; the
    interpreted fold only runs for rows whose remainder is still non-zero after them.
    ``out`` comes from exploding a one-element array: a filter on it then stays above
    the steps instead of being pushed down with every step's definition copied into it.
    """
    cur = df.withColumns({"_gx": F.abs(col(a).cast("bigint")), "_gy": F.abs(col(b).cast("bigint"))})
    x, y = F.col("_gx"), F.col("_gy")
    for _ in range(UNROLLED_STEPS):
        done = y == 0
        cur = cur.withColumns({"_gx": F.when(done, x).otherwise(y), "_gy": F.when(done, y).otherwise(x % y)})
    result = F.when(y == 0, x).otherwise(gcd(x, y))
    return cur.select("*", F.explode(F.array(result)).alias(out)).drop("_gx", "_gy")


def ratio(n: str | Column, d: str | Column) -> Column:
    """``n / d`` as a double (true division); NULL when either is NULL or ``d`` is 0."""
    den = col(d).cast("double")
    return F.try_divide(col(n).cast("double"), F.when(den != 0, den))


def fraction_key(n: str | Column, d: str | Column) -> Column:
    """The text ``n/d`` in decimal with an ASCII slash; NULL when either is NULL."""
    return F.concat(col(n).cast("string"), F.lit("/"), col(d).cast("string"))


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def format_fraction(n: str | Column, d: str | Column) -> Column:
    """Spell ``n/d`` with the built-in glyphs: a single vulgar fraction glyph when one exists,
    else superscript digits, U+2044 FRACTION SLASH, subscript digits. The input is not reduced.
    NULL when either is NULL, ``n < 0`` or ``d <= 0``."""
    n, d = col(n).cast("bigint"), col(d).cast("bigint")
    key = fraction_key(n, d)
    composed = F.concat(F.translate(n.cast("string"), "0123456789", SUPERSCRIPT_DIGITS),
                        F.lit(FRACTION_SLASH),
                        F.translate(d.cast("string"), "0123456789", SUBSCRIPT_DIGITS))
    single = F.try_element_at(_literal_map(VULGAR_FRACTIONS), key)
    return F.when(n.isNotNull() & d.isNotNull() & (n >= 0) & (d > 0), F.coalesce(single, composed))


def reduce_fraction(df: DataFrame, n: str, d: str, g_col: str = "g", n_col: str = "n_red",
                    d_col: str = "d_red") -> DataFrame:
    """Add ``g = gcd(|n|, |d|)`` and the reduced parts ``n/g`` and ``d/g`` (NULL when g is 0).

    ``g`` is computed once per row, in its own column, and the divisions reference it.
    """
    out = with_gcd(df, n, d, g_col)
    nz = F.when(F.col(g_col) != 0, F.col(g_col))
    return out.withColumns({n_col: F.call_function("div", F.col(n).cast("bigint"), nz),
                            d_col: F.call_function("div", F.col(d).cast("bigint"), nz)})
