"""Fractions, gcd and glyph lookups against the fraction table's known figures."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tabulo.functions.fractions import format_fraction, gcd, with_gcd
from tabulo.operators import glyphs
from tabulo.plans import fractions


def test_reduced_fractions_table(spark, sf001):
    rows = fractions.fraction_glyph_measures(spark, sf001).collect()
    assert len(rows) == 45
    per_d = {}
    for r in rows:
        per_d[r["d"]] = per_d.get(r["d"], 0) + 1
    assert [per_d[d] for d in range(2, 13)] == [1, 2, 2, 4, 2, 6, 4, 6, 4, 10, 4]
    assert sum(r["r"] for r in rows) == 22.5
    assert (sum(r["bl"] for r in rows), sum(r["ul"] for r in rows), sum(r["xs"] for r in rows)) == (340, 118, 56)
    f = {(r["n"], r["d"]): r["f"] for r in rows}
    assert f[(1, 2)] == "½" and f[(2, 7)] == "²⁄₇" and f[(11, 12)] == "¹¹⁄₁₂"


def test_large_table_size(spark, sf001):
    assert fractions.reduced_fractions_large(spark, sf001).count() == 1_216_587


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**62, 2**62), st.integers(-2**62, 2**62)), min_size=1, max_size=30))
def test_gcd_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(gcd("a", "b")).collect()]
    assert got == [math.gcd(a, b) for a, b in pairs]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**62, 2**62), st.integers(-3000, 3000)),
                          st.one_of(st.none(), st.integers(-2**62, 2**62), st.integers(-3000, 3000))),
                min_size=1, max_size=30))
def test_with_gcd_matches_python(spark, pairs):
    df = spark.createDataFrame(list(enumerate(pairs)), "i long, p struct<a: long, b: long>").select("i", "p.*")
    got = {r["i"]: r["g"] for r in with_gcd(df, "a", "b").collect()}
    want = {i: None if a is None or b is None else math.gcd(a, b) for i, (a, b) in enumerate(pairs)}
    assert got == want
    # A filter on the result must plan without copying the unrolled steps into it.
    ones = {r["i"] for r in with_gcd(df, "a", "b").where("g = 1").collect()}
    assert ones == {i for i, g in want.items() if g == 1}


def test_fraction_pairs_exact_and_even(spark):
    for top in (2, 3, 12, 301):
        got = sorted(tuple(r) for r in glyphs.fraction_pairs(spark, top, 3).collect())
        assert got == sorted((n, d) for d in range(2, top + 1) for n in range(1, d))
        red = sorted((r["n"], r["d"]) for r in glyphs.reduced_fractions(spark, top, 3).collect())
        assert red == sorted((n, d) for d in range(2, top + 1) for n in range(1, d) if math.gcd(n, d) == 1)
    sizes = glyphs.fraction_pairs(spark, 2000, 8).rdd.glom().map(len).collect()
    assert max(sizes) - min(sizes) <= 1


def test_gcd_worst_case_fibonacci(spark):
    a, b = 1, 1
    while b < 2**62:
        a, b = b, a + b
    df = spark.createDataFrame([(a, b)], "a long, b long")
    assert df.select(gcd("a", "b")).collect()[0][0] == 1


def test_format_fraction_builtin_glyphs(spark):
    df = spark.createDataFrame([(2, 4), (7, 4), (0, 5), (1, 2), (-1, 3), (1, 0), (None, 2)], "n long, d long")
    got = [r[0] for r in df.select(format_fraction("n", "d")).collect()]
    assert got == ["²⁄₄", "⁷⁄₄", "⁰⁄₅", "½", None, None, None]


def test_bubble_radius_range(spark, sf001):
    rows = fractions.fraction_bubble_points(spark, sf001).collect()
    assert min(r["radius"] for r in rows) == 3.0 and max(r["radius"] for r in rows) == 12.0


def test_transliteration_with_and_without_an_alphabet(spark):
    # A small made-up glyph map: duplicates, an empty glyph, a NULL glyph, a non-BMP key.
    gm = spark.createDataFrame(
        [(1, "1", "¹", "P"), (2, "2", "²", "P"), (3, "1", "X", "P"), (4, "-", "⁻", "P"), (5, "0", "", "P"),
         (6, "9", None, "P"), (7, "𝟙", "𝟙", "P"), (8, "3", "³", "B")],
        "row_no long, ascii string, utf8 string, kind string")
    src = spark.createDataFrame([(i, s) for i, s in enumerate(["12", "-21", "10", "19", "3", "", None, "𝟙1"])],
                                "id long, s string")
    want = {0: "¹²", 1: "⁻²¹", 2: "¹", 3: None, 4: None, 5: "", 6: None, 7: "𝟙¹"}

    def run(gmap, alphabet=None):
        return {r["id"]: r["t"] for r in glyphs.transliterate(src, "s", gmap, "P", "t", alphabet).collect()}

    assert run(gm) == run(gm, glyphs.NUMBER_CHARACTERS + "𝟙") == want
    assert run(gm, glyphs.NUMBER_CHARACTERS) == {**want, 7: None}
    multi = gm.unionByName(spark.createDataFrame([(9, "z", "zz", "P")], gm.schema))
    assert run(multi) == run(multi, glyphs.NUMBER_CHARACTERS + "𝟙z") == want


def test_lookup_takes_the_earliest_row(spark):
    gm = spark.createDataFrame([(2, "1/2", "late", "F"), (1, "1/2", "½", "P"), (3, None, "x", "F"), (4, "0", None, "P")],
                               "row_no long, ascii string, utf8 string, kind string")
    keys = spark.createDataFrame([("1/2",), ("1/2",), ("7",), ("0",), (None,)], "key string")
    out = glyphs.lookup_first(keys, gm, "key", "glyph", fallback=keys["key"], flag_col="found").collect()
    assert sorted(map(tuple, out), key=str) == sorted(
        [("1/2", True, "½"), ("1/2", True, "½"), ("7", False, "7"), ("0", True, None), (None, False, None)], key=str)
