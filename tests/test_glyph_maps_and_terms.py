"""Map refresh, term search and fractions in text, against plain Python versions."""

import re

import pytest

from tabulo.operators.glyphs import spell_text, transliterate
from tabulo.operators.term_search import find_terms
from tabulo.plans import fractions

MAP = "row_no long, ascii string, utf8 string, kind string"


def plain_hits(line, terms):
    for term in terms:
        places = [i + 1 for i in range(len(line)) if line.startswith(term, i)]
        if places:
            yield term, places[0], len(places)


def test_terms_that_overlap(spark):
    lines = ["aaaa", "a1/10 é1/10", "", None, "no such"]
    df = spark.createDataFrame(list(enumerate(lines)), "id int, line string")
    terms = ["aa", "a", "1/10", "1/1", "10", "é", "é1", ""]
    found = {tuple(r) for r in find_terms(df, terms, ["id"]).collect()}
    assert found == {(i, *hit) for i, line in enumerate(lines) for hit in plain_hits(line or "", [t for t in terms if t])}
    assert find_terms(df, [""], ["id"]).count() == 0


@pytest.fixture(scope="module")
def glyph_rows(spark):
    rows = [(1, "1/2", "½", "F"), (2, "1/2", "x", "F"), (3, "3/4", "", "F"), (4, None, "y", "P"), (5, "9", "⁹", None),
            *[(10 + i, str(i), g, "P") for i, g in enumerate("⁰¹²³⁴⁵⁶⁷⁸")], *[(20 + i, str(i), g, "B") for i, g in enumerate("₀₁₂₃₄₅₆₇₈")]]
    return spark.createDataFrame(rows, MAP)


def test_fractions_in_text(spark, glyph_rows):
    texts = {"1/2 cup": ("½ cup", 1), "11/2, 3/4": ("¹¹⁄₂, ³⁄₄", 2), "on 1/2/26 or 0.1/2": ("on 1/2/26 or 0.1/2", 0), "a1/2 1/2b é1/2": ("a1/2 1/2b é1/2", 0),
             "1/9 of 1/2.": ("1/9 of ½.", 1), "": ("", 0), "(1/2)(1/2)": ("(½)(½)", 2), None: (None, None)}
    df = spark.createDataFrame([(t, t) for t in texts], "key string, text string")
    once = spell_text(df, glyph_rows, "text", "n")
    found = {r["key"]: (r["text"], r["n"]) for r in once.collect()}
    assert {k: v for k, v in found.items() if k is not None} == {k: v for k, v in texts.items() if k is not None} and found[None][0] is None
    assert {r["key"]: (r["text"], r["n"]) for r in spell_text(once.drop("n"), glyph_rows, "text", "n").where("key IS NOT NULL").collect()} == {
        k: (v[0], 0) for k, v in texts.items() if k is not None}
    with pytest.raises(Exception, match="no glyph for 9"):
        spell_text(df, glyph_rows, "text", "n", on_missing="error").collect()


@pytest.mark.parametrize("alphabet", [None, "0123456789-"])
def test_characters_without_a_glyph(spark, glyph_rows, alphabet):
    df = spark.createDataFrame([("12",), ("1-2",), ("",), (None,)], "s string")

    def spelled(on_missing):
        return {r["s"]: r["o"] for r in transliterate(df, "s", glyph_rows, "P", "o", alphabet, on_missing).collect()}
    assert spelled("null") == {"12": "¹²", "1-2": None, "": "", None: None}
    assert spelled("keep") == {"12": "¹²", "1-2": "¹-²", "": "", None: None}
    with pytest.raises(Exception, match="no glyph for -"):
        spelled("error")
    with pytest.raises(ValueError):
        spelled("drop")


def test_text_fraction_rule_agrees_with_a_plain_scan():
    from tabulo.operators.glyphs import TEXT_FRACTION
    pattern = re.compile(TEXT_FRACTION.replace(r"\p{L}\p{Nd}", r"a-z0-9"))
    assert pattern.findall("1/2 11/25 1/2x 3/4/5 .1/2 7/8. (5/6)") == ["1/2", "11/25", "7/8", "5/6"]
