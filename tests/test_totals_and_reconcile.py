"""Exact totals, profiles in text, names, growth scores, copies and predictor sets against plain versions."""

import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tabulo.operators.reconcile import reconcile
from tabulo.operators.totals import nearest_mixed
from tabulo.plans import fractions, pupils
from tabulo.sources.catalog import ensure_namespace
from tests.compare import assert_same


def test_growth_scores(spark, duck, sf001):
    assert_same(pupils.pupil_growth_scores(spark, sf001), duck, pupils.GROWTH_SCORES_SQL)


def test_names_unify(spark, sf001):
    stored = Counter(r["name"] for r in pupils.pupils(spark, sf001).select("name").collect())
    shown, spellings = defaultdict(Counter), Counter()
    for name, n in stored.items():
        form = unicodedata.normalize("NFC", name.strip(" "))
        shown[form.lower()][form] += n
        spellings[form.lower()] += 1
    expected = {(key, min(forms, key=lambda f: (-forms[f], f)), sum(forms.values()), spellings[key]) for key, forms in shown.items()}
    assert {tuple(r) for r in pupils.pupil_names_unify(spark, sf001, "test_names").collect()} == expected
    keys = {r["name"]: r["name_key"] for r in spark.table("test_names.pupil_spellings").collect()}
    assert keys == {name: unicodedata.normalize("NFC", name.strip(" ")).lower() for name in stored}


def test_item_totals(spark, sf001):
    rows = fractions.quantities(spark, sf001).collect()
    glyphs = {Fraction(r["n"], r["d"]): r["f"] for r in fractions.reduced_fractions_list(spark, sf001).collect()}
    used = [r for r in rows if r["item"] is not None and r["numer"] is not None and r["denom"] is not None and r["numer"] >= 0 and r["denom"] > 0]
    totals, counts = defaultdict(Fraction), Counter()
    for r in used:
        key = (r["item"].strip(" ").lower(), r["unit"])
        totals[key] += Fraction(r["numer"], r["denom"])
        counts[key] += 1
    steps = [Fraction(0), *sorted(glyphs), Fraction(1)]
    found = {(r["item"], r["unit"]): r for r in fractions.item_totals_print(spark, sf001, "test_totals").collect()}
    assert set(found) == set(totals)
    for key, total in totals.items():
        near = min((int(total) + s for s in steps), key=lambda v: (abs(v - total), v))
        whole, part = int(near), near % 1
        text = (str(whole) if whole or not part else "") + (glyphs[part] if part else "") if not part or glyphs[part] is not None else None
        assert (found[key]["n"], found[key]["total"], found[key]["amount"]) == (counts[key], float(total), text)
    assert spark.table("test_totals.quantities_left_out").count() == len(rows) - len(used)


def test_nearest_mixed_number():
    assert nearest_mixed(Fraction(1, 24), 12) == ("0", 0, 1)
    assert nearest_mixed(Fraction(23, 24), 12) == ("0", 11, 12)
    assert nearest_mixed(Fraction(47, 24) + Fraction(1, 10**30), 12) == ("2", 0, 1)
    assert nearest_mixed(Fraction(10**30) + Fraction(1, 2), 12) == (str(10**30), 1, 2)


def test_reconcile(spark):
    old = [(1, "a", 1.0), (2, None, float("nan")), (3, "c ", 3.0), (4, "d", None), (5, "e", float("nan"))]
    new = [(1, "a", 1.0), (2, "b", None), (3, "c", 3.5), (4, None, None), (6, "f", 6.0), (7, None, None)]
    ensure_namespace(spark, "test_reconcile")
    schema = "id long, name string, size double"
    found = reconcile(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id", "test_reconcile.apart", "test_reconcile.sides")
    assert [tuple(r) for r in found.collect()] == [("id", 4, 0, 1, 2), ("name", 1, 1, 1, 1), ("size", 2, 1, 1, 0)]
    assert {tuple(r) for r in spark.table("test_reconcile.apart").collect()} == {
        (2, "name", None, "b"), (2, "size", "NaN", None), (3, "name", "c ", "c"), (3, "size", "3.0", "3.5"), (4, "name", "d", None)}
    assert {tuple(r) for r in spark.table("test_reconcile.sides").collect()} == {(5, "original"), (6, "copy"), (7, "copy")}
