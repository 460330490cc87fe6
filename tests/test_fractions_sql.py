"""Fraction and glyph jobs against independent DuckDB statements of their results."""

import pytest

from tabulo.plans import fractions
from tests.compare import assert_same

CASES = [
    (fractions.glyph_map_first_wins, fractions.FIRST_WINS_SQL),
    (fractions.glyph_map_validate, fractions.VALIDATE_SQL),
    (fractions.quantity_gcd, fractions.GCD_SQL),
    (fractions.quantity_ratio, fractions.RATIO_SQL),
    (fractions.quantity_format_fraction, fractions.FORMAT_FRACTION_SQL),
    (fractions.quantity_unicode_render, fractions.UNICODE_RENDER_SQL),
    (fractions.quantity_glyph_lookup, fractions.GLYPH_LOOKUP_SQL),
    (fractions.quantity_digits_transliterate, fractions.DIGITS_TRANSLITERATE_SQL),
    (fractions.item_label_measures, fractions.ITEM_LABEL_SQL),
    (fractions.quantities_delimited_roundtrip, fractions.ALL_QUANTITIES_SQL),
    (fractions.glyph_map_delimited_export, fractions.GLYPH_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, job, sql):
    assert_same(job(spark, sf001), duck, sql)
