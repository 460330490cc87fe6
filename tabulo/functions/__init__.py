"""Column expressions: NaN-aware numerics, fractions and glyphs, text measures."""
