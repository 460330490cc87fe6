"""DataFrame-to-DataFrame operators: dedupe, sampling, profiles, models, glyphs, lines."""
