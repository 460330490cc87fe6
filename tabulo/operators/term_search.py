"""Find many exact terms in text lines at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabulo.session import ship_package


def find_terms(lines: DataFrame, terms: list[str], keys: list[str], line: str = "line") -> DataFrame:
    """Every line and term it holds: ``(*keys, term, first_pos, n_hits)``.

    ``first_pos`` is where the term first starts, in code points from 1; ``n_hits`` counts all places where it
    starts, overlapping ones and those inside longer terms included. Terms are compared code point by code point.

    All terms are looked for in one pass over a line (an Aho-Corasick automaton, built once per task), so thousands
    of terms cost little more than one. ``terms`` is sent to every task. Empty terms and NULL lines have no hits.
    """
    wanted = sorted({t for t in terms if t})
    fields = [lines.schema[k] for k in keys]
    schema = T.StructType([*fields, T.StructField("term", T.StringType()), T.StructField("first_pos", T.IntegerType()), T.StructField("n_hits", T.IntegerType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for term in wanted:
            automaton.add_word(term, term)
        if not wanted:
            return
        automaton.make_automaton()
        for batch in batches:
            rows, found, first, hits = [], [], [], []
            for at, text in enumerate(batch.column(len(keys)).to_pylist()):
                here: dict[str, list[int]] = {}
                for end, term in automaton.iter(text or ""):
                    here.setdefault(term, []).append(end - len(term) + 2)
                for term, places in here.items():
                    rows.append(at)
                    found.append(term)
                    first.append(places[0])
                    hits.append(len(places))
            index = pa.array(rows, pa.int64())
            yield pa.record_batch([*[batch.column(i).take(index) for i in range(len(keys))], pa.array(found, pa.string()),
                                   pa.array(first, pa.int32()), pa.array(hits, pa.int32())], schema.names)

    ship_package(lines.sparkSession)
    return lines.select(*keys, line).mapInArrow(search, schema)
