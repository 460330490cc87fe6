"""Periodic runs against plain searches, on small sequences and on made-up texts."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulo.llm.periodic_runs import collapse_runs, lyndon_array, run_report, runs_of

loops = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 7)), max_size=4)


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            end, at = at + period, at + 1
            smaller = (all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, period))
            if end - start >= max(6, 4 * period) and not any(smaller):
                found.add((start, end, period))
    return found


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=12))
def test_lyndon_array(words):
    def is_lyndon(part):
        return all(part < part[i:] for i in range(1, len(part)))
    assert lyndon_array(words) == [max(k for k in range(1, len(words) - i + 1) if is_lyndon(words[i:i + k])) for i in range(len(words))]


@settings(max_examples=300, deadline=None)
@given(loops)
def test_runs_of_sequences(parts):
    words = [w for part, times in parts for w in part * times]
    assert runs_of(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_collapsed_texts(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "A a A a A a", "x é é é é é é é é y", "one two\tone two\none two one two one end"]
    for i in range(60):
        plain = [f"w{rnd.randrange(50)}" for _ in range(rnd.randrange(200))]
        loop = [f"w{rnd.randrange(50)}" for _ in range(rnd.randrange(1, 9))] * rnd.randrange(2, 9)
        texts.append(" ".join(plain[:60] + loop + plain[60:] + loop[1:]))
    rows = [*enumerate(texts), (None, texts[4]), (3, texts[9])]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, runs string").repartition(3)

    def expected(text):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        gone = {at for start, end, period in runs for at in range(start + period, end)}
        return [(s, e - s, p) for s, e, p in sorted(runs, key=lambda r: (r[0], r[2]))], " ".join(w for i, w in enumerate(words) if i not in gone)
    found = collapse_runs(docs).collect()
    assert sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["text"]) for r in found) == sorted((str(i), *expected(t)) for i, t in rows)
    assert any(r["runs"] for r in found) and collapse_runs(docs.limit(0)).count() == 0

    report = {r["doc_id"]: r for r in run_report(docs.where("doc_id <> 3")).collect()}
    assert tuple(report[4])[1:6] == (1, 0, 6, 1, 6000) and tuple(report[0])[1:6] == (0, None, None, None, None)
    assert report[7]["exponent_milli"] == 4500 and report[7]["runs_sha256"] == hashlib.sha256(b"0,9,2\n").hexdigest()
    assert report[7]["collapsed_sha256"] == hashlib.sha256(b"one two end").hexdigest()
