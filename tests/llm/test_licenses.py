"""License notices against a plain comparison of every block with every notice."""

import re

from tabulo.llm.licenses import NOTICES, PHRASES, license_notices


def words(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text):
    all_words = words(text)
    places = sorted((i, label) for phrase, label in PHRASES for i in range(len(all_words)) if all_words[i:i + len(phrase.split())] == phrase.split())
    matches = set()
    for number, block in enumerate(re.split(r"(?<=[.!?])[ \t-\r]+|\n[ \t-\r]*\n", text or "")):
        for label, notice in NOTICES:
            both = set(words(block)) & set(words(notice))
            if 10 * len(both) >= 8 * len(set(words(notice))):
                matches.add((number, len(both) / len(set(words(notice))), len(both), label))
    return len(all_words), places, sorted(matches)


def test_equals_a_plain_search(spark):
    # Made-up texts around the wording of real notices.
    mit, gpl = NOTICES[11][1], NOTICES[8][1]
    texts = [None, "", " .\n", "Use it. MIT License, MIT-license MIT  LICENSE", "summit license, mit licenses", "CC BY\nand cc_by; ccby",
             f"First words.\n\n# {mit.replace(' ', chr(10) + '# ', 3)}, and more.", mit.replace("free of charge", "at no cost"), mit[:60],
             f"Before. {gpl.upper()}! After it all.", "Licensed under the GNU General Public License, version 3.", " ".join(w for w in reversed(words(gpl))),
             *[n for _, n in NOTICES], "plain words " * 20_000 + mit]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, places string").repartition(3)
    found = sorted(((str(r["doc_id"]), r["n_words"], [tuple(p) for p in r["places"]], [tuple(m) for m in r["matches"]]) for r in license_notices(docs).collect()), key=str)
    assert found == sorted(((str(i), *plain(t)) for i, t in rows), key=str)
    assert license_notices(docs.limit(0)).count() == 0


def test_query_takes_the_closest_notice(spark, tmp_path):
    from tabulo.llm.licenses import document_licenses
    texts = ["Licensed under the GNU General Public License, version 3.", NOTICES[5][1], "Permission is granted, free of charge.", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in document_licenses(spark, str(tmp_path)).collect()}
    assert found == {0: (9, 1, 3, 3, "gpl", "gpl,gpl-3.0", 1.0), 1: (14, 0, None, None, "", "cc-by-sa-4.0", 1.0),
                     2: (6, 0, None, None, "", "", 0.0), 3: (0, 0, None, None, "", "", 0.0)}
