"""The manifest against a plain tree, on small rows with odd ones among them."""

import hashlib

from pyspark.sql import functions as F

from tabulo.llm.merkle import verified

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def plain(rows, change):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [levels([leaf(r) for r in group]) for group in members]
    top = levels([tree[-1][0] for tree in trees])
    found = []
    for number, (group, tree) in enumerate(zip(members, trees, strict=True)):
        for at, row in enumerate(group):
            fold, siblings, path = leaf(change(row)), [], [*((level, at // 16**k) for k, level in enumerate(tree[:-1])),
                                                            *((level, number // 16**k) for k, level in enumerate(top[:-1]))]
            for level, place in path:
                run, place = level[place // 16 * 16:place // 16 * 16 + 16], place % 16
                siblings += run[:place] + run[place + 1:]
                fold = digest(*run[:place], fold, *run[place + 1:])
            found.append((row[0], tree[0][at], tree[-1][0], top[-1][0], digest(*siblings), fold, fold == top[-1][0]))
    return sorted(found, key=str)


def test_equals_a_plain_tree(spark):
    rows = [(i, f"s{i % 20}" if i % 3 else "s0", "en", i, f"Text {i} é") for i in range(700)]
    rows += [(5, None, None, None, None), (6, "", "en", 0, ""), (None, "s1", None, None, "No id"), (None, "s1", None, None, "No id"), (7, "s1", "en", 7, "Text 7 é"),
             (8, "=", "x", -1, "5:x"), (9, "^", "x", 1, "long " * 50_000)]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], SCHEMA).repartition(5)
    # Made-up damage: some texts lose their capital.
    found = verified(docs, {"text": F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text"))}).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, lambda r: (*r[:4], r[4].lower()) if r[0] is not None and r[0] % 7 == 0 and r[4] else r)
    assert {r["doc_id"] for r in found if not r["verified"]} >= {7, 14, 693}


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "T", "")], SCHEMA)
    row = verified(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"] and row["proof_sha256"] == digest()
    assert verified(docs.limit(0)).count() == 0
