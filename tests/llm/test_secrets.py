"""Secret spans and masks against plain regular expressions. All credentials are made up."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from tabulo.llm.secrets import document_secrets, find_secrets, mask

FORMS = (("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""), 6),
         ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24))


def known(text):
    found = [(m.start(), no, m.end(), kind) for no, (kind, form, least) in enumerate(FORMS) for m in form.finditer(text or "") if len(m.group(1)) >= least]
    return sorted(found)


def masked(text, spans):
    out, upto = [], 0
    for start, _, end, _ in spans:
        if start >= upto:
            out.append(text[upto:start])
        upto = max(upto, end)
    return "[secret]".join([*out, text[upto:]])


def made_up(seed, n):
    rnd = random.Random(seed)
    parts = []
    for _ in range(n):
        digits = "".join(rnd.choices("0123456789abcdef", k=rnd.choice((12, 24, 40))))
        parts.append(rnd.choice(("é plain 😀 words", "Password = '", "token:", "api_key=", "AKIA" + "Q7" * rnd.randrange(5, 12), digits,
                                 "".join(rnd.choices("ABCDEFGHabcdefgh+/0123456789xyzXYZ", k=40)))) + rnd.choice((" ", "", "\n", "=")))
    return "".join(parts)


def test_known_forms_and_masks_match_plain_expressions(spark):
    rows = [(i, made_up(i, n)) for i, n in enumerate([3, 10, 50, 254, 255, 256, 257, 900, 2000] * 3)] + [(100, None), (101, ""), (102, made_up(3, 254)), (103, "AKIA" + "A" * 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.withColumn("text_key", F.md5(F.coalesce("text", F.lit("")))).join(find_secrets(docs).drop("text_key"), "doc_id").select(
        "*", mask(F.col("text"), F.col("spans")).alias("masked")).collect()
    assert len(found) == len(rows)
    for row in found:
        base, spans = ([tuple(s[k] for k in ("start", "kind_no", "end", "kind")) for s in row[name]] for name in ("base", "spans"))
        assert base == known(row["text"])
        assert [s for s in spans if s[3] != "random"] == base and spans == sorted(spans)
        assert all(r[2] <= b[0] or b[2] <= r[0] for r in spans if r[3] == "random" for b in base)
        assert row["masked"] == (None if row["text"] is None else masked(row["text"], spans))
    assert any(s["kind"] == "random" for r in found for s in r["spans"])


def test_results_of_all_documents(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    found = document_secrets(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        base = known(texts[row["doc_id"]])
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in base)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest() and set(joined.split(",")) - {""} <= set(row["spans"].split(","))
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[3] == kind for s in base) for kind, _, _ in FORMS]


def test_time_grows_with_matches_not_their_square(spark):
    def seconds(n):
        digests = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(n))
        docs = spark.createDataFrame([(1, digests)], "doc_id long, text string")
        start = time.monotonic()
        found = find_secrets(docs).select(F.size("spans").alias("n"), F.length(mask(F.lit(digests), F.col("spans"))).alias("left")).first()
        assert (found["n"], found["left"]) == (n, 9 * n - 1)
        return time.monotonic() - start
    seconds(1000)
    assert seconds(50_000) <= 6 * seconds(10_000)
