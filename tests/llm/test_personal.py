"""Personal data against Python's own pattern search. All addresses and numbers here are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from filegrain.llm.personal import KINDS, listed, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def certain(text):
    spans = [(m.start(), i, m.end()) for i, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "")
             if passes(kind, m[0])]
    return ",".join(f"{KINDS[i]}:{start}:{end}" for start, i, end in sorted(spans))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices("a1+@.- (%_é\n𝄞2", k=rng.randint(0, 60))) for _ in range(1500)]
    made += ["a@b.c_x@d.e", "1.2.3.4.5.6.7.8", "999.1.1.1 001.02.3.255", "4111 1111 1111 1111", "4111-1111 1111 1112",
             "+1 (555) 010-2345", "+1 2", "", None, " ", "é𝄞 me@example.com, 10.0.0.1"]
    # Runs that a backtracking search would take for ever on, or that would overflow its stack.
    made += ["1" * 300_000, "a" * 300_000, "a." * 100_000 + "@", "x@" + "a." * 100_000 + "b", "1 " * 100_000, "a@b.c " * 20_000]
    return made


def test_certain_spans_equal_a_plain_search(spark, texts):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)],
                                 "doc_id long, text string, kind string, hit string")
    found = {r.doc_id: r.s for r in personal_spans(docs, rounds=1).select("doc_id", F.sha2(listed(F.col("certain")), 256).alias("s")).collect()}
    quick = {i: text for i, text in enumerate(texts) if text is None or len(text) < 200_000}
    assert len(found) == len(texts)
    assert {i: found[i] for i in quick} == {i: hashlib.sha256(certain(text).encode()).hexdigest() for i, text in quick.items()}


def test_trees_add_spans_that_look_like_certain_ones(spark):
    rng = random.Random(6)
    number = lambda: f"1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    rows = [(i, f"some words then +{number()} and more") for i in range(400)]
    rows += [(i, f"sold 1{rng.randint(10**6, 10**9)} pieces of it") for i in range(400, 800)]
    rows += [(1000, "some words then 1 (555) 010-2345 and more"), (1001, "nothing here"), (None, None), (1002, "sold 12345678 pieces")] * 2
    found = personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", listed(F.col("spans")).alias("s"))
    spans = {r.doc_id: r.s for r in found.collect()}
    assert found.count() == len(rows)
    assert spans[1000] == "phone:16:32" and spans[0] == "phone:16:33"
    assert not any(spans[i] for i in [*range(400, 800), 1001, 1002, None])


def test_no_rows(spark):
    assert personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
