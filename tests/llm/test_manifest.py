"""The dataset manifest against a plain tree built level by level, on rows that the tests make up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from filegrain.llm import manifest as M

DOCS = "doc_id long, lang string, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of the tree over ``nodes``, from the leaves to the root."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, place):
    found = []
    for level in tree[:-1]:
        found += level[place ^ 1:(place ^ 1) + 1]
        place //= 2
    return found


def record(doc_id, lang, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))


def expected(rows):
    """(doc_id, leaf) -> subroot, root and the digest of the siblings."""
    parts = {}
    for doc_id, lang, text, _ in rows:
        parts.setdefault(lang, []).append((doc_id is not None, doc_id or 0, record(doc_id, lang, text), doc_id))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([leaf for *_, leaf, _ in sorted(parts[lang])]) for lang in order}
    top = levels([trees[lang][-1][0] for lang in order])
    found = []
    for at, lang in enumerate(order):
        for place, (*_, leaf, doc_id) in enumerate(sorted(parts[lang])):
            proof = sha("".join(siblings(trees[lang], place) + siblings(top, at)))
            found.append((doc_id, leaf, trees[lang][-1][0], top[-1][0], proof))
    return found


@pytest.mark.parametrize("block_levels", [2, 10])
def test_manifest_equals_a_tree_built_by_levels(spark, block_levels):
    rows = [(i * 3, "aa", f"text {i}", "clash") for i in range(37)] + [(i, "é", "x" * i, None) for i in range(16)]
    rows += [(5, None, None, None), (6, "", "", "x"), (None, "aa", "no id", "x"), (0, "aa", "text 0", "clash"),
             (7, "long", "word " * 100_000, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn(
        "leaf", M.record_digest([F.col("doc_id"), F.col("lang"), F.col("text")]))
    made = M.merkle_manifest(docs, "leaf", "lang", "doc_id", block_levels)
    found = made.withColumns({"proof": M.proof_digest(F.col("witness")), "folded": M.folded(F.col("leaf"), F.col("witness")),
                              "other": M.folded(F.sha2("leaf", 256), F.col("witness"))}).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found], key=key) == sorted(expected(rows), key=key)
    assert all(r.folded == r.root != r.other for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "aa", "text", None)], DOCS).withColumn("leaf", M.record_digest([F.col("text")]))
    row = M.merkle_manifest(one, "leaf", "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root == sha("4:text") and row.witness == []
    assert M.merkle_manifest(one.where("false"), "leaf", "lang", "doc_id").count() == 0
