"""The corpus pipeline, stage by stage, on small tables of made-up texts with odd rows and awkward column names."""

import random

import pytest

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _copies int, _value string, row int, document string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(4)
    good, bad = [["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(80)] for letters in ("abcdefgh", "qrstuvwx")]
    text = lambda words, n=40: " ".join(rng.choices(words, k=n))
    passage, near = text(good, 30), text(good, 60)
    texts = [text(good) for _ in range(60)] + [text(bad) for _ in range(30)]
    texts += [f"{text(good)} {passage} {text(good)}", near, near, near + " " + good[0], f"Yes {text(good)}", None, "", " \n"]
    rows = [(i, t, ("en", "de", None)[i % 3], "web" if i % 4 else "books", 1, 1, "v", 2, "d") for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[7], None, None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, "Yes"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_does_its_part_whatever_the_columns_are_called(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids, columns = {}, docs.columns
    for name, stage in P.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == columns + (["curve", "shard", "slot"] if name == "shards" else [])
    assert set(range(60)) <= set(ids["quality"]) and not set(range(60, 90)) & set(ids["quality"])
    kept = ids["near_duplicates"]
    assert len(kept) == len(set(kept)) and len({91, 92, 93} & set(kept)) == 1 and {*range(60), 90, 94} - {7} <= set(kept)
    assert set(kept) - set(ids["benchmark_leaks"]) == {90}
    assert set(ids["mixture"]) <= set(ids["benchmark_leaks"]) and sorted(map(str, ids["shards"])) == sorted(map(str, ids["mixture"]))


def test_an_empty_table_goes_through(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in P.STAGES:
        assert stage(spark, docs, tables).count() == 0
