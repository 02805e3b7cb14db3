"""Sharding of rows whose columns are called like those the work needs."""

from filegrain.llm.shards import hilbert_shards


def test_column_names_do_not_clash(spark):
    rows = [(i, "s" if i % 3 else None, i, i, "x", None, 0, 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "_value long, source string, _n long, position long, level_0 string, row string, shard int, tie_0 int")
    placed = hilbert_shards(docs, ["source", "_n"], ["_value"], shards=4)
    assert placed.columns == ["_value", "source", "_n", "position", "level_0", "row", "tie_0", "curve", "shard", "slot"]
    assert sorted((r["shard"], r["slot"]) for r in placed.collect()) == [(i, j) for i in range(4) for j in range(5)]
