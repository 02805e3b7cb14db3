"""The corpus pipeline: from raw documents to balanced, sharded training data.

Each stage takes the documents that the one before it kept and returns its own
decision in force: all but the last give back the columns of ``docs``. Rows are
told apart by a hash of id and text, so rows without id and repeated ids go
through every stage; rows that repeat both are one document once duplicates are
removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain.llm.contamination import leaked_passages
from filegrain.llm.mixture import anchor_words, sample_to_targets, topic_of
from filegrain.llm.near_texts import near_duplicates
from filegrain.llm.quality import score, train
from filegrain.llm.shards import hilbert_shards
from filegrain.session import scratch_dir
from filegrain.sources.tables import read_table

# Benchmark items of fewer words, such as "Yes", stand in many clean documents and are not looked for.
LEAST_PASSAGE_WORDS = 8


def held_rows(docs: DataFrame) -> DataFrame:
    """Every document as one column ``document``, with the ``row`` that tells it apart and its ``text``.

    The columns of ``docs`` stay inside, so that none can clash with those of a stage."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"),
                       F.xxhash64("doc_id", "text").alias("row"), "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. Documents without text score as the average text does."""
    model = train(docs, read_table(spark, tables_dir, "labels"), "quality")
    carried = {f"_column_{i}": F.col(f"`{name}`") for i, name in enumerate(docs.columns)}
    scored = score(docs, model, keep=carried).where("predicted = 1")
    return scored.select(*[F.col(held).alias(name) for held, name in zip(carried, docs.columns)])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at four bits; texts without words are one group."""
    rows = held_rows(docs)
    groups = near_duplicates(rows, shingle_words=4, max_bits=4, id_col="row")
    kept = groups.where(F.col("component_id") == F.col("row")).select("row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of at least eight words."""
    rows = held_rows(docs)
    items = read_table(spark, tables_dir, "benchmark")
    items = items.where(F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")) >= LEAST_PASSAGE_WORDS)
    leaks = leaked_passages(rows, items, id_col="row")
    return rows.join(leaks.select("row").distinct(), "row", "left_anti").select("document.*")


def sample_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares of the words.

    Documents of rare combinations may come several times, each time as a row of its own."""
    rows = held_rows(docs)
    columns = {"source": F.col("document.source"), "lang": F.col("document.lang"), "topic": topic_of(anchor_words(docs))}
    sampled = sample_to_targets(rows, columns, id_col="row").where("kept")
    copies = sampled.groupBy("row").agg(F.max("copies").alias("copies"))
    return rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def shard_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``: 40 shards along a curve over source, language and size."""
    docs = docs.drop("curve", "shard", "slot")
    rows = held_rows(docs).select("document", "row", F.col("document.source").alias("source"), F.col("document.lang").alias("lang"),
                                  F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    placed = hilbert_shards(rows, ["source", "lang", "bytes"], [F.col("document.doc_id"), "row"], shards=40)
    return placed.select("document.*", "curve", "shard", "slot")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", sample_mixture),
    ("shards", shard_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``, each written as Parquet and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
