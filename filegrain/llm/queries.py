"""The corpus operations over stored tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain.llm.contamination import leaked_passages
from filegrain.llm.folds import held_out
from filegrain.llm.languages import identify, language_dictionaries
from filegrain.llm.line_templates import drop_recurring_lines
from filegrain.llm.manifest import folded, merkle_manifest, proof_digest, record_digest
from filegrain.llm.mixture import anchor_words, sample_to_targets, topic_of
from filegrain.llm.near_vectors import near_duplicate_vectors
from filegrain.llm.near_texts import near_duplicates
from filegrain.llm.personal import KINDS, listed, personal_spans
from filegrain.llm.quality import score, train
from filegrain.llm.repeated_passages import cut_passages, repeated_passages
from filegrain.llm.shards import hilbert_shards
from filegrain.llm.token_lengths import count_tokens, default_vocabulary, length_histogram
from filegrain.llm.whitening import whiten
from filegrain.sources.tables import read_table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the ids is held out of the model."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_dictionaries(docs.where(~held_out()))
    return identify(docs, model, keep={"held_out": held_out()}).select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "accepted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the ids is held out of the model."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out()), "quality")
    return score(docs, model, keep={"held_out": held_out()}).select("doc_id", "held_out", "score", "predicted")


def document_token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents have each length in tokens, and the tokens that any context limit keeps."""
    return length_histogram(count_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the least id among its near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after passages of 50 words that earlier documents have."""
    docs = read_table(spark, tables_dir, "documents")
    cut = cut_passages(docs, repeated_passages(docs, window=50))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    kept_words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(kept_words, 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.95."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.95)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return leaked_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards along a curve over source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert_shards(docs, ["source", "lang", "size"], ["text_crc32", "doc_id"], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template ten documents share."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a sample keeps that evens out sources, languages and topics."""
    docs = read_table(spark, tables_dir, "documents")
    return sample_to_targets(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(anchor_words(docs))})


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a leaf of one manifest, each proof tried on a record that may have been tampered with.

    In every seventh document, by a hash of its id, the stored length is off by one; its proof must fail."""
    docs = read_table(spark, tables_dir, "documents")
    record = lambda n_chars: record_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", record(F.col("n_chars")).alias("leaf"),
                         record(F.col("n_chars") + F.when(altered, 1).otherwise(0)).alias("found"))
    manifest = merkle_manifest(leaves, leaf="leaf", part="lang", order="doc_id")
    return manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")).alias("proof_sha256"),
                           folded(F.col("found"), F.col("witness")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's coordinates on the four components of largest variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=4)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and telephone numbers in every document."""
    found = personal_spans(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
