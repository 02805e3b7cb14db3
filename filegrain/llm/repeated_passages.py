"""Passages of many words that stand in more than one document.

Every run of ``window`` words has a Rabin-Karp hash. To count all of them
without moving them all, each run is first represented by an anchor, the least
hash among the shorter runs inside it: equal runs have equal anchors, and one
anchor serves many neighbouring runs. Only runs whose anchor occurs in several
documents are hashed in full and counted. Runs that an earlier document has too
merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filegrain.llm.words import hashed_texts, lowest, mix, roll, text_bytes, word_bounds
from filegrain.session import materialize

LAST_ID = (1 << 63) - 1


def anchored_windows(counts: np.ndarray, hashes: np.ndarray, window: int):
    """For the words of several texts: text number, start in the text and anchor of every run of ``window`` words."""
    short = max(1, window * 2 // 5)
    anchors = lowest(mix(roll(hashes, short)), window - short + 1)
    text = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
    whole = np.flatnonzero(text[: len(anchors)] == text[len(text) - len(anchors):]) if len(anchors) else np.zeros(0, int)
    text = text[whole]
    return whole, text, whole - counts[text], anchors[whole]


def find_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``digest``, ``n_words`` and the distinct ``anchors`` of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = [], []
            for _, counts, hashes in hashed_texts(batch.column("text")):
                _, text, _, anchors = anchored_windows(counts, hashes, window)
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                ends = np.searchsorted(text[new], np.arange(1, len(counts)))
                found += [np.unique(x).view(np.int64) for x in np.split(anchors[new], ends[:-1])]
                n_words += np.diff(counts).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array(n_words, pa.int64()),
                 pa.array(found, pa.list_(pa.int64()))], names=["id", "digest", "n_words", "anchors"])

    return texts.select("id", "digest", "text").mapInArrow(
        scan, "id long, digest string, n_words long, anchors array<long>")


def hash_windows(texts: DataFrame, window: int) -> DataFrame:
    """One row for each run of words whose anchor is in the text's list ``anchors``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("anchors").to_pylist()
            for first, counts, hashes in hashed_texts(batch.column("text")):
                at, text, start, anchors = anchored_windows(counts, hashes, window)
                ends = np.searchsorted(text, np.arange(len(counts)))
                asked = [np.isin(anchors[a:b].view(np.int64), wanted[first + i])
                         for i, (a, b) in enumerate(zip(ends, ends[1:]))]
                take = np.flatnonzero(np.concatenate(asked)) if asked else np.zeros(0, int)
                rows = pa.array(first + text[take])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_no").take(rows), batch.column("id").take(rows),
                     pa.array(start[take].astype(np.int32)), pa.array(anchors[take].view(np.int64)),
                     pa.array(roll(hashes, window)[at[take]].view(np.int64))],
                    names=["text_no", "id", "start", "anchor", "hash"])

    return texts.select("text_no", "id", "text", "anchors").mapInArrow(
        scan, "text_no long, id long, start int, anchor long, hash long")


def with_digest(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (the greatest long if null), ``text`` (empty if null) and the SHA-256 of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), text.alias("text"),
                       F.sha2(text, 256).alias("digest"))


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest``, ``n_words`` and ``spans``: the intervals of words that repeat earlier documents.

    One row per distinct pair of id and text (``digest`` is the text's SHA-256).
    A word lies in a span if some run of ``window`` words around it also stands
    in a document with a smaller id. ``start`` counts words from 0, ``end`` is
    exclusive, and spans neither touch nor overlap. Within one document, and
    among rows with the same id, repeats do not count. Rows without id come
    after all others. An exact copy of an earlier document is one span from
    first to last word if it has ``window`` words, so copies need no counting.
    """
    texts = with_digest(docs, id_col, text_col)
    scanned = materialize(find_anchors(texts, window), "anchors")
    distinct = materialize(scanned.groupBy("digest").agg(F.min("id").alias("id"), F.first("anchors").alias("anchors"))
                           .withColumn("text_no", F.monotonically_increasing_id()), "texts")
    anchors = distinct.select("text_no", "id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    marked = (anchors.join(shared, "anchor").groupBy("text_no").agg(F.collect_list("anchor").alias("anchors"))
              .join(distinct.select("text_no", "id", "digest"), "text_no"))
    one_each = texts.join(marked, ["id", "digest"]).dropDuplicates(["text_no"])
    windows = materialize(hash_windows(one_each, window), "windows")
    earliest = (windows.groupBy("anchor", "hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                .where("first_id < last_id").drop("last_id"))
    starts = (windows.join(earliest, ["anchor", "hash"]).where("id > first_id")
              .groupBy("text_no").agg(F.sort_array(F.collect_list("start")).alias("starts")))
    spans = merge_windows(starts, window)
    known = (distinct.select("digest", "text_no", F.col("id").alias("first_id"))
             .join(spans, "text_no", "left").select("digest", "first_id", "spans"))
    none = F.array().cast("array<struct<start:long,end:long>>")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return (scanned.select("id", "digest", "n_words").distinct().join(known, "digest")
            .select("id", "digest", "n_words",
                    F.when(F.col("id") == F.col("first_id"), F.coalesce("spans", none))
                    .when(F.col("n_words") >= window, everything).otherwise(none).alias("spans")))


def merge_windows(starts: DataFrame, window: int) -> DataFrame:
    """``text_no`` and ``spans``: sorted window starts joined where windows touch or overlap."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for value in batch.column("starts"):
                at = np.asarray(value.values, dtype=np.int64)
                gaps = np.flatnonzero(np.diff(at) > window)
                firsts, lasts = at[np.concatenate([[0], gaps + 1])], at[np.concatenate([gaps, [len(at) - 1]])]
                spans.append([{"start": a, "end": b + window} for a, b in zip(firsts.tolist(), lasts.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_no"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["text_no", "spans"])

    return starts.mapInArrow(merge, "text_no long, spans array<struct<start:long,end:long>>")


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``spans`` and ``kept``, the text without the words in ``spans``.

    A removed word takes the white space after it along; all other white space stays. A null text is kept as empty.
    """
    joined = with_digest(docs, id_col, text_col).join(passages, ["id", "digest"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            spans = batch.column("spans")
            touched = np.flatnonzero(np.diff(np.asarray(spans.offsets)))
            kept = {}
            for row in touched:
                data, bounds = text_bytes(texts.slice(row, 1))
                own = data[bounds[0]: bounds[1]]
                first, _ = word_bounds(own, np.zeros(0, int))
                first = np.append(first, len(own))
                keep = np.ones(len(own), bool)
                for span in spans[row].as_py():
                    keep[first[span["start"]]: first[span["end"]]] = False
                kept[row] = own[keep].tobytes().decode()
            out = texts if not kept else pa.array([kept.get(i, t) for i, t in enumerate(texts.to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), spans, out], names=["id", "n_words", "spans", "kept"])

    done = joined.select("id", "n_words", "spans", "text").mapInArrow(
        cut, "id long, n_words long, spans array<struct<start:long,end:long>>, kept string")
    return done.select(F.when(F.col("id") != LAST_ID, F.col("id")).alias(id_col), "n_words", "spans", "kept")
