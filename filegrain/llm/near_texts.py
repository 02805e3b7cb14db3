"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; small changes of a text flip few of them. To find all
pairs within a distance, fingerprints are cut into blocks: a pair that differs
in ``max_bits`` bits differs in at most as many blocks, so it agrees on some
choice of the others. Fingerprints meet on every such choice of blocks, and the
distance of those that meet is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filegrain.llm.components import connected_components
from filegrain.session import materialize

SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles.

    Words are separated by ASCII white space and A-Z counts as a-z. A text of
    fewer words than a shingle is one shingle; a text without words gives 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at: at + HASHES_AT_ONCE].tolist(), ends[at: at + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int(sum(1 << int(bit) for bit in np.flatnonzero(set_bits * 2 > len(starts))))


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and ``simhash``, the fingerprint's 64 bits as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text.as_py() or "", shingle_words) for text in batch.column("_text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(values.view(np.int64))],
                                             names=[id_col, "simhash"])

    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return source.mapInArrow(compute, f"`{id_col}` {source.schema[0].dataType.simpleString()}, simhash long")


def block_masks(max_bits: int, shared_blocks: int = 3) -> list[int]:
    """Masks of every choice of ``shared_blocks`` out of ``max_bits + shared_blocks`` blocks of the 64 bits."""
    blocks = max_bits + shared_blocks
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, shared_blocks)]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join everything reachable within ``max_bits``, one per reached value.

    A value is compared only with those that nothing has reached yet, so a dense
    group costs little more than its size."""
    links, rest = [], values
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = np.bitwise_count(rest ^ value) <= max_bits
            found, rest = rest[near], rest[~near]
            links += [(value, other) for other in found]
            waiting += list(found)
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges (a, b) that connect all distinct ``simhash`` values within ``max_bits`` of each other.

    Not every close pair gets an edge, but every one ends in the same component.
    """
    masks = block_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    meeting = (prints.select("simhash", F.explode(keys).alias("blocks"))
               .groupBy("blocks").agg(F.collect_list("simhash").alias("values")).where(F.size("values") > 1))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("values")
            ends = np.asarray(lists.offsets)
            values = np.asarray(lists.values).view(np.uint64)
            pairs = np.flatnonzero(np.diff(ends) == 2)
            left, right = values[ends[pairs]], values[ends[pairs] + 1]
            near = np.bitwise_count(left ^ right) <= max_bits
            links = [x for i in np.flatnonzero(np.diff(ends) > 2)
                     for x in spanning_links(values[ends[i]: ends[i + 1]], max_bits)]
            more = np.array(links, np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(np.concatenate([left[near], more[:, 0]]).view(np.int64)),
                "b": pa.array(np.concatenate([right[near], more[:, 1]]).view(np.int64))})

    return meeting.select("values").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the least id reachable over links, the row's own
    included. Texts without words share fingerprint zero and link like any
    other. A row without id belongs to a component but does not name it; if no
    row of it has an id, ``component_id`` is null. Copies collapse into one
    fingerprint before any comparison, however many there are.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = materialize(prints.groupBy("simhash").agg(F.min(id_col).alias("least")), "distinct")
    classes = connected_components(link_fingerprints(distinct, max_bits))
    named = distinct.join(classes.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "least", F.coalesce("component", "simhash").alias("class"))
    least = named.groupBy("class").agg(F.min("least").alias("component_id"))
    return (prints.join(named.select("simhash", "class").join(least, "class"), "simhash")
            .select(id_col, F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"))
