"""Benchmark passages in training documents, found by spaced seeds.

A seed reads some positions of a short run of words and ignores the others, so
a passage is found although words were exchanged. Seeds of the benchmark meet
equal seeds of the documents in a join; around every hit the words of both
sides are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filegrain.llm.words import hashed_texts, mix
from filegrain.session import materialize

# The most words that a seed spans, and the most that it reads.
SPAN = 9
SEED_WORDS = 6
MOST_MASKS = 8
FILTER_BITS = 25
PROBES = 3

Mask = tuple[int, ...]


def covering_masks(widths: Iterable[int], min_similarity: float) -> list[Mask]:
    """Masks (positions that a seed reads) of which one fits every passage of ``widths`` words.

    Whichever words are exchanged, as long as ``min_similarity`` of them are
    equal, some mask lies at some place on equal words only. The masks read as
    many words as :data:`MOST_MASKS` of them allow."""
    widths = list(widths)
    span = min(SPAN, *widths)
    exchanged = []
    for width in widths:
        most = max((n for n in range(width) if (width - n) / width >= min_similarity), default=0)
        exchanged.append(np.array([sum(1 << i for i in places) for places in combinations(range(width), most)]))
    for size in range(min(SEED_WORDS, span), 0, -1):
        masks = [(0, *rest) for rest in combinations(range(1, span), size - 1)]
        fits = np.array([np.concatenate([
            np.any([places & sum(1 << i + shift for i in mask) == 0 for shift in range(width - mask[-1])], axis=0)
            for width, places in zip(widths, exchanged)]) for mask in masks])
        chosen, left = [], np.ones(fits.shape[1], bool)
        while left.any() and len(chosen) < MOST_MASKS:
            best = int((fits & left).sum(axis=1).argmax())
            chosen.append(masks[best])
            left &= ~fits[best]
        if not left.any():
            break
    return chosen


def masks_by_width(passage_words: int, min_similarity: float) -> dict[int, list[Mask]]:
    """The masks for passages of each number of words below :data:`SPAN`, and under ``SPAN`` for all longer ones.

    Longer passages can be cut into parts of SPAN to 2 * SPAN - 1 words, of which one is as similar as the whole."""
    masks = {width: covering_masks([width], min_similarity) for width in range(1, min(passage_words + 1, SPAN))}
    return masks | {SPAN: covering_masks(range(SPAN, 2 * SPAN), min_similarity)}


def seeds(hashes: np.ndarray, masks: list[Mask]) -> Iterator[np.ndarray]:
    """For each mask, the hash of the words it reads at every place where it fits."""
    for mask in masks:
        n = max(0, len(hashes) - mask[-1])
        total = np.full(n, sum(1 << place for place in mask), np.uint64)
        for place in mask:
            total = total * np.uint64(0x100000001B3) + hashes[place: place + n]
        yield mix(total)


def probes(seed: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield (seed >> np.uint64(k * 13)) & np.uint64((1 << FILTER_BITS) - 1)


def plain_words(text_col: str):
    """Lower-case text with every ASCII sign as a space, so that only letters and digits make words."""
    return F.regexp_replace(F.lower(F.col(text_col)), r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", " ")


def benchmark_seeds(items: DataFrame, passage_words: int, masks: dict[int, list[Mask]]) -> DataFrame:
    """``item``, its word hashes ``words``, the ``width`` of its masks, and its ``seeds`` with their places."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, widths, found = [], [], []
            for _, counts, hashes in hashed_texts(batch.column("text")):
                for a, b in zip(counts, counts[1:]):
                    words.append(hashes[a:b].view(np.int64))
                    widths.append(min(int(b - a), passage_words, SPAN))
                    found.append([{"seed": int(s), "place": i} for own in seeds(hashes[a:b], masks.get(widths[-1], []))
                                  for i, s in enumerate(own.view(np.int64))])
            kind = pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.array(words, pa.list_(pa.int64())), pa.array(widths, pa.int32()),
                 pa.array(found, kind)], names=["item", "words", "width", "seeds"])

    return items.mapInArrow(scan, "item long, words array<long>, width int, seeds array<struct<seed:long,place:int>>")


def seed_filter(found: DataFrame) -> np.ndarray:
    """A Bloom filter of all benchmark seeds: 4 MB, whatever their number."""
    places = F.array(*[F.shiftrightunsigned("seed", k * 13).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
                       for k in range(PROBES)])
    cells = (found.select(F.explode(places).alias("place"))
             .groupBy(F.shiftright("place", 3).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1, cast(place & 7 as int))")).alias("bits")))
    table = cells.toArrow()  # at most 2**22 cells
    filled = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    filled[table.column("cell").to_numpy()] = table.column("bits").to_numpy()
    return filled


def regions_with_hits(docs: DataFrame, filled: np.ndarray, masks: list[Mask], reach: int) -> DataFrame:
    """Stretches of documents around seeds that pass the filter: ``doc``, ``start``, ``words`` and ``hits``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, words, hits = [], [], [], []
            for first, counts, hashes in hashed_texts(batch.column("text")):
                at, seed_of, spans = [], [], []
                for mask, own in zip(masks, seeds(hashes, masks)):
                    left = np.arange(len(own))
                    for place in probes(own):
                        place = place[left]
                        left = left[(filled[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    at.append(left)
                    seed_of.append(own[left])
                    spans.append(np.full(len(left), mask[-1] + 1))
                at, seed_of, spans = np.concatenate(at), np.concatenate(seed_of), np.concatenate(spans)
                text = np.searchsorted(counts, at, side="right") - 1
                inside = at + spans <= counts[text + 1]
                order = np.lexsort((at, text))
                order = order[inside[order]]
                at, seed_of, text = at[order], seed_of[order], text[order]
                if not len(at):
                    continue
                breaks = np.flatnonzero((np.diff(text) > 0) | (np.diff(at) > reach)) + 1
                for part_at, part_seed, own in zip(np.split(at, breaks), np.split(seed_of, breaks),
                                                   text[np.concatenate([[0], breaks])]):
                    low = max(counts[own], part_at[0] - reach)
                    high = min(counts[own + 1], part_at[-1] + SPAN + reach)
                    rows.append(first + own)
                    starts.append(low - counts[own])
                    words.append(hashes[low:high].view(np.int64))
                    hits.append([{"seed": int(s), "place": int(p - low)} for s, p in zip(part_seed.view(np.int64), part_at)])
            kind = pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(words, pa.list_(pa.int64())), pa.array(hits, kind)], names=["doc", "start", "words", "hits"])

    return docs.mapInArrow(scan, "doc long, start long, words array<long>, hits array<struct<seed:long,place:int>>")


def best_overlap(region: np.ndarray, item: np.ndarray, shift: int, passage_words: int) -> tuple[float, int]:
    """The greatest share of equal words in any stretch of ``passage_words`` words (of the item, if
    shorter) with the item laid ``shift`` words into the region, and the stretch's start in the region.

    Words of the item that lie outside the region count as different."""
    equal = np.zeros(len(item) + 1)
    low, high = max(0, -shift), min(len(item), len(region) - shift)
    if high > low:
        equal[low + 1: high + 1] = region[low + shift: high + shift] == item[low:high]
    sums = np.cumsum(equal)
    width = min(passage_words, len(item))
    shares = (sums[width:] - sums[:-width]) / width
    best = int(np.argmax(shares))
    return float(shares[best]), max(0, best + shift)


def leaked_passages(docs: DataFrame, benchmark: DataFrame, passage_words: int = 20, min_similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """``id``, ``item``, ``similarity`` and ``word`` for every document that holds a passage of an item.

    A passage is any ``passage_words`` words in a row of a benchmark item, or
    all words of a shorter item; a document holds it if at least
    ``min_similarity`` of them stand at the same places. Case and ASCII signs do
    not count. ``similarity`` is that of the best passage, and ``word`` tells
    about where it starts. An item of very few words is found wherever they stand
    in a row, by chance too. Rows without id, and
    null or empty texts, give no result; repeated rows give one.
    """
    masks = masks_by_width(passage_words, min_similarity)
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item"), plain_words(item_text_col).alias("text"))
    item_seeds = materialize(benchmark_seeds(items.where("item is not null and text is not null"), passage_words, masks)
                             .withColumn("entry", F.monotonically_increasing_id()), "benchmark")
    exploded = (item_seeds.select("entry", F.explode("seeds").alias("s"))
                .select("entry", "s.seed", F.col("s.place").alias("item_place")))
    filled = seed_filter(exploded)
    widths = [row["width"] for row in item_seeds.select("width").distinct().collect()]  # at most SPAN + 1
    used = sorted({mask for width in widths for mask in masks.get(width, [])}) or masks[SPAN]
    sources = docs.select(F.col(id_col).cast("long").alias("doc"), plain_words(text_col).alias("text")).where(
        "doc is not null and text is not null")
    regions = materialize(regions_with_hits(sources, filled, used, passage_words)
                          .withColumn("region", F.monotonically_increasing_id()), "regions")
    hits = regions.select("region", F.explode("hits").alias("h")).select("region", "h.seed", "h.place")
    laid = (hits.join(exploded, "seed")
            .select("region", "entry", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    pairs = (laid.join(regions.select("region", "doc", "start", F.col("words").alias("region_words")), "region")
             .join(item_seeds.select("entry", "item", F.col("words").alias("item_words")), "entry"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, item = batch.column("region_words"), batch.column("item_words")
            found = [best_overlap(np.asarray(region[i].values), np.asarray(item[i].values), shift, passage_words)
                     for i, shift in enumerate(batch.column("shift").to_pylist())]
            starts = batch.column("start").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("item"), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([a + s for a, (_, s) in zip(starts, found)], pa.int64())],
                names=["doc", "item", "similarity", "word"])

    compared = pairs.select("doc", "start", "region_words", "item", "item_words", "shift").mapInArrow(
        compare, "doc long, item long, similarity double, word long")
    return (compared.where(F.col("similarity") >= min_similarity).groupBy("doc", "item")
            .agg(F.max(F.struct("similarity", (-F.col("word")).alias("back"))).alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "best.similarity",
                    (-F.col("best.back")).alias("word")))
