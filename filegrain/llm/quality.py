"""Text quality as a logistic regression on hashed word n-grams.

The features of a text are its words, its pairs of neighbouring words, and the
same two for word forms: the form of a word keeps its signs and the case and
order of its letters but not the letters, and a word that repeats the one
before it has a form of its own. Forms carry what words never seen in training
cannot. Weights are learned with follow-the-regularised-leader updates, which
leave most of them at zero; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filegrain.llm.words import ODD_BASE, hash_words, mix, pieces, text_bytes, word_bounds

FEATURE_BITS = 18
REPEATED = np.uint64(0x5D1F)
_FORM = np.arange(256, dtype=np.uint8)
_FORM[ord("a"): ord("z") + 1] = ord("a")
_FORM[ord("A"): ord("Z") + 1] = ord("A")
_FORM[ord("0"): ord("9") + 1] = ord("0")
_FORM[128:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays (index of the text, feature number), one entry per n-gram occurrence."""
    data, bounds = text_bytes(texts)
    for first, last, at, end in pieces(data, bounds):
        part, inner = data[at:end], bounds[first: last + 1] - at
        starts, ends = word_bounds(part, inner)
        if not len(starts):
            continue
        text = first + np.searchsorted(inner[1:-1], starts, side="right")
        folded = np.where((part >= 65) & (part <= 90), part + np.uint8(32), part)
        words = hash_words(folded, starts, ends)
        form = _FORM[part]
        kept = np.ones(len(form), bool)
        kept[1:] = form[1:] != form[:-1]
        kept[starts] = True
        place = np.concatenate([[0], np.cumsum(kept)])
        forms = hash_words(form[kept], place[starts], place[ends]) + np.uint64(1)
        same_text = text[1:] == text[:-1]
        forms[1:][same_text & (words[1:] == words[:-1])] = REPEATED
        for grams in (words, forms):
            yield text, mix(grams) >> np.uint64(64 - FEATURE_BITS)
            pairs = grams[:-1] * ODD_BASE + grams[1:]
            yield text[1:][same_text], mix(pairs[same_text]) >> np.uint64(64 - FEATURE_BITS)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Weights after ``epochs`` passes over (features, values, label) in the order given."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for features, values, label in examples:
            at, x = np.append(features, size - 1), np.append(values, 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label
            gradient = error * x
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    learned = weights(np.arange(size))
    return QualityModel(learned[:-1].astype(np.float32), float(learned[-1]))


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = 10_000) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    Labels are 0 and 1; rows without id or label are left out. The sample is
    trained on in one task, which sends back only the weights. Without any
    example every text scores 0.5.
    """
    label = F.col(label_col).cast("int")
    chosen = (labels.where(label.isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), label.alias("_label"), F.xxhash64(id_col).alias("_pick"))
              .orderBy("_pick", "_label").limit(sample_rows))
    sample = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
              .join(F.broadcast(chosen), "_id").select("_pick", "_label", "_text")
              .repartition(1).sortWithinPartitions("_pick", "_label", "_text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            examples += [(*x, y.as_py()) for x, y in zip(text_vectors(batch.column("_text")), batch.column("_label"))]
        model = follow_the_leader(examples)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = sample.mapInArrow(fit, "weights binary, bias double").first()
    if row is None:
        return follow_the_leader([])
    return QualityModel(np.frombuffer(bytes(row["weights"]), dtype=np.float32), row["bias"])


def text_vectors(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text; their values are counts over the root of all counts."""
    found = [[] for _ in range(len(texts))]
    for text, features in ngram_features(texts):
        if len(text):
            firsts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
            for at, part in zip(firsts, np.split(features, firsts[1:])):
                found[text[at]].append(part.astype(np.int32))
    vectors = []
    for parts in found:
        features, counts = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int32), return_counts=True)
        vectors.append((features, counts / np.sqrt(max(1, counts.sum()))))
    return vectors


def dot_products(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Weights times the values of :func:`text_vectors`, plus the bias, for all texts at once."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    for text, features in ngram_features(texts):
        sums += np.bincount(text, weights=model.weights[features], minlength=len(texts))
        counts += np.bincount(text, minlength=len(texts))
    return sums / np.sqrt(np.maximum(counts, 1)) + model.bias


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
          keep: dict[str, Column] | None = None, threshold: float = 0.3) -> DataFrame:
    """Per row: id, ``keep`` columns, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold``).

    Whole texts are scored. A null or empty text has no features and gets the
    score of the bias alone.
    """
    extra = keep or {}
    source = docs.select(F.col(id_col), *[c.alias(name) for name, c in extra.items()], F.col(text_col).alias("_text"))
    passed = [id_col, *extra]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = 1 / (1 + np.exp(-np.clip(dot_products(batch.column("_text"), model), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in passed], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*passed, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text")
    return source.mapInArrow(apply, f"{schema}, score double, predicted int")
