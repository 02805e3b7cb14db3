"""Token counts: how long documents are in tokens, and what any context limit keeps."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filegrain.session import materialize

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern means it, in runs that would overflow the stack of its search.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
BAND_BITS = 10


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The vocabulary in the bytes of a ``.tiktoken`` rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class TokenCounter:
    """Counts the tokens of whole texts in one vocabulary."""

    def __init__(self, rank_file: bytes):
        encoding = lambda pattern: tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=read_ranks(rank_file),
                                                     special_tokens={})
        self._text, self._piece = encoding(SPLIT_PATTERN), encoding("(?s).+")

    def count(self, text: str) -> int:
        """The encoded length of ``text``. Long white space is cut out and encoded as the one piece that the
        split pattern makes of it: all but the last character, which belongs to what follows."""
        tokens, at = 0, 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            tokens += len(self._text.encode_ordinary(text[at:run.start()]))
            tokens += len(self._piece.encode_ordinary(text[run.start():end]))
            at = end
        return tokens + len(self._text.encode_ordinary(text[at:]))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and ``n_tokens``, the encoded length of the whole text (0 for null or empty).

    ``vocabulary`` is read here and travels with the tasks, so executors need no
    copy of the file."""
    with open(vocabulary, "rb") as file:
        file_bytes = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(file_bytes)
        for batch in batches:
            lengths = [counter.count(text.as_py() or "") for text in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(lengths, pa.int64())],
                                             names=[id_col, "n_tokens"])

    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return source.mapInArrow(encode, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with sums over all documents at least and at most as long.

    * ``documents``, ``tokens``: of exactly this length
    * ``documents_over``, ``tokens_over``: of the documents that are longer
    * ``quantile``: share of documents of at most this length
    * ``truncated_tokens``: tokens left if every document is cut at this length

    A context limit between two lengths keeps ``truncated_tokens`` of the lower
    one plus ``documents_over`` for each token above it. The sums run within
    bands of lengths and over the bands' totals, so no task reads all lengths.
    """
    lengths = counts.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    lengths = materialize(lengths.withColumn("tokens", F.col("n_tokens") * F.col("documents")), "lengths")
    band = F.shiftright("n_tokens", BAND_BITS).alias("band")
    longer = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = lengths.groupBy(band).agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "band", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("band_documents"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("band_tokens"))
    totals = lengths.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens")).first()
    in_band = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda column: (F.coalesce(F.sum(column).over(in_band), F.lit(0)) + F.col(f"band_{column}"))
    return (lengths.withColumn("band", band).join(bands, "band")
            .select("n_tokens", "documents", "tokens", over("documents").alias("documents_over"),
                    over("tokens").alias("tokens_over"))
            .withColumn("quantile", 1 - F.col("documents_over") / F.lit(totals["all_documents"]))
            .withColumn("truncated_tokens", F.lit(totals["all_tokens"]) - F.col("tokens_over")
                        + F.col("documents_over") * F.col("n_tokens")))


def default_vocabulary() -> str:
    """The English byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
