"""Language identification by compression.

Each language is a Zstandard raw-content dictionary: letters of sampled texts
of that language. A text is encoded against every dictionary, and the language
whose dictionary leaves the fewest bytes is predicted. Where the second best
needs hardly more, the prediction is marked as not accepted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLOCK_BYTES = 16_384
# Every ASCII byte that is no letter becomes a space; bytes of longer characters stay.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters_of(text: str) -> bytes:
    """The text in lower case as UTF-8, with spaces for ASCII digits, signs and controls;
    empty if the text has no letter at all."""
    if not any(map(str.isalpha, text)):
        return b""
    return text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY)


def language_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          lang_col: str = "lang", texts_per_language: int = 100,
                          max_languages: int = 200, dictionary_bytes: int = 60_000) -> dict[str, bytes]:
    """Dictionary bytes for each of the ``max_languages`` most frequent languages.

    The sample is bounded: ``texts_per_language`` texts a language, chosen by a
    hash of id and text, short ones (200 to 4000 bytes) before others, and
    ``dictionary_bytes`` of their letters. Rows without language or text, and
    languages with no letter in their sample, teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(id_col, text_col).alias("pick")).where("lang is not null and text is not null")
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    size = F.octet_length("text")
    order = Window.partitionBy("lang").orderBy("unusual", "pick")
    picked = (rows.select("lang", "pick", (~size.between(200, 4000)).alias("unusual"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts_per_language)
              .join(common.select("lang"), "lang", "left_semi").select("lang", "pick", "rank"))
    # At most texts_per_language * max_languages short rows.
    sample = rows.join(F.broadcast(picked), ["lang", "pick"]).select("lang", "rank", "text")
    texts: dict[str, list[str]] = {}
    room: dict[str, int] = {}
    for row in sample.orderBy("lang", "rank", "text").toLocalIterator():
        left = room.setdefault(row["lang"], dictionary_bytes)
        if left > 0:
            texts.setdefault(row["lang"], []).append(letters_of(row["text"]))
            room[row["lang"]] = left - len(texts[row["lang"]][-1])
    joined = {lang: b" ".join(reversed(t))[-dictionary_bytes:] for lang, t in texts.items()}
    return {lang: data for lang, data in joined.items() if data.strip()}


def compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=data, write_checksum=False,
                                    write_content_size=False, write_dict_id=False)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
             keep: dict[str, Column] | None = None, min_margin: float = 0.02, level: int = 5) -> DataFrame:
    """Per row: id, ``keep`` columns, ``lang_pred``, ``score``, ``margin`` and ``accepted``.

    The whole text is encoded, in blocks of :data:`BLOCK_BYTES` so that
    the dictionary stays in reach however long the text. ``margin`` is the share
    of bytes that the best language saves over the second best; ``accepted``
    says whether it reaches ``min_margin``. ``score`` is the probability of the
    best language if each byte saved makes a language twice as likely. Equal
    sizes go to the language first by name. A null text, a text without letters
    and a model without languages give ``und``, score 0, not accepted.
    """
    extra = keep or {}
    source = docs.select(F.col(id_col), *[c.alias(name) for name, c in extra.items()], F.col(text_col).alias("_text"))
    passed = [id_col, *extra]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [(lang, compressor(data, level)) for lang, data in sorted(dictionaries.items())]
        for batch in batches:
            langs, scores, margins = [], [], []
            for value in batch.column("_text"):
                text = letters_of(value.as_py() or "") if models else b""
                if not text:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    margins.append(0.0)
                    continue
                blocks = [text[i: i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
                sizes = sorted((sum(len(m.compress(b)) for b in blocks), lang) for lang, m in models)
                best = sizes[0][0]
                langs.append(sizes[0][1])
                scores.append(1 / sum(math.exp2(max(best - size, -1000)) for size, _ in sizes))
                margins.append(1 - best / sizes[1][0] if len(sizes) > 1 else 1.0)
            columns = [batch.column(name) for name in passed]
            margin = pa.array(margins, pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), margin,
                 pa.array([lang != UNDETERMINED and m >= min_margin for lang, m in zip(langs, margins)], pa.bool_())],
                names=[*passed, "lang_pred", "score", "margin", "accepted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text")
    return source.mapInArrow(encode, f"{schema}, lang_pred string, score double, margin double, accepted boolean")
