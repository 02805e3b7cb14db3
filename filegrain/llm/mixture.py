"""Sampling documents so that sources, languages and topics reach target shares of the words.

Iterative proportional fitting: the words in every combination of the columns
are scaled to the targets of one column after the other until all hold at once.
How much a combination was scaled becomes how often each of its documents is
expected in the sample: rare ones may come more than once.
Everything is DataFrame work on one row per combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filegrain.session import materialize

OTHER_TOPIC = "other"
WORD_SPLIT = r"[^\p{L}]+"


def anchor_words(docs: DataFrame, topics: int = 24, most_share: float = 0.1, text_col: str = "text") -> list[str]:
    """The words that stand for topics: those most documents have, of the ones that at most ``most_share`` have.

    Words that more documents share, such as articles, tell no topic. The counts cover all documents; only the
    ``topics`` chosen words reach the driver."""
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), WORD_SPLIT))
    counts = docs.select(F.explode(words).alias("word")).where(F.length("word") > 3).groupBy("word").count()
    chosen = counts.where(F.col("count") <= most_share * docs.count()).orderBy(F.desc("count"), "word").limit(topics)
    return [row["word"] for row in chosen.collect()]


def topic_of(anchors: list[str], text_col: str = "text") -> Column:
    """The anchor word that a text has most often (the first by alphabet on a tie), else ``other``."""
    if not anchors:
        return F.lit(OTHER_TOPIC)
    held = F.array_sort(F.filter(F.split(F.lower(F.col(text_col)), WORD_SPLIT), lambda word: word.isin(anchors)))
    # In the sorted words a run's length grows by one per word; the longest run wins.
    start = F.struct(F.lit(0).alias("best"), F.lit(OTHER_TOPIC).alias("topic"), F.lit(0).alias("run"), F.lit("").alias("word"))

    def count(seen: Column, word: Column) -> Column:
        run = F.when(seen["word"] == word, seen["run"] + 1).otherwise(1)
        better = run > seen["best"]
        return F.struct(F.when(better, run).otherwise(seen["best"]).alias("best"),
                        F.when(better, word).otherwise(seen["topic"]).alias("topic"), run.alias("run"), word.alias("word"))

    return F.coalesce(F.aggregate(held, start, count, lambda seen: seen["topic"]), F.lit(OTHER_TOPIC))


def with_targets(cells: DataFrame, column: str, exponent: float, asked: dict[str | None, float]) -> DataFrame:
    """``cells`` with ``target_<column>``: the share of words that each value of ``column`` is to have.

    Values in ``asked`` get the share given there. The others divide the rest in proportion to their own share
    raised to ``exponent``; below 1 this lifts rare values. Shares asked for values without words go to the
    others, and all are scaled to sum 1."""
    total = sum(asked.values())
    values = cells.groupBy(F.col(column).alias("_value")).agg(F.sum("words").cast("double").alias("_words"))
    given = F.lit(None).cast("double")
    for value, share in asked.items():
        given = F.when(F.col("_value").eqNullSafe(F.lit(value).cast(cells.schema[column].dataType)), share).otherwise(given)
    values = materialize(values.withColumn("_given", given).withColumn("_own", F.pow("_words", F.lit(float(exponent)))), "values")
    own = F.when(F.col("_given").isNull(), F.col("_own"))
    open_share = values.agg(F.sum(own)).first()[0] or 0.0
    raw = F.coalesce("_given", F.col("_own") / F.lit(open_share or 1.0) * max(0.0, 1 - total))
    scale = values.agg(F.sum(raw)).first()[0] or 1.0
    targets = values.select("_value", (raw / F.lit(scale)).alias(f"target_{column}"))
    return cells.join(targets, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def rake(cells: DataFrame, columns: list[str], tolerance: float = 1e-4, most_passes: int = 50) -> tuple[DataFrame, float]:
    """``cells`` with ``weight``: words scaled until every value of ``columns`` has its target share.

    Also returns the gap: the largest part of a target by which a share misses it. It is above ``tolerance``
    only if the targets exclude each other; then they are met as nearly as ``most_passes`` passes can."""
    weighted, gap = cells.withColumn("weight", F.col("words").cast("double")), 0.0
    for _ in range(most_passes):
        for column in columns:
            share = F.sum("weight").over(Window.partitionBy(column))
            weighted = weighted.withColumn("weight", F.when(share > 0, F.col("weight") * F.col(f"target_{column}") / share)
                                           .otherwise(0.0))
        weighted = materialize(weighted, "weights")
        total = weighted.agg(F.sum("weight")).first()[0] or 1.0
        target = lambda c: F.col(f"target_{c}")
        missed = [F.max(F.when(target(c) > 0, F.abs(F.col(f"share_{c}") / total / target(c) - 1))).alias(c) for c in columns]
        shares = weighted.withColumns({f"share_{c}": F.sum("weight").over(Window.partitionBy(c)) for c in columns})
        gap = max((x or 0.0) for x in shares.agg(*missed).first())
        if gap <= tolerance:
            break
    return weighted, gap


def sample_to_targets(docs: DataFrame, columns: dict[str, Column], exponent: float = 0.8, keep_share: float = 0.8,
                      seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                      targets: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """Per row: id, ``columns``, ``words``, ``rate``, ``probability``, ``copies``, ``kept`` and ``gap``.

    ``targets`` asks for shares of the words, such as ``{"source": {"web": 0.5, "books": 0.3}}``; what it does
    not name gets the corpus's own shares raised to ``exponent``, so 0 makes all values equal. ``gap``, the same
    in every row, tells by which part of its target the worst share misses it: more than 0.0001 means that the
    targets exclude each other.

    The sample, copies included, is expected to have ``keep_share`` of the words,
    and every value of ``columns`` its target share of them. ``rate`` is the
    expected number of copies, in proportion to how much raking scaled the row's
    combination of ``columns``; ``copies`` is that number rounded down or up at
    random. A target that asks for more words than there are repeats documents.
    ``kept`` tells whether there is any copy, and ``probability`` how likely
    that was. The draw depends only on seed, id and text. Null is a value of its
    own in every column. Texts without words weigh nothing; a combination
    without any words is kept once.
    """
    words = F.size(F.filter(F.split(F.col(text_col), r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    rows = docs.select(F.col(id_col), *[column.alias(name) for name, column in columns.items()],
                       F.coalesce(F.greatest(words, F.lit(0)), F.lit(0)).cast("long").alias("words"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("_draw"))
    rows = materialize(rows, "documents")
    names = list(columns)
    cells = materialize(rows.groupBy(*names).agg(F.sum("words").alias("words")).where("words > 0"), "cells")
    for name in names:
        cells = with_targets(cells, name, exponent, (targets or {}).get(name, {}))
    raked, gap = rake(materialize(cells, "targets"), names)
    sums = raked.agg(F.sum("words").alias("words"), F.sum("weight").alias("weight")).first()
    scale = keep_share * (sums["words"] or 0) / (sums["weight"] or 1.0)
    rates = raked.select(*[F.col(c).alias(f"_{c}") for c in names], (F.col("weight") * scale / F.col("words")).alias("rate"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
    draw = F.shiftrightunsigned("_draw", 11) / F.lit(float(1 << 53))
    whole = F.floor("rate")
    return (rows.join(rates, same, "left").withColumn("rate", F.coalesce("rate", F.lit(1.0)))
            .withColumn("copies", (whole + (draw < F.col("rate") - whole).cast("int")).cast("int"))
            .select(id_col, *names, "words", "rate", F.least("rate", F.lit(1.0)).alias("probability"), "copies",
                    (F.col("copies") > 0).alias("kept"), F.lit(gap).alias("gap")))
