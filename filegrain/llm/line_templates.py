"""Lines that recur across documents, found as templates like those of log lines.

A tree of fixed depth sorts the distinct lines: first by their number of words,
then by one word after the other from the start, and at last by what follows in a
few pieces. A word that many lines have at that point gets a branch of its own;
all other words share one branch, where a field of the template stands. So lines
that differ only in their fields end in one leaf, whose path is their template.
Everything is DataFrame work on one row per distinct line.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filegrain.operators.joins import is_small
from filegrain.session import materialize

# White space within a line that is not one plain space, so that replacing it touches few places.
ODD_SPACES = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"
ODD_SIGNS = ("  ", "\t", "\x0b", "\x0c", "\r")
LEADING_WORDS = 6
PIECES = 4
DEPTH = LEADING_WORDS + PIECES
# Branches and templates with one in so many of all lines go to every task. There are no more than that.
MOST_BROADCAST = 200_000
# A template must recur so many times as often as its words would meet by chance.
OVER_CHANCE = 10


def replaced(text: Column, signs: tuple[str, ...], pattern: str, value: str) -> Column:
    """``text`` with ``pattern`` replaced. Most texts hold none of ``signs``, which is found out faster than by the pattern."""
    return F.when(reduce(or_, [F.contains(text, F.lit(sign)) for sign in signs]), F.regexp_replace(text, pattern, value)).otherwise(text)


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``doc``, ``line_no`` and ``line`` (words one space apart, digits as 0) of every line with a word."""
    spaced = docs.select("doc", replaced(F.col("text"), ODD_SIGNS, ODD_SPACES, " ").alias("text"))
    lines = spaced.select("doc", F.posexplode(F.split(replaced(F.col("text"), tuple("0123456789"), "[0-9]+", "0"), "\n"))
                          .alias("line_no", "line"))
    return lines.select("doc", "line_no", F.trim("line").alias("line")).where("line <> ''")


def piece_words() -> Column:
    """The words in a full piece of the part of a line that follows its leading words."""
    return F.ceil((F.col("n") - LEADING_WORDS) / PIECES).cast("int")


def parts_of(words: Column) -> Column:
    """Hashes of a line's leading words, then of the pieces of the rest."""
    n, size = F.col("n"), piece_words()
    longer = n > LEADING_WORDS
    leading = [F.xxhash64(F.get(words, F.lit(i))) for i in range(LEADING_WORDS)]
    pieces = [F.when(longer, F.xxhash64(F.slice(words, LEADING_WORDS + 1 + i * size, size))) for i in range(PIECES)]
    used = F.when(longer, LEADING_WORDS + F.ceil((n - LEADING_WORDS) / size)).otherwise(n)
    return F.slice(F.array(*leading, *pieces), F.lit(1), used.cast("int"))


def part_size(level: int) -> Column:
    """How many words the part of a line at this level of the tree has."""
    if level < LEADING_WORDS:
        return F.when(F.col("n") > level, 1).otherwise(0)
    left = F.col("n") - LEADING_WORDS - (level - LEADING_WORDS) * piece_words()
    return F.greatest(F.lit(0), F.least(left, piece_words()))


def with_groups(rows: DataFrame, groups: DataFrame, keys: dict[str, Column], row_key: Column, wide: int) -> DataFrame:
    """``rows`` with ``found``, the struct of that name in ``groups`` that has the same ``keys``, or null.

    ``groups`` is a stored table with one row per key and the ``size`` of all rows that share it. If it is too long to
    go to every task, only the groups of ``wide`` rows or more do, which are few. The others meet their rows in a
    shuffle, where no key has ``wide`` rows; rows that look for nothing there are dealt out by ``row_key``."""
    short = is_small(groups, MOST_BROADCAST)
    same = reduce(and_, [column == F.col(f"_{name}") for name, column in keys.items()])
    named = groups.select("size", "found", *[F.col(name).alias(f"_{name}") for name in keys])
    columns = [*rows.columns, "found"]
    large = named if short else named.where(F.col("size") >= wide)
    rows = rows.join(F.broadcast(large.drop("size")), same, "left").select(*columns)
    if short:
        return rows
    small = named.where(F.col("size") < wide).select(
        F.col("found").alias("_found"), F.xxhash64(*[f"_{name}" for name in keys]).alias("_group"), *[f"_{name}" for name in keys])
    open_key = F.col("found").isNull() & reduce(and_, [column.isNotNull() for column in keys.values()])
    dealt = rows.withColumn("_dealt", F.when(open_key, F.xxhash64(*keys.values())).otherwise(row_key))
    return dealt.join(small, (F.col("_dealt") == F.col("_group")) & same, "left").select(
        *columns[:-1], F.coalesce("found", "_found").alias("found"))


def leaves(lines: DataFrame, least: int, wide: int, min_fixed: float) -> DataFrame:
    """``key``, ``n``, ``template`` and ``chance`` of the distinct lines whose path fixes ``min_fixed`` of the words.

    ``lines`` has key, count, n and parts. A part gets its own branch if ``least`` lines share it there.
    ``chance`` is the logarithm of how likely the fixed parts meet in a line. A line is given up as soon as
    it has too many fields, so few are left on the lower levels. ``free`` counts the words in its fields: the terms of a
    level must stay short, as Java runs a step of over 8,000 bytes of code uncompiled, which takes several times as long."""
    seen = lines.select(F.explode("parts").alias("part"), "count").groupBy("part").agg(F.sum("count").alias("seen"))
    common = materialize(seen.where(F.col("seen") >= least), "common-parts")
    total = lines.agg(F.sum(F.size("parts") * F.col("count"))).first()[0] or 1
    open_lines = lines.withColumns({"template": F.xxhash64("n"), "free": F.lit(0), "chance": F.lit(0.0)})
    for level in range(DEPTH):
        part = F.get("parts", F.lit(level))
        branches = open_lines.where(part.isNotNull()).groupBy("template", part.alias("part")).agg(F.sum("count").alias("size"))
        branches = materialize(branches.where(F.col("size") >= least).join(common, "part").select(
            "template", "part", "size", F.struct("part", F.log(F.col("seen") / total).alias("chance")).alias("found")), "branches")
        open_lines = with_groups(open_lines, branches, {"template": F.col("template"), "part": part}, F.col("key"), wide)
        fixed = F.col("found").isNotNull()
        open_lines = open_lines.select(
            "key", "count", "n", "parts", F.xxhash64("template", F.coalesce("found.part", F.lit(level))).alias("template"),
            (F.col("free") + F.when(fixed, 0).otherwise(part_size(level))).alias("free"),
            (F.col("chance") + F.coalesce("found.chance", F.lit(0.0))).alias("chance")
        ).where(F.col("n") - F.col("free") >= F.ceil(F.col("n") * F.lit(min_fixed)))
        if level in (2, LEADING_WORDS - 1):
            open_lines = materialize(open_lines, "open-lines")
    return open_lines.select("key", "n", "template", "chance")


def recurring_lines(docs: DataFrame, min_documents: int, min_fixed: float) -> DataFrame:
    """``doc``, ``line_no`` and ``template`` of the lines to drop."""
    lines = numbered_lines(docs).select("doc", "line_no", F.xxhash64("line").alias("key"), F.split("line", " ").alias("words"))
    lines = lines.withColumn("n", F.size("words")).select("doc", "line_no", "key", "n", parts_of(F.col("words")).alias("parts"))
    lines = materialize(lines, "lines")
    distinct = materialize(lines.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.first("n").alias("n"),
                                                    F.first("parts").alias("parts")), "distinct-lines")
    lengths = materialize(distinct.groupBy("n").agg(F.sum("count").alias("as_long")), "lengths")
    all_lines = lengths.agg(F.sum("as_long")).first()[0] or 0
    wide = -(-all_lines // MOST_BROADCAST)
    found = materialize(leaves(distinct, min_documents, wide, min_fixed), "leaves")
    matched = materialize(lines.select("doc", "line_no", "key").join(found, "key"), "templates")
    recurring = (matched.groupBy("template", "doc").agg(F.first("n").alias("n"), F.min("chance").alias("chance"), F.count(F.lit(1)).alias("size"))
                 .groupBy("template").agg(F.count(F.lit(1)).alias("documents"), F.first("n").alias("n"), F.min("chance").alias("chance"),
                                          F.sum("size").alias("size"))
                 .join(lengths, "n").where((F.col("documents") >= min_documents) & (
                     F.col("documents") >= OVER_CHANCE * F.col("as_long") * F.exp("chance"))))
    places = matched.select("doc", "line_no", "template")
    recurring = materialize(recurring.select("template", "size", F.struct("documents").alias("found")), "recurring")
    return with_groups(places, recurring, {"template": F.col("template")}, F.xxhash64("doc", "line_no"), wide).where(F.col("found").isNotNull()).drop("found")


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10, min_fixed: float = 0.55,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``text`` without its recurring lines, ``n_lines`` and ``dropped`` (line numbers from 0).

    A line is dropped if at least ``min_documents`` documents have a line of the
    same template, and ten times as many as would by chance if words fell
    independently; digits count as one sign. At least ``min_fixed`` of the words
    of a template are fixed. Lines without a word are never dropped. A null text
    stays null, with no lines; an empty text has one empty line. Rows that repeat id and text count as one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("doc"))
    found = recurring_lines(rows, min_documents, min_fixed)
    dropped = found.groupBy("doc").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("dropped", i)), "\n")
    return rows.join(dropped, "doc", "left").select(
        F.col("id").alias(id_col), F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
