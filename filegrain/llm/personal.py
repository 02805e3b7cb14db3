"""Personal data in texts: e-mail and IP addresses, payment cards and telephone numbers.

Strict patterns with checks of their numbers find the certain spans. Wider
generators propose more, overlapping ones included. Boosted trees learn from the
certain spans which formats and surroundings personal data has, and a proposal is
added where, on texts held out from learning, nearly all proposals with its
score or a higher one are certain ones. Everything is DataFrame work; the driver sees only sums
per value of a feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filegrain.session import materialize

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# Quantifiers that never give back (++, ?+) and the look behind the start keep the search linear in very long runs.
PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?+[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Generators of proposals, and what a text must hold for one to be worth a try.
WIDE_ADDRESS = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?@\x20?|\x20?[(\[]at[)\]]\x20?)"
                r"[A-Za-z0-9-]++(?:(?:\x20?[(\[]dot[)\]]\x20?|\.)[A-Za-z0-9-]++)*+")
WIDE_DOTTED = r"(?<![0-9])[0-9]++(?:\x20?+[.,:]\x20?+[0-9]++)++"
WIDE_NUMBER = r"[+(]{0,2}+[0-9](?:[\x20()./-]{0,3}+[0-9])++"
DIGIT, AT = "[0-9]", r"@|[(\[]at[)\]]"

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
CUES = r"(?i)(?:mail|contact|call|phone|tel|fax|mobile|card|visa|server|host|address)[^A-Za-z0-9]*$"
CONTEXT = 24
FEATURES = ("digits", "runs", "letters", "brackets", "spaces", "joined", "checksum", "bytes", "cue")
BLOCK = 256


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right check digit."""
    value = lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(
        (digit.cast("int") * 2) % 10 + F.when(digit >= "5", 1).otherwise(0))
    places = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda digit: digit != ""), value)
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def is_card(hit: Column) -> Column:
    digits = digits_of(hit)
    return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)


CHECKS = {
    EMAIL: lambda hit: F.lit(True),
    IP: lambda hit: hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    CARD: is_card,
    PHONE: lambda hit: F.length(digits_of(hit)).between(10, 15),
}


def running_sums(lengths: Column) -> Column:
    """The sum of an array's entries up to each, in blocks so that the work stays in proportion to its length."""
    starts = F.when(F.size(lengths) > 0, F.sequence(F.lit(1), F.size(lengths), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda start: F.slice(lengths, start, BLOCK))
    add = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    total = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)
    before = F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda sums, block: add(sums, total(block)))
    within = F.zip_with(blocks, F.slice(before, F.lit(1), F.size(starts)),
                        lambda block, sum_: F.slice(F.aggregate(block, F.array(sum_), add), 2, BLOCK))
    return F.flatten(within)


def with_hits(rows: DataFrame, patterns: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with an array per pattern of its matches in ``text``, from left to right and not overlapping.

    Each has ``start``, ``end`` (code points, end exclusive), ``hit``, and what stands ``before`` and ``after``
    it up to the matches next to it. ``patterns`` maps names to a pattern and one that its matches all hold."""
    none = F.array().cast("array<string>")
    searched = {}
    for name, (pattern, needed) in patterns.items():
        found = F.col("text").rlike(needed)
        gap = lambda text: F.struct(F.length(text).alias("length"), F.right(text, F.lit(CONTEXT)).alias("tail"),
                                    F.left(text, F.lit(1)).alias("head"))
        searched[f"{name}_hits"] = F.when(found, F.regexp_extract_all("text", F.lit(pattern), 0)).otherwise(none)
        searched[f"{name}_gaps"] = F.transform(F.when(found, F.split("text", pattern, -1)).otherwise(none), gap)
    rows = rows.withColumns(searched)
    hits = {}
    for name in patterns:
        texts, gaps = F.col(f"{name}_hits"), F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_hits"))
        ends = running_sums(F.zip_with(gaps, texts, lambda gap, hit: (gap["length"] + F.length(hit)).cast("long")))
        after = F.slice(f"{name}_gaps", F.lit(2), F.size(f"{name}_hits"))
        hits[name] = F.transform(F.arrays_zip(ends.alias("end"), texts.alias("hit"), gaps.alias("gap"), after.alias("next")), lambda x: F.struct(
            (x["end"] - F.length(x["hit"])).alias("start"), x["end"].alias("end"), x["hit"].alias("hit"),
            x["gap"]["tail"].alias("before"), x["next"]["head"].alias("after")))
    return rows.withColumns(hits).drop(*searched)


def features(x: Column) -> list[Column]:
    """What a proposal looks like and what surrounds it, as small whole numbers named by :data:`FEATURES`."""
    digits, word = digits_of(x["hit"]), "[A-Za-z0-9_]"
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    values = [F.least(F.length(digits), F.lit(20)), F.least(F.size(F.split(x["hit"], "[0-9]++")) - 1, F.lit(8)),
              F.least(F.length(F.regexp_replace(x["hit"], "[^A-Za-z]", "")), F.lit(20)),
              flag(x["hit"].rlike(r"[(\[]")), flag(x["hit"].contains(" ")),
              flag(x["before"].rlike(word + "$")) + flag(x["after"].rlike("^" + word)),
              flag(is_card(x["hit"])), flag(x["hit"].rlike(rf"^{BYTE}(?:[^0-9]+{BYTE}){{3}}$")), flag(x["before"].rlike(CUES))]
    return [value.cast("int").alias(name) for value, name in zip(values, FEATURES)]


def proposals(hits: Column, kind: int, fewest: int, most: int) -> Column:
    """The hits with ``fewest`` to ``most`` digits as proposals of ``kind``."""
    sized = F.filter(hits, lambda x: F.length(digits_of(x["hit"])).between(fewest, most))
    return F.transform(sized, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                                                 *features(x)))


def search(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``doc`` (a hash of id and text), the ``certain`` spans in order, and ``proposed`` ones."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    needed = {EMAIL: "@", IP: DIGIT, CARD: DIGIT, PHONE: r"\+[0-9]"}
    hits = with_hits(rows, {KINDS[kind]: (PATTERNS[kind], needed[kind]) for kind in PATTERNS} | {
        "wide_address": (WIDE_ADDRESS, AT), "wide_dotted": (WIDE_DOTTED, DIGIT), "wide_number": (WIDE_NUMBER, DIGIT)})
    certain = [F.transform(F.filter(KINDS[kind], lambda x: CHECKS[kind](x["hit"])), lambda x: F.struct(
        x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"))) for kind in PATTERNS]
    wide = [proposals(F.col("wide_address"), EMAIL, 0, 1 << 30), proposals(F.col("wide_dotted"), IP, 4, 16),
            proposals(F.col("wide_number"), CARD, 12, 19), proposals(F.col("wide_number"), PHONE, 7, 15)]
    return hits.select("id", "doc", F.array_sort(F.concat(*certain)).alias("certain"), F.concat(*wide).alias("proposed"))


def judged_proposals(found: DataFrame) -> DataFrame:
    """Every proposal with ``right`` (it overlaps a certain span of its kind) and ``covered`` (of any kind).

    Going through a text from left to right, a span overlaps an earlier start if that one's end lies behind its own start."""
    texts = found.where(F.size("proposed") > 0).dropDuplicates(["doc"])
    asked = texts.select("doc", F.explode("proposed").alias("p")).select("doc", "p.*", F.col("p.end").alias("at"), F.lit(0).alias("known"))
    known = texts.select("doc", F.explode("certain").alias("c")).select("doc", "c.*", F.col("c.start").alias("at"), F.lit(1).alias("known"))
    so_far = Window.partitionBy("doc").orderBy("at", "known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = lambda kind: F.coalesce(F.max(F.when((F.col("known") == 1) & (F.col("kind") == kind), F.col("end"))).over(so_far), F.lit(0))
    spans = asked.unionByName(known, allowMissingColumns=True).withColumn("reach", F.array(*[reach(k) for k in range(len(KINDS))]))
    return spans.where("known = 0").select(
        "doc", "kind", "start", "end", *FEATURES, (F.get("reach", F.col("kind")) > F.col("start")).alias("right"),
        (F.array_max("reach") > F.col("start")).alias("covered"))


@dataclass(frozen=True)
class Split:
    """A node of a tree: proposals with ``feature`` at most ``value`` go to ``low``, others to ``high``."""

    feature: str
    value: int
    low: Split | float
    high: Split | float

    def score(self) -> Column:
        side = lambda node: node.score() if isinstance(node, Split) else F.lit(node)
        return F.when(F.col(self.feature) <= self.value, side(self.low)).otherwise(side(self.high))


def best_split(sums: dict[str, dict[int, tuple[float, float]]], smoothing: float = 1.0) -> Split:
    """The split that lowers the loss most, from slope and curvature sums per feature and value."""
    best, found = -1.0, None
    for feature, values in sorted(sums.items()):
        total = [sum(x) for x in zip(*values.values())]
        slope = bend = 0.0
        for value in sorted(values):
            slope, bend = slope + values[value][0], bend + values[value][1]
            sides = [(slope, bend), (total[0] - slope, total[1] - bend)]
            gain = sum(s * s / (b + smoothing) for s, b in sides)
            if gain > best + 1e-9:
                best, found = gain, Split(feature, value, *[s / (b + smoothing) for s, b in sides])
    return found


def boosted_trees(shapes: DataFrame, rounds: int, rate: float) -> Column:
    """The log-odds that a proposal is right, as a column over ``kind`` and the features.

    ``shapes`` has one row per kind and combination of features, with the number of ``proposals`` and of
    ``rights``. Each round adds a tree with two levels of splits per kind, from sums over values of features."""
    score = F.lit(0.0)
    for _ in range(rounds):
        trees: dict[int, Split] = {}
        for level in range(2):
            side = F.lit(0)
            for kind, tree in trees.items():
                side = F.when(F.col("kind") == kind, (F.col(tree.feature) > tree.value).cast("int")).otherwise(side)
            odds = 1 / (1 + F.exp(-score))
            slopes = shapes.select("kind", side.alias("side"), (F.col("rights") - F.col("proposals") * odds).alias("slope"),
                                   (F.col("proposals") * odds * (1 - odds)).alias("bend"),
                                   F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("f"))
            sums: dict[tuple[int, int], dict] = {}
            for row in slopes.groupBy("kind", "side", "f").agg(F.sum("slope").alias("slope"), F.sum("bend").alias("bend")).collect():
                sums.setdefault((row.kind, row.side), {}).setdefault(row.f.feature, {})[row.f.value] = (row.slope, row.bend)
            if level == 0:
                trees = {kind: best_split(found) for (kind, _), found in sorted(sums.items())}
            else:
                ends = {key: best_split(found) for key, found in sums.items()}
                trees = {kind: Split(tree.feature, tree.value, ends.get((kind, 0), tree.low), ends.get((kind, 1), tree.high))
                         for kind, tree in trees.items()}
        added = F.lit(0.0)
        for kind, tree in trees.items():
            added = F.when(F.col("kind") == kind, tree.score()).otherwise(added)
        score = score + rate * added
    return score


def thresholds(shapes: DataFrame, precision: float) -> dict[int, float]:
    """Per kind the score from which on at least ``precision`` of the proposals are right, at every score and not
    only on average: many sure proposals do not make up for a few doubtful ones."""
    ranked = shapes.groupBy("kind", F.round("score", 3).alias("score")).agg(
        (F.sum("rights") / F.sum("proposals")).alias("share"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    good = ranked.withColumn("least", F.min("share").over(above)).where(F.col("least") >= precision)
    return {row.kind: row.score for row in good.groupBy("kind").agg(F.min("score").alias("score")).collect()}


def personal_spans(docs: DataFrame, precision: float = 0.98, rounds: int = 6, rate: float = 0.8,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``certain`` and ``spans``, arrays of ``start``, ``kind`` (a place in :data:`KINDS`) and ``end``.

    Positions are code points from 0, ends exclusive; both arrays are in order of
    start, then kind. ``certain`` are the matches of the strict patterns that pass
    their checks: parts of an IP address up to 255, 14 to 19 digits with a right
    check digit for cards, 10 to 15 digits for telephone numbers. ``spans`` has
    these and the proposals that the trees add, which overlap no certain span but
    may overlap each other. A kind without certain spans in the texts held out
    gets no additions. A null or empty text has no spans. Repeated rows come out
    repeated, but the trees see them once.
    """
    found = materialize(search(docs, id_col, text_col), "found")
    judged = materialize(judged_proposals(found), "proposals")
    shapes = materialize(judged.groupBy("kind", *FEATURES, (F.pmod("doc", F.lit(5)) == 0).alias("held_out")).agg(
        F.count(F.lit(1)).alias("proposals"), F.count_if("right").alias("rights")), "shapes")
    score = boosted_trees(shapes.where("not held_out"), rounds, rate)
    least = thresholds(shapes.where("held_out").withColumn("score", score), precision)
    chosen = F.lit(False)
    for kind, value in least.items():
        chosen = F.when(F.col("kind") == kind, F.round(score, 3) >= value).otherwise(chosen)
    added = judged.where(~F.col("covered")).where(chosen).groupBy("doc").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    spans = F.when(F.col("added").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", "added")))
    return found.select("id", "doc", "certain").join(added, "doc", "left").select(
        F.col("id").alias(id_col), "certain", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
