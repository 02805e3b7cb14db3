"""Recurring lines against a plain tree, and random prose that must stay. All texts are made up by the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filegrain.llm import line_templates
from filegrain.llm.line_templates import DEPTH, LEADING_WORDS, OVER_CHANCE, PIECES, drop_recurring_lines, leaves
from filegrain.session import materialize

TEXTS = "doc_id long, text string, doc string, template string"


def parts(words):
    rest = words[LEADING_WORDS:]
    size = -(-len(rest) // PIECES)
    return [(w,) for w in words[:LEADING_WORDS]] + [tuple(rest[i:i + size]) for i in range(0, len(rest), size or 1)]


def plain_tree(texts, least, min_fixed):
    """Numbers of the lines to drop per document, by going down the tree one line at a time."""
    lines = []
    for doc, text in enumerate(texts):
        for i, line in enumerate(text.split("\n")):
            words = re.sub("[0-9]+", "0", line).split()
            if words:
                lines.append((doc, i, len(words), parts(words)))
    seen = Counter(part for *_, line in lines for part in line)
    total, lengths = sum(seen.values()), Counter(n for _, _, n, _ in lines)
    nodes = {(n,): [line for line in lines if line[2] == n] for n in lengths}
    for level in range(LEADING_WORDS + PIECES):
        below = defaultdict(list)
        for path, held in nodes.items():
            branches = Counter(line[3][level] for line in held if level < len(line[3]))
            for line in held:
                part = line[3][level] if level < len(line[3]) else None
                below[(*path, part if branches[part] >= least else None)].append(line)
        nodes = below
    dropped = defaultdict(list)
    for path, held in nodes.items():
        fixed = [part for part in path[1:] if part]
        expected = lengths[path[0]] * math.exp(sum(math.log(seen[part] / total) for part in fixed))
        if (sum(map(len, fixed)) >= math.ceil(path[0] * min_fixed)
                and len({line[0] for line in held}) >= max(least, OVER_CHANCE * expected)):
            for doc, i, *_ in held:
                dropped[doc].append(i)
    return {doc: sorted(dropped[doc]) for doc in range(len(texts))}


def frequent_words(rng, n):
    """Words as unevenly frequent as in a language."""
    return " ".join(f"w{int(rng.paretovariate(0.8))}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n))


def test_dropped_lines_equal_a_plain_tree(spark):
    rng = random.Random(2)
    forms = ["Posted by {}", "{} {} shared this page with {} on {} from the reading list of our members",
             "Copyright of the authors, all rights reserved until the year 2031 or later", "{} said the of"]
    texts = ["\n".join([frequent_words(rng, rng.randint(1, 18)) for _ in range(6)]
                       + [form.format(*[frequent_words(rng, 1) for _ in range(4)]) for form in rng.sample(forms, 2)])
             for _ in range(400)]
    docs = spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], TEXTS)
    found = {r.doc_id: r.dropped for r in drop_recurring_lines(docs, min_documents=10).collect()}
    expected = plain_tree(texts, 10, 0.55)
    assert found == expected and sum(map(len, expected.values())) > 300


def test_a_large_corpus_drops_the_same_lines(spark, monkeypatch):
    # As in a corpus so large that most branches are too many for a broadcast.
    monkeypatch.setattr(line_templates, "MOST_BROADCAST", 40)
    test_dropped_lines_equal_a_plain_tree(spark)


@pytest.mark.parametrize("documents", [500, 5000])
def test_random_prose_loses_no_line(spark, documents):
    rng = random.Random(documents)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    line = lambda: " ".join(rng.choices(vocabulary, weights, k=rng.randint(4, 12)))
    docs = spark.createDataFrame([(i, "\n".join(line() for _ in range(8)), None, None) for i in range(documents)], TEXTS)
    assert drop_recurring_lines(docs).where("size(dropped) > 0").count() == 0


def test_every_step_down_the_tree_is_compiled(spark, capsys):
    lines = spark.range(100).select(
        F.col("id").alias("key"), F.lit(1).cast("long").alias("count"), F.lit(18).alias("n"),
        F.transform(F.sequence(F.lit(1), F.lit(DEPTH)), lambda i: F.xxhash64(i)).alias("parts"))
    found = leaves(materialize(lines), least=10, wide=10, min_fixed=0.55)
    assert found.count() == len(found.collect()) == 100
    found.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java leaves longer methods uncompiled.
    assert sizes and max(sizes) <= 8000
