"""Corpus operations against plain versions on small rows that the tests make up."""

import base64
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from filegrain.llm.components import connected_components
from filegrain.llm.contamination import leaked_passages, masks_by_width
from filegrain.llm.languages import identify, language_dictionaries
from filegrain.llm.line_templates import drop_recurring_lines
from filegrain.llm.mixture import anchor_words, sample_to_targets, topic_of
from filegrain.llm.near_texts import near_duplicates, simhash
from filegrain.llm.near_vectors import near_duplicate_vectors
from filegrain.llm.quality import score, train
from filegrain.llm.repeated_passages import cut_passages, repeated_passages
from filegrain.llm.shards import hilbert_index, hilbert_shards
from filegrain.llm.token_lengths import TokenCounter, count_tokens, length_histogram, read_ranks, SPLIT_PATTERN

DOCS = "doc_id long, text string, lang string, source string, score string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(rng, n, words="abcdefghijklmnopqrstuvwxyz"):
    return " ".join("".join(rng.choices(words, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows: nulls, no words, a repeated row, a long text."""
    rng = random.Random(5)
    shared, base = prose(rng, 60), prose(rng, 200)
    texts = [base, base, base.replace(base.split()[90], "changed"), prose(rng, 20) + "\n" + shared + " end",
             shared + "\t" + prose(rng, 30), prose(rng, 30) + " " + shared, None, "", " \n\t", "One", prose(rng, 9000)]
    rows = [(i, text, "xx" if i % 2 else None, "s", "clash") for i, text in enumerate(texts)]
    rows += [(3, texts[3], "xx", "s", "clash"), (None, base, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for i in range(n):
            label[i] = min(label[j] for j in range(n) if j == i or linked(i, j))
    return label


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (101, 100)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 240)]}}
    assert connected_components(edges.where("a < 0")).count() == 0


def test_simhash_is_the_majority_of_shingle_hashes():
    words = "The quick brown fox jumps over".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(3)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 3)
    assert simhash("The quick  brown\nfox jumps over", 4) == expected
    assert simhash("Fox", 4) == xxhash.xxh64_intdigest(b"fox", 42)
    assert simhash(" \t", 4) == 0


def test_near_duplicates_equal_comparing_all_pairs(spark, docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    named = sorted({(r["doc_id"], int(r["fingerprint"], 16)) for r in rows if r["doc_id"] is not None})
    label = components(len(named), lambda i, j: (named[i][1] ^ named[j][1]).bit_count() <= 4)
    expected = {doc: named[label[i]][0] for i, (doc, _) in enumerate(named)}
    assert {r["doc_id"]: r["component_id"] for r in rows} == {**expected, None: 0}
    assert near_duplicates(docs.where("false")).count() == 0


def test_near_duplicate_vectors_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    vectors = [(base[i % 12] + rng.normal(size=8) * 0.12 * (i // 12)).tolist() for i in range(60)]
    odd = [vectors[0], None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    rows = sorted(near_duplicate_vectors(table, 0.95, tile_rows=16).collect())
    units = [np.array(v) / np.linalg.norm(v) for v in [*vectors, vectors[0]]]
    linked = lambda i, j: i < 61 and j < 61 and i != j and float(units[i] @ units[j]) >= 0.95
    n = len(rows)
    assert [r["n_links"] for r in rows] == [sum(linked(i, j) for j in range(n)) for i in range(n)]
    assert [r["component_id"] for r in rows] == components(n, linked)
    assert [r["kept"] for r in rows] == [r["component_id"] == r["vec_id"] for r in rows]


def test_repeated_passages_equal_looking_up_every_window(spark, docs):
    passages = repeated_passages(docs, window=50)
    cut = cut_passages(docs, passages).collect()
    texts = sorted({(math.inf if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in docs.collect()})
    first, expected = {}, {}
    for doc, text in texts:
        words = WORD.findall(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    for doc, text in texts:
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < doc:
                gone.update(range(i, i + 50))
        expected[None if doc == math.inf else doc] = " ".join(w for i, w in enumerate(words) if i not in gone)
    assert len(cut) == docs.count()
    assert {r["doc_id"]: " ".join(WORD.findall(r["kept"])) for r in cut} == expected
    assert {r["doc_id"]: r["kept"] for r in cut}[10] == texts[10][1]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    vocabulary = {lang: prose(rng, 150).split() for lang in ("aa", "bb", "cc")}
    row = lambda i, lang: (i, " ".join(rng.choices(vocabulary[lang], k=60)), lang, None, None)
    seen = spark.createDataFrame([row(i, lang) for i in range(40) for lang in vocabulary], DOCS)
    model = language_dictionaries(seen)
    unseen = spark.createDataFrame([row(i, lang) for i in range(9) for lang in vocabulary]
                                   + [(90, None, None, None, None), (91, "12 + 3", "aa", None, None)], DOCS)
    rows = identify(unseen, model, keep={"truth": F.col("lang")}).collect()
    assert all(r["lang_pred"] == r["truth"] and 0 < r["score"] <= 1 for r in rows if r["doc_id"] < 90)
    assert [(r["lang_pred"], r["score"], r["accepted"]) for r in rows if r["doc_id"] >= 90] == [("und", 0.0, False)] * 2
    assert {r["lang_pred"] for r in identify(unseen, {}).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    """Noise here is made-up words with signs attached, or one word over and over."""
    rng = random.Random(2)
    good = lambda: prose(rng, 40)
    bad = lambda: " ".join(w + "$%" for w in prose(rng, 40).split()) if rng.random() < 0.5 else (prose(rng, 1) + " ") * 40
    texts = [(i, (good, bad)[i % 2](), None, None, None) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None, None, None, None), (401, "", None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in score(docs, train(docs, labels, "quality")).collect()}
    assert sum(rows[i]["predicted"] == 1 - i % 2 for i in range(300, 400)) >= 97
    assert rows[400]["score"] == rows[401]["score"]
    untrained = score(docs, train(docs, labels.where("false"), "quality"))
    assert {r["score"] for r in untrained.collect()} == {0.5}


def test_leaks_are_found_despite_exchanged_words(spark):
    rng = random.Random(4)
    item = prose(rng, 30).split()
    swapped = [("other" if i in (4, 13, 22) else w) for i, w in enumerate(item)]
    texts = [prose(rng, 50) + " " + " ".join(item).upper() + "! " + prose(rng, 5), " ".join(swapped),
             prose(rng, 300), " ".join(item[:10]) + " " + prose(rng, 40), None, ""]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, texts[0], None, None, None)], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (4, prose(rng, 30))],
                                      "item_id long, text string")
    found = leaked_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1)}
    assert {r["doc_id"]: r["similarity"] for r in found}[0] == 1.0
    assert leaked_passages(docs, benchmark.where("false")).count() == 0


def test_leaks_equal_comparing_every_passage_at_every_place(spark):
    """Made-up items, parts of which stand in documents with up to two fifths of their words exchanged."""
    rng = random.Random(12)
    items = [prose(rng, rng.choice([12, 20, 25, 60])).split() for _ in range(12)]
    texts = []
    for i in range(150):
        item = items[i % len(items)]
        start = rng.randrange(max(1, len(item) - 15))
        changed = rng.choice([0, 0.1, 0.2, 0.2, 0.3, 0.4])
        part = [prose(rng, 1) if rng.random() < changed else word for word in item[start:]]
        texts.append(prose(rng, 60).split() + part + prose(rng, 60).split())
    want = {}
    for n, text in enumerate(texts):
        for m, item in enumerate(items):
            width = min(20, len(item))
            best = 0
            for shift in range(len(text) - width + 1):
                for start in range(len(item) - width + 1):
                    equal = sum(map(str.__eq__, item[start:start + width], text[shift:shift + width]))
                    best = max(best, equal / width)
            if best >= 0.8:
                want[n, m] = best
    found = leaked_passages(spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string"),
                            spark.createDataFrame([(m, " ".join(t)) for m, t in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()} == pytest.approx(want)
    assert 30 < len(want) < 140


@pytest.mark.parametrize("width", range(1, 21))
def test_some_seed_survives_every_exchange_of_a_fifth_of_the_words(width):
    masks = masks_by_width(20, 0.8)[min(width, 9)]
    placed = [{i + shift for i in mask} for mask in masks for shift in range(width - mask[-1])]
    for exchanged in combinations(range(width), width // 5):
        assert any(seed.isdisjoint(exchanged) for seed in placed)


def test_leaks_of_short_items_are_found(spark):
    """The items of two to ten words are made up; each stands in one document whole and in one with a fifth exchanged."""
    rng = random.Random(8)
    items = {n: prose(rng, n).split() for n in range(2, 11)}
    rows = []
    for n, item in items.items():
        changed = [("other" if i in (2, 6)[:n // 5] else w) for i, w in enumerate(item)]
        rows += [(n, f"{prose(rng, 30)} {' '.join(item)} {prose(rng, 5)}"), (100 + n, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaked_passages(docs, benchmark).collect()}
    assert found == {(at + n, n) for n in items for at in (0, 100)}


def test_recurring_lines_go_whatever_their_fields(spark):
    rng = random.Random(6)
    text = lambda i: f"{prose(rng, 8)}\nPage {i} of 90 printed for reader u{i}\n\n{prose(rng, 9)}"
    rows = [(i, text(i), None, None, None) for i in range(12)] + [(20, None, None, None, None), (21, "", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    result = {r["doc_id"]: r for r in drop_recurring_lines(docs, min_documents=10).collect()}
    for doc, original, *_ in rows[:12]:
        lines = original.split("\n")
        assert result[doc]["text"] == "\n".join([lines[0], lines[2], lines[3]]) and result[doc]["dropped"] == [1]
    assert (result[20]["text"], result[20]["n_lines"], result[21]["text"], result[21]["n_lines"]) == (None, 0, "", 1)
    assert all(not r["dropped"] for r in drop_recurring_lines(docs, min_documents=13).collect())


def test_recurring_lines_go_with_words_as_fields(spark):
    """The names are made up; fields stand first, last and in between, some with values that several documents share."""
    rng = random.Random(9)
    days = ["Monday", "Tuesday", "Friday"]
    name = lambda: prose(rng, 1).title() + str(rng.choice("xyz"))
    text = lambda i: "\n".join([prose(rng, 8), f"Posted by {name()}", f"Last edited on {days[i % 3]} by {name()} {name()}",
                                f"{name()} {name()} wrote this on our page"])
    docs = spark.createDataFrame([(i, text(i)) for i in range(40)], "doc_id long, text string")
    assert all(r["dropped"] == [1, 2, 3] for r in drop_recurring_lines(docs, min_documents=10).collect())


def test_mixture_reaches_its_size_and_lifts_rare_sources(spark):
    rows = [(i, "w " * 20, "xx" if i % 3 else None, "big" if i % 10 else "small", None) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9999, None, None, None, None)], DOCS)
    columns = {"source": F.col("source"), "lang": F.col("lang")}
    result = sample_to_targets(docs, columns, exponent=0.8, keep_share=0.6)
    chance = {r["source"]: r["p"] for r in result.groupBy("source").agg(F.avg("probability").alias("p")).collect()}
    assert chance["small"] > chance["big"] and chance[None] == 1.0
    assert abs(result.where("doc_id < 9999").agg(F.avg("probability")).first()[0] - 0.6) < 1e-6
    assert abs(result.agg(F.avg(F.col("kept").cast("int"))).first()[0] - 0.6) < 0.03
    assert sample_to_targets(docs.where("false"), columns).count() == 0


def test_mixture_gives_every_value_its_target_share(spark):
    """Rare values need more words than they have, so their documents repeat."""
    rows = [(i, "w " * 20, "xx" if i % 25 else "yy", "big" if i % 20 < 19 else "small", None) for i in range(20_000)]
    columns = {"source": F.col("source"), "lang": F.col("lang")}
    result = sample_to_targets(spark.createDataFrame(rows, DOCS), columns, exponent=0.6, keep_share=0.8).collect()
    assert abs(sum(r["copies"] for r in result) / len(rows) - 0.8) < 0.01
    assert max(r["copies"] for r in result) > 1
    for column, at in (("source", 3), ("lang", 2)):
        values = {row[at] for row in rows}
        lifted = {v: (sum(row[at] == v for row in rows) / len(rows)) ** 0.6 for v in values}
        for v in values:
            share = lambda name: sum(r[name] for r in result if r[column] == v) / sum(r[name] for r in result)
            assert share("rate") == pytest.approx(lifted[v] / sum(lifted.values()), rel=1e-3)
            assert share("copies") == pytest.approx(share("rate"), rel=0.05)


def test_mixture_reaches_the_shares_asked_for(spark):
    rows = [(i, "w " * 20, "xx" if i % 3 else "yy", "books" if i % 10 == 0 else "web" if i % 2 else None, None) for i in range(20_000)]
    docs, columns = spark.createDataFrame(rows, DOCS), {"source": F.col("source"), "lang": F.col("lang")}
    result = sample_to_targets(docs, columns, exponent=0, targets={"source": {"books": 0.3, "web": 0.5}}).collect()
    share = lambda column, value: sum(r["copies"] for r in result if r[column] == value) / sum(r["copies"] for r in result)
    assert [share("source", v) for v in ("books", "web", None)] == pytest.approx([0.3, 0.5, 0.2], rel=0.05)
    assert [share("lang", v) for v in ("xx", "yy")] == pytest.approx([0.5, 0.5], rel=0.05) and result[0]["gap"] <= 1e-4
    # One source has one language, so it cannot have more words than that language.
    apart = docs.withColumn("lang", F.when(F.col("source") == "books", "xx").otherwise("yy"))
    asked = {"source": {"books": 0.9}, "lang": {"xx": 0.1}}
    assert sample_to_targets(apart, columns, targets=asked).first()["gap"] > 0.5


def test_topics_come_from_words_that_some_documents_share(spark):
    texts = ["the river and the River bank"] * 5 + ["the planet over the river, planet"] * 4 + ["the house"] * 40 + [None, ""]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    anchors = anchor_words(docs, topics=2, most_share=0.2)
    assert anchors == ["river", "bank"]
    found = [r["t"] for r in docs.select("doc_id", topic_of(["river", "planet"]).alias("t")).orderBy("doc_id").collect()]
    assert found == ["river"] * 5 + ["planet"] * 4 + ["other"] * 42
    assert anchor_words(docs.where("false")) == [] and docs.select(topic_of([]).alias("t")).first()["t"] == "other"


def test_token_counts_equal_direct_encoding(spark, tmp_path):
    """A vocabulary of single bytes and a few pairs, made up for the test."""
    tokens = [bytes([i]) for i in range(256)] + [b"  ", b"\n\n", b"ab", b" a", b"    ", b"abab"]
    ranks = b"\n".join(base64.b64encode(token) + b" " + str(i).encode() for i, token in enumerate(tokens))
    (tmp_path / "made.tiktoken").write_bytes(ranks)
    encoding = tiktoken.Encoding("made", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    runs = [" " * 1500, "\n" * 1001, " \n\t" * 700, "\u3000" * 1200, " " * 999]
    texts = [before + run + after for run in runs for before in ("", "ab") for after in ("", "ab ab", "!", "\nab", "1")]
    assert [TokenCounter(ranks).count(text) for text in texts] == [len(encoding.encode_ordinary(text)) for text in texts]
    long = [None, "", " " * 2_000_000, "\n" * 2_000_000 + "a", "a" * 2_000_000]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(long)], "doc_id long, text string")
    found = dict(count_tokens(docs, str(tmp_path / "made.tiktoken")).collect())
    assert found == {0: 0, 1: 0, 2: 500_000, 3: 1_000_002, 4: 2_000_000}


def test_curve_steps_to_neighbours_and_shards_differ_by_one_row(spark, docs):
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    index = hilbert_index(points, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(points[:, np.argsort(index)], axis=1)).sum(axis=0) == 1).all()
    rows = docs.withColumn("size", F.length("text")).withColumn("slot", F.lit("clash"))
    result = hilbert_shards(rows, ["source", "lang", "size"], ["doc_id", "text"], shards=5).collect()
    slots = {}
    for row in result:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(map(len, slots.values())) == [2, 2, 3, 3, 3]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert hilbert_shards(rows.where("false"), ["source", "size"], ["doc_id"], shards=5).count() == 0


def test_length_sums_equal_direct_sums(spark):
    lengths = [0, 5, 5, 900, 1024, 1025, 5000, 5000, 70_000]
    table = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, n_tokens long")
    rows = {r["n_tokens"]: r for r in length_histogram(table).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row["documents_over"] == sum(n > limit for n in lengths)
        assert row["tokens_over"] == sum(n for n in lengths if n > limit)
        assert row["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert length_histogram(table.where("false")).count() == 0
