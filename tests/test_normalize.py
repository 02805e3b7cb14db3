"""Scan actions of a normalization pass on a small invented share."""

import pytest
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.plans.normalize import plan_normalization, scan_summary
from filegrain.rules import Rules
from filegrain.sources.tables import clean_ledger

from listing_fixtures import listing_rows, utc

ROOT = "/share"
ORG = "/out/organized"


def plan_of(spark, rows, rules, ledger=(), existing=()):
    listing = listing_rows(spark, rows, ROOT)
    led = clean_ledger(spark.createDataFrame([(h,) for h in ledger], "sha256 string"))
    ex = spark.createDataFrame([(p,) for p in existing], "path string")
    return plan_normalization(listing, None, led, rules, ORG, existing=ex)


MARCH = utc(2026, 3, 15)
FILES = [
    ("MCD1/Alder/processed/NB_010226.txt", b"alder one", MARCH),
    ("MCD1/Alder/processed/z/NB_010226.txt", b"alder two", MARCH),
    ("MCD2/Birch/processed/X_010226.txt", b"alder one", MARCH),
    ("MCD1/Alder/To Process/NB_010326.txt", b"inflight", MARCH),
    ("Cedar/JACKSON_010226.txt", b"jackson", MARCH),
    ("Cedar/ack.pdf", b"pdf", MARCH),
    ("Cedar/unreadable_010226.txt", None, MARCH),
]


@pytest.fixture(scope="module")
def plan(spark):
    rules = Rules(now=utc(2026, 6, 1))
    return {r["path"].split(ROOT + "/")[1]: r for r in plan_of(spark, FILES, rules).collect()}


def test_actions(plan):
    assert plan["MCD1/Alder/processed/NB_010226.txt"]["action"] == S.COPIED
    assert plan["MCD1/Alder/processed/z/NB_010226.txt"]["action"] == S.SKIPPED_EXISTS
    assert plan["MCD2/Birch/processed/X_010226.txt"]["action"] == S.SKIPPED_DUP
    assert plan["MCD1/Alder/To Process/NB_010326.txt"]["action"] == S.SKIPPED_INFLIGHT
    assert plan["Cedar/JACKSON_010226.txt"]["action"] == S.SKIPPED_EXCLUDED
    assert plan["Cedar/ack.pdf"]["action"] == S.SKIPPED_EXTENSION
    assert plan["Cedar/unreadable_010226.txt"]["action"] == S.ERROR_READ


def test_labels_and_destination(plan):
    first = plan["MCD1/Alder/processed/NB_010226.txt"]
    assert (first["system"], first["client"], first["kind"]) == ("MCD1", "Alder", S.INPUT_CANDIDATE)
    assert first["destination"] == ORG + "/MCD1/Alder/2026_03/NB_010226.txt"
    cedar = plan["Cedar/JACKSON_010226.txt"]
    assert (cedar["system"], cedar["client"], cedar["kind"]) == ("UNKNOWN", "Cedar", S.OUTPUT_CANDIDATE)
    assert cedar["sha256"] is None and cedar["destination"] is None
    assert plan["Cedar/ack.pdf"]["kind"] == S.OUTPUT_CANDIDATE


def test_summary_law(spark):
    rules = Rules(now=utc(2026, 6, 1))
    s = scan_summary(plan_of(spark, FILES, rules)).first().asDict()
    assert s["inflight"] == 1 and s["copied"] == 1 and s["dup"] == 1 and s["existed"] == 1
    others = sum(v for k, v in s.items() if k not in ("scanned", "inflight"))
    assert s["scanned"] == others


def test_second_pass_copies_nothing(spark):
    rules = Rules(now=utc(2026, 6, 1))
    first = plan_of(spark, FILES, rules)
    copied = [r["sha256"] for r in first.filter(F.col("action") == S.COPIED).collect()]
    placed = [r["destination"] for r in first.filter(F.col("action") == S.COPIED).collect()]
    again = plan_of(spark, FILES, rules, ledger=[" " + h.lower() + " " for h in copied], existing=placed)
    assert again.filter(F.col("action").isin(S.COPIED, S.WOULD_COPY)).count() == 0


def test_min_year_and_input_only(spark):
    rows = [("top.csv", b"top", utc(2025, 5, 1)),
            ("MCD1_OLD/list.csv", b"list", utc(2026, 5, 1)),
            ("Cedar/NB_010527.txt", b"nb", utc(2027, 1, 5))]
    rules = Rules(now=utc(2027, 1, 7), min_year=2026, input_only=True)
    got = {r["file_name"]: r for r in plan_of(spark, rows, rules).collect()}
    assert got["top.csv"]["action"] == S.SKIPPED_OLD
    assert got["list.csv"]["action"] == S.SKIPPED_NONINPUT
    assert got["NB_010527.txt"]["action"] == S.COPIED
    assert got["NB_010527.txt"]["destination"] == ORG + "/UNKNOWN/Cedar/2026_01/NB_010527.txt"


def test_exclude_patterns_are_substrings(spark):
    rows = [("Cedar/zipcodes.csv", b"zip", MARCH)]
    rules = Rules(now=utc(2026, 6, 1), exclude_patterns=(".zip",))
    assert plan_of(spark, rows, rules).first()["action"] == S.SKIPPED_EXCLUDED


def test_dry_run_keeps_hash_winner(spark):
    rows = [("A/in_010226.txt", b"same", MARCH), ("B/list.csv", b"same", MARCH)]
    rules = Rules(now=utc(2026, 6, 1), dry_run=True, input_only=True)
    got = {r["file_name"]: r["action"] for r in plan_of(spark, rows, rules).collect()}
    assert got == {"in_010226.txt": S.WOULD_COPY, "list.csv": S.SKIPPED_DUP}
