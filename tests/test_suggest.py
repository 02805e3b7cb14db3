"""Suggested decisions and feeds, and the effect of changed rules, on invented files."""

from pyspark.sql import functions as F

from filegrain.operators.suggest import suggest_decisions, suggest_feeds
from filegrain.plans import normalize as N
from filegrain.plans.suggest import changed_files
from filegrain.rules import Rules, shipped_rules
from filegrain.sources.tables import clean_ledger

from listing_fixtures import listing_rows, utc

DETAILS = "detail_id long, folder_id long, file_hash string, original_file_name string, approval_status string"


def test_decisions_follow_content_then_names_of_the_client(spark):
    folders = spark.createDataFrame([(1, 10), (2, 10), (3, 30)], "folder_id long, header_id long")
    details = spark.createDataFrame([
        (1, 1, "AA", "ab_1.txt", "APPROVED"), (2, 3, "aa", "other.txt", "REJECTED"), (3, 3, "Aa", "third.txt", "REJECTED"),
        (4, 2, "BB", "AB_22.TXT", "APPROVED"), (5, 9, "CC", "ab_3.txt", "REJECTED"), (6, 1, "DD", "tie 1.txt", "APPROVED"),
        (7, 2, "EE", "tie 2.txt", "REJECTED"), (8, 1, "FF", None, "APPROVED"), (9, 1, None, "x.txt", "approved"),
        (11, 1, "aA", "ab_9.txt", "PENDING"), (12, 1, "X1", "AB_010226.TXT", "PENDING"), (13, 3, "X2", "ab_7.txt", "PENDING"),
        (14, 9, "X3", "ab_7.txt", "PENDING"), (15, 2, "X4", "TIE 33.txt", "PENDING"), (16, 1, None, None, "PENDING"),
        (17, 1, None, "x.txt", "PENDING")], DETAILS)
    got = {r.detail_id: tuple(r)[1:] for r in suggest_decisions(details, folders).collect()}
    none = ("NONE", 0, 0, None)
    assert got == {11: ("CONTENT", 1, 2, "REJECT"), 12: ("NAME", 2, 0, "APPROVE"), 13: none, 14: none,
                   15: ("NAME", 1, 1, None), 16: none, 17: none}


def test_templates_of_unmatched_names(spark):
    names = ["QMH_Roster_010226.txt", "qmh_roster_7.TXT", "new (v2) 010226.txt", "plain.txt", "mmddyy 5.txt"]
    files = spark.createDataFrame([("QMH", name, utc(2026, 1, day + 1)) for day, name in enumerate(names)],
                                  "client_key string, file_name string, mtime timestamp")
    got = {r.template: (r.files, r.first_seen.day, r.last_seen.day, r.usable) for r in suggest_feeds(files).collect()}
    assert got == {"qmh_roster_###.txt": (2, 1, 2, True), "new (v###) ###.txt": (1, 3, 3, False),
                   "plain.txt": (1, 4, 4, True), "mmddyy ###.txt": (1, 5, 5, False)}


def test_changed_rules_show_every_file_that_they_treat_differently(spark):
    late, early = utc(2026, 3, 1), utc(2025, 3, 1)
    listing = listing_rows(spark, [
        ("Fir/a_010226.txt", b"one", early), ("Fir/b_010226.txt", b"one", late), ("Fir/c.zip", b"zip", late),
        ("Fir/d.xml", b"xml", late), ("Fir/import_1.txt", b"import", late), ("Fir/same.csv", b"same", late),
        ("Fir/temp/e.xml", b"moving", late), ("Fir/lost.hl7", None, late)])
    ledger = clean_ledger(spark.createDataFrame([], "sha256 string"))
    now = utc(2026, 6, 1)
    old, new = Rules(now=now), shipped_rules(now)
    changed = changed_files(listing, None, ledger, old, new, "/out/organized")
    actions = {r.path.split("/")[-1]: (r.old_action, r.new_action) for r in changed.collect()}
    assert actions == {
        "a_010226.txt": ("COPIED", "SKIPPED_OLD"), "b_010226.txt": ("SKIPPED_DUP", "COPIED"), "c.zip": ("COPIED", "SKIPPED_EXTENSION"),
        "d.xml": ("SKIPPED_EXTENSION", "COPIED"), "import_1.txt": ("COPIED", "SKIPPED_EXCLUDED"),
        "lost.hl7": ("SKIPPED_EXTENSION", "ERROR_READ")}
    plans = [N.plan_normalization(listing, None, ledger, rules, "/out/organized").select("path", "action", "destination")
             for rules in (old, new)]
    applied = plans[0].join(changed.drop("old_action", "old_destination"), "path", "left").select(
        "path", F.coalesce("new_action", "action").alias("action"),
        F.when(F.col("new_action").isNotNull(), F.col("new_destination")).otherwise(F.col("destination")).alias("destination"))
    assert {tuple(r) for r in applied.collect()} == {tuple(r) for r in plans[1].collect()}


def test_places_are_those_of_the_full_plan(spark):
    """Without labels for files that stay where they are, action and destination are the same."""
    day = utc(2026, 3, 1)
    listing = listing_rows(spark, [("Fir/a_010226.txt", b"one", day), ("Fir/b_010226.txt", b"one", day), ("Elm/a.zip", b"zip", day),
                                   ("Elm/processed/c.csv", b"c", day), ("Fir/temp/e.txt", b"e", day), ("Fir/lost.txt", None, day)])
    ledger = clean_ledger(spark.createDataFrame([], "sha256 string"))
    files, existing = N.hashed_source_files(listing, Rules(now=day)), listing.select("path").limit(0)
    for dry_run in (False, True):
        args = (files, None, ledger, Rules(now=day, dry_run=dry_run), "/out/organized", existing)
        full = N.plan_hashed(*args).select("path", "action", "destination")
        assert sorted(map(tuple, N.planned_places(*args).collect())) == sorted(map(tuple, full.collect()))
