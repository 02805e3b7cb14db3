"""The steps that move files, on an invented organized area in a temporary folder."""

import datetime as dt
import hashlib
import os

import pytest

from filegrain import status as S
from filegrain.operators import register
from filegrain.plans import steps

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
WRITTEN = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
LISTING = ("path string, root string, pinned_system string, dir_segs array<string>, file_name string, size_bytes long, "
           "mtime timestamp, listed_at timestamp, sha256 string")
DECISIONS = ("seq long, action string, folder_id long, detail_id long, new_name string, reason string, "
             "decided_by string, decided_at timestamp")
# Made-up client files: one good, one without a date in its name, one of no data type.
FILES = {"claims_20260105.txt": b"made up claims", "undated.txt": b"made up members", "notes_20260105.exe": b"made up notes"}


def assert_recorded_bytes(tables):
    """Every registered file lies at its recorded path with its recorded bytes, and the listing knows it."""
    listed = {r.path for r in tables.listing.collect()}
    for r in tables.details.collect():
        with open(r.current_path, "rb") as file:
            assert hashlib.sha256(file.read()).hexdigest().upper() == r.file_hash
        assert r.current_path in listed


def counted(tables):
    return [df.count() for df in (tables.listing, tables.headers, tables.folders, tables.details, tables.activity)]


def test_one_load_for_each_new_content(spark, tmp_path):
    # Made-up uploads: 1 and 2 hold the same bytes, 3 was handed over before as 4, 5 has no configured client.
    details = spark.createDataFrame([(2, 10, "AA", S.APPROVED), (1, 10, "aa", S.APPROVED), (3, 10, "BB", S.APPROVED),
                                     (4, 10, "bb", S.ARCHIVED), (5, 11, "AA", S.APPROVED), (6, 10, "CC", S.APPROVED)],
                                    "detail_id long, folder_id long, file_hash string, file_status string")
    folders = spark.createDataFrame([(10, 1), (11, 2)], "folder_id long, header_id long")
    headers = spark.createDataFrame([(1, "ACME"), (2, "OTHER")], "header_id long, client_code string")
    clients = spark.createDataFrame([(8, "ACME"), (7, "ACME"), (6, "acme")], "client_id long, display_name string")
    loads = spark.createDataFrame([(1, 7, "COMPLETE", NOW)], "load_id long, client_id long, status string, loaded_at timestamp")
    uploads = spark.createDataFrame([(i, f"stage://s/f{i}.txt", "ARCHIVED" if i < 6 else S.FAILED) for i in (1, 2, 3, 5, 6)],
                                    "detail_id long, stage_path string, outcome string")
    before = steps.IntakeTables(None, headers, folders, details, None)
    run = steps.StepRun(spark, f"{tmp_path}/loads")
    after, new = steps.register_loads(uploads, before, clients, loads, run, NOW)
    assert [(r.source_file_hash, r.detail_id, r.client_id, r.source_file_name, r.status) for r in new.collect()] == [
        ("AA", 1, 7, "f1.txt", S.PENDING)]
    assert after.count() == 2
    assert [r.detail_id for r in run.part("unconfigured", lambda: None).collect()] == [5]
    again, none = steps.register_loads(uploads, before, clients, after, steps.StepRun(spark, f"{tmp_path}/again"), NOW)
    assert none.count() == 0 and again.count() == 2
