"""Review decisions folded in order, counts and routing on invented rows."""

import datetime as dt

import pytest

from filegrain import status as S
from filegrain.operators import review as V

DETAIL_SCHEMA = ("detail_id long, folder_id long, original_file_name string, current_file_name string, "
                 "file_status string, approval_status string, rename_status string, ingestion_status string, "
                 "rejection_reason string, approved_by string, approved_date timestamp, rejected_by string, "
                 "rejected_date timestamp, renamed_by string, renamed_date timestamp, updated_by string, "
                 "updated_date timestamp")
DECISION_SCHEMA = ("seq long, action string, folder_id long, detail_id long, new_name string, reason string, "
                   "decided_by string, decided_at timestamp")
T0 = dt.datetime(2026, 3, 1)


def detail(i, folder, name, fs, ap):
    return (i, folder, name, name, fs, ap, S.NOT_REQUIRED, S.NOT_STARTED) + (None,) * 9


@pytest.fixture()
def details(spark):
    rows = [detail(1, 10, "a_010226.txt", S.NEW, S.PENDING), detail(2, 10, "b_010226.txt", S.NEW, S.PENDING),
            detail(3, 10, "c_010226.txt", S.REJECTED, S.REJECTED),
            detail(4, 10, "d.txt", S.AUTO_REJECTED, S.RENAME_REQUIRED),
            detail(5, 11, "e_010226.txt", S.NEW, None)]
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def decisions(spark, rows):
    return spark.createDataFrame(rows, DECISION_SCHEMA)


def test_folder_approval_example(spark, details):
    dec = decisions(spark, [(1, "APPROVE", 10, None, None, None, "rev", T0)])
    changed = V.approve_folders(details, dec)
    assert sorted(r["detail_id"] for r in changed.collect()) == [1, 2]
    after = V.patch_records(details, changed.select("detail_id", "file_status", "approval_status"),
                            "detail_id", ["file_status", "approval_status"])
    counts = V.approval_counts(after).filter("folder_id = 10").first().asDict()
    assert counts == {"folder_id": 10, "pending": 0, "approved": 2, "rejected": 1,
                      "rename_required": 1, "auto_rejected": 1}
    folders = spark.createDataFrame([(10, 1, "Y")], "folder_id long, header_id long, active_flag string")
    refreshed = V.refresh_folders(folders, after, dec).first()
    assert (refreshed["folder_status"], refreshed["approved_files"], refreshed["rejected_files"]) == \
        (S.APPROVED, 2, 1)


def test_order_matters(spark, details):
    approve_then_reject = decisions(spark, [(1, "APPROVE", 10, 1, None, None, "a", T0),
                                            (2, "REJECT", 10, 1, None, "", "b", T0)])
    reject_then_approve = decisions(spark, [(1, "REJECT", 10, 1, None, None, "b", T0),
                                            (2, "APPROVE", 10, 1, None, None, "a", T0)])
    first = V.fold_decisions(details, approve_then_reject).first()
    second = V.fold_decisions(details, reject_then_approve).first()
    assert (first["file_status"], first["rejection_reason"]) == (S.REJECTED, S.DEFAULT_FILE_REJECT_REASON)
    assert second["file_status"] == S.APPROVED


def test_folder_decisions_spare_decided_files(spark, details):
    dec = decisions(spark, [(5, "REJECT", 10, None, None, "  ", "r", T0), (5, "REJECT", 10, None, None, "  ", "r", T0)])
    got = {r["detail_id"]: r for r in V.fold_decisions(details, dec).filter("changed").collect()}
    assert sorted(got) == [1, 2]
    assert got[1]["rejection_reason"] == "  " and got[1]["ingestion_status"] == S.NOT_REQUIRED


def test_rename_has_no_guard_and_skips_blank(spark, details):
    dec = decisions(spark, [(1, "RENAME", 10, 4, "  new_010226.txt ", None, "r", T0),
                            (2, "RENAME", 10, 1, "   ", None, "r", T0)])
    got = {r["detail_id"]: r for r in V.fold_decisions(details, dec).filter("changed").collect()}
    assert list(got) == [4]
    assert (got[4]["current_file_name"], got[4]["approval_status"], got[4]["rename_status"],
            got[4]["file_status"]) == ("new_010226.txt", S.APPROVED, S.READY, S.AUTO_REJECTED)


def test_auto_rejected_file_cannot_be_rejected(spark, details):
    dec = decisions(spark, [(1, "REJECT", 10, 4, None, None, "r", T0)])
    assert V.reject_files(details, dec).count() == 0


def test_review_buckets_overlap(spark, details):
    got = {r["detail_id"]: r for r in V.review_buckets(details).collect()}
    assert got[4]["rename_required"] and got[4]["auto_rejected"] and not got[4]["done"]
    assert got[3]["done"] and not got[5]["pending"]


def test_route_selections(spark, details):
    folders = spark.createDataFrame([(10, 1), (11, 2)], "folder_id long, header_id long")
    headers = spark.createDataFrame([(1, "LOADED"), (2, "NOT_LOADED")], "header_id long, client_code string")
    status = spark.createDataFrame([("LOADED", True, 1)], "display_name string, fully_loaded boolean, completed_loads long")
    info = V.folder_clients(folders, headers, status)
    sel = spark.createDataFrame([
        (1, "APPROVE", 10, [1, 2, 2], None, None, "r", T0),
        (2, "APPROVE", 10, [1], None, None, "r", T0),
        (3, "RENAME", 10, [1, 2], "x.txt", None, "r", T0),
    ], "seq long, action string, folder_id long, detail_ids array<long>, new_name string, reason string, "
       "decided_by string, decided_at timestamp")
    got = sorted((r["seq"], r["detail_id"]) for r in V.route_selections(sel, details, info).collect())
    assert got == [(1, None), (2, 1), (3, 1), (3, 2)]


def test_activity_by_folder(spark):
    details = spark.createDataFrame([(7, 10, "f.txt")], "detail_id long, folder_id long, original_file_name string")
    act = spark.createDataFrame([
        (1, 0, 0, 7, "UPLOAD", "Upload completed", T0),
        (1, 0, 0, 7, "UPLOAD", "Upload completed", T0),
        (2, 3, None, None, "HEADER", "Header Registered", T0),
        (3, 3, 11, 7, "APPROVAL", "File Approved", T0),
    ], "activity_id long, header_id long, folder_id long, detail_id long, activity_type string, "
       "activity_message string, executed_time timestamp")
    got = sorted((r["folder_id"], r["activity_id"], r["original_file_name"])
                 for r in V.activity_by_folder(act, details).collect())
    assert got == [(10, 1, "f.txt"), (10, 3, "f.txt"), (11, 3, "f.txt")]
