"""The intake backlog report on a small invented set of control rows."""

import datetime as dt
from decimal import Decimal

from filegrain.operators import backlog as B

DETAIL = ("detail_id long, folder_id long, original_path string, current_path string, file_size_kb decimal(18,2), "
          "last_modified timestamp, file_status string, approval_status string, rename_status string, "
          "ingestion_status string")


def test_stages_and_unregistered(spark):
    t = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = [
        (1, 10, "/o/organized/S1/Acme Co/2026_01/a.txt", "/o/archive/a.txt", 1, t, "ARCHIVED", "APPROVED", "NOT_REQUIRED", "COMPLETED"),
        (2, 10, "/o/organized/S1/Acme Co/2026_01/b.txt", "/o/organized/S1/Acme Co/2026_01/b.txt", 2, t, "FAILED", "APPROVED", "NOT_REQUIRED", "FAILED"),
        (3, 10, "/o/organized/S1/Acme Co/2026_01/c.txt", "/o/organized/S1/Acme Co/2026_01/c.txt", 3, t, "REJECTED", "REJECTED", "NOT_REQUIRED", "NOT_REQUIRED"),
        (4, 10, "/o/organized/S1/Acme Co/2026_01/d.txt", "/o/quarantine/d.txt", 4, t, "AUTO_REJECTED", "APPROVED", "READY", "NOT_STARTED"),
        (5, 10, "/o/organized/S1/Acme Co/2026_01/e.txt", "/o/quarantine/e.txt", 5, t, "AUTO_REJECTED", "RENAME_REQUIRED", "NOT_REQUIRED", "NOT_STARTED"),
        (6, 10, "/o/organized/S1/Acme Co/2026_01/f.txt", "/o/organized/S1/Acme Co/2026_01/f.txt", 6, t, "APPROVED", "APPROVED", "NOT_REQUIRED", "NOT_STARTED"),
        (7, 10, "/o/organized/S1/Acme Co/2026_01/g.txt", "/o/organized/S1/Acme Co/2026_01/g.txt", 7, t, "NEW", "PENDING", "NOT_REQUIRED", "NOT_STARTED"),
        (8, 10, "/o/organized/S1/Acme Co/2026_01/h.txt", "/o/organized/S1/Acme Co/2026_01/h.txt", 8, t, "NEW", None, "NOT_REQUIRED", "NOT_STARTED"),
        (9, 99, "/o/organized/S1/Lost/2026_01/i.txt", "/o/organized/S1/Lost/2026_01/i.txt", 9, t, "NEW", "PENDING", "NOT_REQUIRED", "NOT_STARTED"),
        (10, 10, "/o/organized/S1/Acme Co/2026_01/j.txt", "/o/organized/S1/Acme Co/2026_01/j.txt", 10, t, "APPROVED", "APPROVED", "NOT_REQUIRED", "IN_PROGRESS"),
    ]
    rows = [r[:4] + (Decimal(r[4]),) + r[5:] for r in rows]
    details = spark.createDataFrame(rows, DETAIL)
    folders = spark.createDataFrame([(10, 1, "2026_01")], "folder_id long, header_id long, year_month string")
    headers = spark.createDataFrame([(1, "ACME_CO", "S1")], "header_id long, client_code string, source_system string")
    listed = ["a.txt", "b.txt", "new1.txt", "new2.txt"]
    organized = spark.createDataFrame(
        [(f"/o/organized/S1/Acme Co/2026_01/{n}", "/o/organized", ["S1", "Acme Co", "2026_01"], n, 2048, t)
         for n in listed] + [("/o/organized/S1/deep/x/y/z.txt", "/o/organized", ["S1", "deep", "x", "y"], "z.txt", 5, t)],
        "path string, root string, dir_segs array<string>, file_name string, size_bytes long, mtime timestamp")
    got = {(r.client_code, r.stage): (r.files, float(r.total_kb))
           for r in B.intake_backlog(details, folders, headers, organized).collect()}
    assert got == {
        ("ACME_CO", "UPLOADED"): (1, 1.0), ("ACME_CO", "UPLOAD_FAILED"): (1, 2.0),
        ("ACME_CO", "REJECTED"): (1, 3.0), ("ACME_CO", "AWAITING_RENAME"): (1, 4.0),
        ("ACME_CO", "NEEDS_RENAME"): (1, 5.0), ("ACME_CO", "READY_TO_UPLOAD"): (1, 6.0),
        ("ACME_CO", "AWAITING_REVIEW"): (2, 15.0), (None, "AWAITING_REVIEW"): (1, 9.0),
        ("ACME_CO", "UNREGISTERED"): (2, 4.0), ("ACME_CO", "UPLOADING"): (1, 10.0),
    }
