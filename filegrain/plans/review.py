"""Review jobs: what a reviewer sees and the effect of their decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.operators import review as V
from filegrain.operators.register import hashed_id
from filegrain.sources import tables as T


class ReviewTables:
    def __init__(self, spark: SparkSession, tables_dir: str):
        def read(name):
            return T.read_table(spark, tables_dir, name)

        self.details = read(T.DETAILS)
        self.folders = read(T.FOLDERS)
        self.headers = read(T.HEADERS)
        self.clients = read(T.CLIENTS)
        self.loads = read(T.LANDING_LOADS)
        self.activity = read(T.ACTIVITY)
        self.decisions = read(T.DECISIONS)
        self.selections = read(T.SELECTIONS)

    def folder_info(self) -> DataFrame:
        return V.folder_clients(self.folders, self.headers, V.client_load_status(self.clients, self.loads))


def approval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, files by approval status plus auto-rejected files."""
    return V.approval_counts(ReviewTables(spark, tables_dir).details)


def review_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the four overlapping review flags."""
    return V.review_buckets(ReviewTables(spark, tables_dir).details)


def client_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured client name, whether it has a COMPLETE landing load."""
    t = ReviewTables(spark, tables_dir)
    return V.client_load_status(t.clients, t.loads)


def onboarding_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files visible to reviewers once clients not fully loaded are gated."""
    t = ReviewTables(spark, tables_dir)
    return V.onboarding_gate(t.details, t.folder_info()).select("detail_id", "folder_id", "gated")


def review_folder_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything a reviewer sees per active client month: ordered, gated files with their flags."""
    t = ReviewTables(spark, tables_dir)
    active_headers = t.headers.filter(F.col("active_flag") == "Y").select("header_id").distinct()
    active = t.folders.filter(F.col("active_flag") == "Y").join(active_headers, "header_id", "left_semi")
    info = V.folder_clients(active, t.headers, V.client_load_status(t.clients, t.loads))
    files = V.review_positions(t.details.join(info.select("folder_id", "loaded"), "folder_id"))
    shown = files.filter(F.col("loaded") | (F.col("position") == 1))
    return shown.select("folder_id", "detail_id", "position",
                        *[c.alias(n) for n, c in V.bucket_flags().items()])


def list_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active registered clients configured for onboarding, by client name."""
    t = ReviewTables(spark, tables_dir)
    return V.list_clients(t.headers, t.clients)


def list_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's active folders, newest month first."""
    t = ReviewTables(spark, tables_dir)
    return V.list_folders(t.folders, t.headers)


def list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each folder's files in review order."""
    return V.list_files(ReviewTables(spark, tables_dir).details)


def activity_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit events attached to folders, directly or through their file."""
    t = ReviewTables(spark, tables_dir)
    return V.activity_by_folder(t.activity, t.details)


def recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest 100 events of each folder's history."""
    t = ReviewTables(spark, tables_dir)
    return V.recent_activity(V.activity_by_folder(t.activity, t.details), 100)


def approve_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files changed by whole-folder approvals."""
    t = ReviewTables(spark, tables_dir)
    return V.approve_folders(t.details, t.decisions).select(
        "detail_id", "folder_id", "file_status", "approval_status", "approved_by", "approved_date")


def approve_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files changed by per-file approvals."""
    t = ReviewTables(spark, tables_dir)
    return V.approve_files(t.details, t.decisions).select(
        "detail_id", "file_status", "approval_status", "approved_by", "approved_date")


def reject_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files changed by whole-folder rejections."""
    t = ReviewTables(spark, tables_dir)
    return V.reject_folders(t.details, t.decisions).select(
        "detail_id", "file_status", "approval_status", "ingestion_status", "rejected_by", "rejection_reason")


def reject_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files changed by per-file rejections."""
    t = ReviewTables(spark, tables_dir)
    return V.reject_files(t.details, t.decisions).select(
        "detail_id", "file_status", "approval_status", "ingestion_status", "rejected_by", "rejection_reason")


def request_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with a reviewer's new name, approved for rename."""
    t = ReviewTables(spark, tables_dir)
    return V.request_renames(t.details, t.decisions).select(
        "detail_id", "current_file_name", "approval_status", "rename_status", "file_status", "renamed_by")


def refresh_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touched folders with recounted files, status and reviewer."""
    t = ReviewTables(spark, tables_dir)
    return V.refresh_folders(t.folders, t.details, t.decisions).drop("updated_date")


def refresh_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touched clients with recounted folders and files."""
    t = ReviewTables(spark, tables_dir)
    return V.refresh_headers(t.headers, t.folders, t.details, t.decisions)


def route_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer selections turned into folder or per-file decisions."""
    t = ReviewTables(spark, tables_dir)
    return V.route_selections(t.selections, t.details, t.folder_info())


def patch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole detail table with the newest rename request of each file patched in."""
    t = ReviewTables(spark, tables_dir)
    known = t.details.select("detail_id").distinct()
    renames = (V.distinct_decisions(t.decisions).filter(F.col("action") == "RENAME")
               .join(known, "detail_id", "left_semi")
               .groupBy("detail_id").agg(F.max_by(F.struct("new_name", "decided_by"), "seq").alias("c"))
               .select("detail_id", F.col("c.new_name").alias("current_file_name"),
                       F.col("c.decided_by").alias("updated_by")))
    return V.patch_records(t.details, renames, "detail_id", ["current_file_name", "updated_by"])


def review_events(decisions: DataFrame, folded: DataFrame, folders: DataFrame) -> DataFrame:
    """One audit event per decision that changed at least one file."""
    d = V.applied_decisions(decisions, folded)
    f = folders.select("folder_id", "header_id").dropDuplicates(["folder_id"])
    d = d.join(f, "folder_id", "left")
    whole = F.col("detail_id").isNull()
    reason = F.when(F.col("reason").isNull() | (F.col("reason") == ""), F.lit("N/A")).otherwise(F.col("reason"))
    kind = (F.when(F.col("action") == "APPROVE", F.lit(S.APPROVAL))
            .when(F.col("action") == "REJECT", F.lit(S.REJECTION))
            .otherwise(F.lit(S.RENAME_REQUEST)))
    message = (F.when((F.col("action") == "APPROVE") & whole, F.lit("Folder Approved"))
               .when(F.col("action") == "APPROVE", F.lit("File Approved"))
               .when((F.col("action") == "REJECT") & whole, F.lit("Folder Rejected"))
               .when(F.col("action") == "REJECT", F.concat(F.lit("File Rejected. Reason: "), reason))
               .otherwise(F.concat(F.lit("Rename Approved. New name: "),
                                   F.regexp_replace("new_name", r"(?U)^\s+|\s+$", ""))))
    return d.select(
        "seq", kind.alias("activity_type"), F.lit(S.SUCCESS).alias("activity_status"),
        message.alias("activity_message"), "header_id", "folder_id",
        F.when(~whole, F.col("detail_id")).alias("detail_id"),
        F.col("decided_by").alias("executed_by"), F.col("decided_at").alias("executed_time"),
        hashed_id(F.lit("review"), F.col("seq")).alias("activity_id"),
        F.lit(S.REVIEW_PROCESS).alias("process_name"))


def log_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review events that applying the decisions appends to the audit table."""
    t = ReviewTables(spark, tables_dir)
    folded = V.fold_decisions(t.details, t.decisions)
    return review_events(t.decisions, folded, t.folders).drop("process_name")


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over the stored tables, one view per table; the
# tests compare each job with its statement.

APPROVAL_COUNTS_SQL = """
SELECT folder_id,
       count(*) FILTER (WHERE approval_status = 'PENDING') AS pending,
       count(*) FILTER (WHERE approval_status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE approval_status = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE approval_status = 'RENAME_REQUIRED') AS rename_required,
       count(*) FILTER (WHERE file_status = 'AUTO_REJECTED') AS auto_rejected
FROM file_details
GROUP BY folder_id
"""

LIST_CLIENTS_SQL = """
SELECT h.header_id, h.client_code, h.client_name, h.source_system, c.client_id,
       CAST(row_number() OVER (ORDER BY h.client_name NULLS LAST, h.header_id, c.client_id) AS INTEGER)
           AS position
FROM client_headers h
JOIN client_config c ON h.client_code = c.display_name
WHERE h.active_flag = 'Y'
"""

CLIENT_LOAD_STATUS_SQL = """
SELECT n.display_name, coalesce(x.loads, 0) > 0 AS fully_loaded, coalesce(x.loads, 0) AS completed_loads
FROM (SELECT DISTINCT display_name FROM client_config) n
LEFT JOIN (SELECT c.display_name, count(*) AS loads
           FROM client_config c JOIN landing_loads l ON l.client_id = c.client_id
           WHERE l.status = 'COMPLETE'
           GROUP BY c.display_name) x
       ON x.display_name = n.display_name
"""

LIST_FOLDERS_SQL = """
SELECT f.header_id, f.folder_id, f.year_month, f.folder_status,
       CAST(row_number() OVER (PARTITION BY f.header_id ORDER BY f.year_month DESC, f.folder_id DESC) AS INTEGER)
           AS position
FROM month_folders f
WHERE f.active_flag = 'Y' AND f.header_id IN (SELECT header_id FROM client_headers)
"""

REVIEW_BUCKETS_SQL = """
SELECT detail_id,
       coalesce(approval_status = 'PENDING', false) AS pending,
       coalesce(approval_status = 'RENAME_REQUIRED', false) AS rename_required,
       coalesce(file_status = 'AUTO_REJECTED', false) AS auto_rejected,
       coalesce(approval_status IN ('APPROVED', 'REJECTED') AND file_status <> 'AUTO_REJECTED', false) AS done
FROM file_details
"""

LIST_FILES_SQL = """
SELECT folder_id, detail_id,
       CAST(row_number() OVER (PARTITION BY folder_id
                               ORDER BY approval_status NULLS LAST, original_file_name NULLS LAST, detail_id)
            AS INTEGER) AS position,
       original_file_name, current_file_name, file_extension, file_size_kb, file_status, approval_status,
       rename_status, validation_message, rejection_reason, current_path
FROM file_details
"""

ACTIVITY_BY_FOLDER_SQL = """
WITH events AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id) AS copy FROM audit_activity)
    WHERE copy = 1
), links AS (
    SELECT activity_id, folder_id FROM events WHERE folder_id IS NOT NULL AND folder_id <> 0
    UNION
    SELECT e.activity_id, d.folder_id
    FROM events e JOIN file_details d ON d.detail_id = e.detail_id
    WHERE e.detail_id <> 0 AND d.folder_id IS NOT NULL AND d.folder_id <> 0
)
SELECT l.folder_id, e.activity_id, e.activity_type, e.activity_message, d.original_file_name, e.executed_time
FROM links l
JOIN events e ON e.activity_id = l.activity_id
LEFT JOIN file_details d ON d.detail_id = e.detail_id AND e.detail_id <> 0
"""

RECENT_ACTIVITY_SQL = f"""
SELECT folder_id, activity_id, rank FROM (
    SELECT folder_id, activity_id,
           CAST(row_number() OVER (PARTITION BY folder_id ORDER BY executed_time DESC NULLS LAST, activity_id DESC)
                AS INTEGER) AS rank
    FROM ({ACTIVITY_BY_FOLDER_SQL}) a
) WHERE rank <= 100
"""

_DECISIONS = """
decisions AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM review_decisions) WHERE copy = 1
)"""

APPROVE_FILES_SQL = f"""
WITH {_DECISIONS}, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY seq DESC) AS newest
        FROM decisions WHERE action = 'APPROVE' AND detail_id IN (SELECT detail_id FROM file_details)
    ) WHERE newest = 1
)
SELECT f.detail_id, 'APPROVED' AS file_status, 'APPROVED' AS approval_status,
       d.decided_by AS approved_by, d.decided_at AS approved_date
FROM file_details f JOIN latest d ON d.detail_id = f.detail_id
WHERE f.file_status IS DISTINCT FROM 'AUTO_REJECTED'
"""

REJECT_FILES_SQL = f"""
WITH {_DECISIONS}, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY seq DESC) AS newest
        FROM decisions WHERE action = 'REJECT' AND detail_id IN (SELECT detail_id FROM file_details)
    ) WHERE newest = 1
)
SELECT f.detail_id, 'REJECTED' AS file_status, 'REJECTED' AS approval_status,
       'NOT_REQUIRED' AS ingestion_status, d.decided_by AS rejected_by,
       CASE WHEN d.reason IS NULL OR d.reason = '' THEN 'Rejected by SME' ELSE d.reason END AS rejection_reason
FROM file_details f JOIN latest d ON d.detail_id = f.detail_id
WHERE f.file_status IS DISTINCT FROM 'AUTO_REJECTED'
"""

APPROVE_FOLDERS_SQL = f"""
WITH {_DECISIONS}, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY seq DESC) AS newest
        FROM decisions WHERE action = 'APPROVE' AND detail_id IS NULL
    ) WHERE newest = 1
)
SELECT f.detail_id, f.folder_id, 'APPROVED' AS file_status, 'APPROVED' AS approval_status,
       d.decided_by AS approved_by, d.decided_at AS approved_date
FROM file_details f JOIN latest d ON d.folder_id = f.folder_id
WHERE f.file_status IS NULL OR f.file_status NOT IN ('APPROVED', 'REJECTED', 'AUTO_REJECTED')
"""

REJECT_FOLDERS_SQL = f"""
WITH {_DECISIONS}, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY seq DESC) AS newest
        FROM decisions WHERE action = 'REJECT' AND detail_id IS NULL
    ) WHERE newest = 1
)
SELECT f.detail_id, 'REJECTED' AS file_status, 'REJECTED' AS approval_status,
       'NOT_REQUIRED' AS ingestion_status, d.decided_by AS rejected_by,
       CASE WHEN d.reason IS NULL OR d.reason = '' THEN 'Bulk rejected by SME' ELSE d.reason END AS rejection_reason
FROM file_details f JOIN latest d ON d.folder_id = f.folder_id
WHERE f.file_status IS NULL OR f.file_status NOT IN ('APPROVED', 'REJECTED', 'AUTO_REJECTED')
"""

REQUEST_RENAMES_SQL = f"""
WITH {_DECISIONS}, named AS (
    SELECT *, trim(new_name) AS name FROM decisions
    WHERE action = 'RENAME' AND detail_id IN (SELECT detail_id FROM file_details)
      AND coalesce(trim(new_name), '') <> ''
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY seq DESC) AS newest FROM named)
    WHERE newest = 1
)
SELECT f.detail_id, d.name AS current_file_name, 'APPROVED' AS approval_status, 'READY' AS rename_status,
       f.file_status, d.decided_by AS renamed_by
FROM file_details f JOIN latest d ON d.detail_id = f.detail_id
"""

REFRESH_FOLDERS_SQL = f"""
WITH {_DECISIONS}, top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY seq DESC) AS newest
        FROM decisions WHERE folder_id IN (SELECT folder_id FROM month_folders)
    ) WHERE newest = 1
), counts AS (
    SELECT folder_id,
           count(*) FILTER (WHERE approval_status = 'APPROVED') AS approved,
           count(*) FILTER (WHERE approval_status = 'REJECTED') AS rejected
    FROM file_details GROUP BY folder_id
)
SELECT t.folder_id,
       CASE WHEN t.detail_id IS NULL AND t.action = 'APPROVE' THEN 'APPROVED'
            WHEN t.detail_id IS NULL AND t.action = 'REJECT' THEN 'REJECTED'
            ELSE 'IN_REVIEW' END AS folder_status,
       coalesce(c.approved, 0) AS approved_files, coalesce(c.rejected, 0) AS rejected_files,
       t.decided_by AS approved_by, t.decided_by AS updated_by
FROM top t LEFT JOIN counts c ON c.folder_id = t.folder_id
"""

REFRESH_HEADERS_SQL = f"""
WITH {_DECISIONS}, touched AS (
    SELECT m.header_id, arg_max(d.decided_by, d.seq) AS updated_by
    FROM decisions d JOIN month_folders m ON m.folder_id = d.folder_id
    GROUP BY m.header_id
), folders AS (
    SELECT header_id, count(*) AS n FROM month_folders WHERE active_flag = 'Y' GROUP BY header_id
), files AS (
    SELECT m.header_id, count(*) AS n FROM file_details f JOIN month_folders m ON m.folder_id = f.folder_id
    GROUP BY m.header_id
)
SELECT t.header_id, coalesce(fo.n, 0) AS total_folder_count, coalesce(fi.n, 0) AS total_file_count, t.updated_by
FROM touched t
LEFT JOIN folders fo ON fo.header_id = t.header_id
LEFT JOIN files fi ON fi.header_id = t.header_id
"""

_LOADED_FOLDERS = """
loaded_names AS (
    SELECT DISTINCT c.display_name FROM client_config c JOIN landing_loads l ON l.client_id = c.client_id
    WHERE l.status = 'COMPLETE'
), folder_clients AS (
    SELECT f.folder_id, coalesce(h.client_code IN (SELECT display_name FROM loaded_names), false) AS loaded
    FROM month_folders f JOIN client_headers h ON h.header_id = f.header_id
)"""

ONBOARDING_GATE_SQL = f"""
WITH {_LOADED_FOLDERS}, ranked AS (
    SELECT d.detail_id, d.folder_id, c.loaded,
           row_number() OVER (PARTITION BY d.folder_id
                              ORDER BY d.approval_status NULLS LAST, d.original_file_name NULLS LAST, d.detail_id)
               AS position
    FROM file_details d JOIN folder_clients c ON c.folder_id = d.folder_id
)
SELECT detail_id, folder_id, NOT loaded AS gated FROM ranked WHERE loaded OR position = 1
"""

ROUTE_SELECTIONS_SQL = f"""
WITH {_LOADED_FOLDERS}, selections AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM review_selections) WHERE copy = 1
), picked AS (
    SELECT DISTINCT seq, unnest(detail_ids) AS detail_id FROM selections
), pending AS (
    SELECT folder_id, detail_id FROM file_details WHERE approval_status = 'PENDING'
), pending_count AS (
    SELECT folder_id, count(DISTINCT detail_id) AS n FROM pending GROUP BY folder_id
), covered AS (
    SELECT s.seq, count(DISTINCT p.detail_id) AS n
    FROM selections s JOIN picked i ON i.seq = s.seq
    JOIN pending p ON p.folder_id = s.folder_id AND p.detail_id = i.detail_id
    GROUP BY s.seq
), whole AS (
    SELECT s.seq FROM selections s
    JOIN pending_count n ON n.folder_id = s.folder_id
    JOIN covered c ON c.seq = s.seq
    JOIN folder_clients f ON f.folder_id = s.folder_id
    WHERE s.action IN ('APPROVE', 'REJECT') AND n.n > 0 AND c.n = n.n AND f.loaded
)
SELECT seq, action, folder_id, CAST(NULL AS BIGINT) AS detail_id, new_name, reason, decided_by, decided_at
FROM selections WHERE seq IN (SELECT seq FROM whole)
UNION ALL
SELECT s.seq, s.action, s.folder_id, i.detail_id, s.new_name, s.reason, s.decided_by, s.decided_at
FROM selections s JOIN picked i ON i.seq = s.seq
WHERE s.seq NOT IN (SELECT seq FROM whole) AND i.detail_id IS NOT NULL
"""

REVIEW_FOLDER_VIEW_SQL = """
WITH loaded_names AS (
    SELECT DISTINCT c.display_name FROM client_config c JOIN landing_loads l ON l.client_id = c.client_id
    WHERE l.status = 'COMPLETE'
), folders AS (
    SELECT f.folder_id, coalesce(h.client_code IN (SELECT display_name FROM loaded_names), false) AS loaded
    FROM month_folders f JOIN client_headers h ON h.header_id = f.header_id
    WHERE f.active_flag = 'Y' AND h.active_flag = 'Y'
), ranked AS (
    SELECT d.*, f.loaded,
           CAST(row_number() OVER (PARTITION BY d.folder_id
                                   ORDER BY d.approval_status NULLS LAST, d.original_file_name NULLS LAST,
                                            d.detail_id) AS INTEGER) AS position
    FROM file_details d JOIN folders f ON f.folder_id = d.folder_id
)
SELECT folder_id, detail_id, position,
       coalesce(approval_status = 'PENDING', false) AS pending,
       coalesce(approval_status = 'RENAME_REQUIRED', false) AS rename_required,
       coalesce(file_status = 'AUTO_REJECTED', false) AS auto_rejected,
       coalesce(approval_status IN ('APPROVED', 'REJECTED') AND file_status <> 'AUTO_REJECTED', false) AS done
FROM ranked
WHERE loaded OR position = 1
"""

PATCH_RECORDS_SQL = f"""
WITH {_DECISIONS}, renames AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY seq DESC) AS newest
        FROM decisions WHERE action = 'RENAME' AND detail_id IN (SELECT detail_id FROM file_details)
    ) WHERE newest = 1
)
SELECT f.* REPLACE (
    CASE WHEN r.detail_id IS NOT NULL THEN r.new_name ELSE f.current_file_name END AS current_file_name,
    CASE WHEN r.detail_id IS NOT NULL THEN r.decided_by ELSE f.updated_by END AS updated_by)
FROM file_details f LEFT JOIN renames r ON r.detail_id = f.detail_id
"""
