"""Registration of the organized area: clients, client-months and files.

A pass discovers system/client/month folders under the organized root, gets
or creates their header and folder rows, validates files whose content hash
is new, appends their detail rows and sends invalid ones to quarantine. The
plan (:func:`registration_plan`) is pure; ``steps.run_registration`` moves the
invalid files and adds the new rows and events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.functions import dates
from filegrain.functions.paths import archive_path, content_hash, quarantine_path, zone_error
from filegrain.operators import register as R
from filegrain.plans.normalize import run_time
from filegrain.rules import Rules
from filegrain.session import materialize
from filegrain.sources import tables as T


def organized_hashed(listing: DataFrame) -> DataFrame:
    """Newest row per organized path with its content hash (bytes hashed in the
    scan stage). A listing may carry a known ``sha256`` beside or in place of the bytes."""
    digests = {"content": content_hash("content"), "sha256": F.upper("sha256")}
    digest = F.coalesce(*[value for name, value in digests.items() if name in listing.columns])
    rows = T.organized_rows(listing).select(*T.LISTING_COLUMNS, digest.isNotNull().alias("readable"), digest.alias("sha256"))
    return T.latest_per_path(rows)


def discovered_files(listing: DataFrame) -> DataFrame:
    return R.scan_organized(organized_hashed(listing))


def active_folder_files(discovered: DataFrame, folders: DataFrame, headers: DataFrame) -> DataFrame:
    """Discovered files whose folder is an active folder row of an active header
    (matched on folder hash; the lowest folder id when several match)."""
    identity = R.with_folder_identity(discovered).select("folder_path", "folder_hash")
    active_headers = headers.filter(F.col("active_flag") == "Y").select("header_id").distinct()
    active = (folders.filter(F.col("active_flag") == "Y").join(active_headers, "header_id", "left_semi")
              .groupBy("folder_hash").agg(F.min("folder_id").alias("folder_id")))
    folder_ids = identity.join(active, "folder_hash")
    return discovered.join(folder_ids.select("folder_path", "folder_id"), "folder_path")


def registration_plan(listing: DataFrame, headers: DataFrame, folders: DataFrame,
                      details: DataFrame, rules: Rules, now: dt.datetime) -> dict[str, DataFrame]:
    """The full plan of one registration pass.

    Returns ``files`` (every discovered file with folder ids and its outcome),
    ``headers`` and ``folders`` (get-or-create results) and ``details`` (new
    detail rows with ids, after auto-reject).
    """
    discovered = materialize(discovered_files(listing))
    identity = R.with_folder_identity(discovered)
    header_ids = R.register_headers(identity, headers, now)
    folder_ids = materialize(R.register_folders(identity, header_ids, folders, now))
    files = discovered.join(folder_ids.select("folder_path", "folder_id", "header_id"), "folder_path")
    files = files.withColumn("file_hash", F.col("sha256"))
    # Known content is left out first, so that only new files are validated.
    fresh = materialize(R.new_details(files.filter(F.col("readable") & F.col("file_hash").isNotNull()), details))
    candidates = R.auto_reject(R.build_details(fresh, rules))
    new_rows = materialize(R.register_details(candidates, details, now))
    outcome = (files.select("path", "folder_path", "folder_id", "header_id", "file_name", "readable")
               .join(new_rows.select("path", "detail_id", "validation_message", "file_status",
                                     "approval_status"), "path", "left"))
    result = (F.when(~F.col("readable"), F.lit("FAILED"))
              .when(F.col("detail_id").isNull(), F.lit("DUPLICATE"))
              .when(F.col("validation_message") == S.MSG_VALID, F.lit("REGISTERED"))
              .otherwise(F.lit("AUTO_REJECTED")))
    outcome = outcome.withColumn("result", result)
    return {"files": outcome, "headers": header_ids, "folders": folder_ids, "details": new_rows}


def folder_summary(files: DataFrame) -> DataFrame:
    """Per discovered folder: total, registered, auto_rejected, quarantined,
    failed and duplicate files of the pass. ``files`` has ``result`` and ``quarantined``."""
    r = F.col("result")
    return files.groupBy("folder_path").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(r == "REGISTERED").cast("long").alias("registered"),
        F.count_if(r == "AUTO_REJECTED").cast("long").alias("auto_rejected"),
        F.count_if("quarantined").cast("long").alias("quarantined"),
        F.count_if(r == "FAILED").cast("long").alias("failed"),
        F.count_if(r == "DUPLICATE").cast("long").alias("duplicate"))


# ---------------------------------------------------------------- jobs over stored tables

class ControlTables:
    """The control tables and listing of a tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.listing = T.read_table(spark, tables_dir, T.LISTING)
        self.headers = T.read_table(spark, tables_dir, T.HEADERS)
        self.folders = T.read_table(spark, tables_dir, T.FOLDERS)
        self.details = T.read_table(spark, tables_dir, T.DETAILS)
        self.activity = T.read_table(spark, tables_dir, T.ACTIVITY)
        self._now = None

    @property
    def now(self) -> dt.datetime:
        if self._now is None:
            self._now = run_time(self.listing)
        return self._now


def scan_organized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files directly inside the client-month folders of the organized area."""
    listing = T.read_table(spark, tables_dir, T.LISTING)
    return R.scan_organized(T.organized_files(listing)).select(
        "path", "system", "client", "month", "folder_path", "parent_path", "file_name", "size_bytes")


def with_folder_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each discovered organized folder with client code, parent folder and path hash."""
    listing = T.read_table(spark, tables_dir, T.LISTING)
    return R.with_folder_identity(R.scan_organized(T.organized_files(listing)))


def build_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of the files in active registered folders."""
    t = ControlTables(spark, tables_dir)
    files = active_folder_files(discovered_files(t.listing), t.folders, t.headers)
    files = files.withColumn("file_hash", F.col("sha256"))
    return R.build_details(files, Rules()).select(
        "path", "folder_id", "file_hash", "original_file_name", "file_type", "file_extension",
        "file_size_kb", "valid_date_flag", "validation_message", "file_status", "approval_status",
        "rename_status", "ingestion_status")


def auto_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows with invalid files marked auto-rejected and pointed at quarantine."""
    t = ControlTables(spark, tables_dir)
    files = active_folder_files(discovered_files(t.listing), t.folders, t.headers)
    files = files.withColumn("file_hash", F.col("sha256"))
    return R.auto_reject(R.build_details(files, Rules())).select(
        "path", "file_status", "approval_status", "auto_reject_flag", "rename_required_flag",
        "current_path", "quarantine_path")


def register_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header id of each discovered client folder, existing or new."""
    t = ControlTables(spark, tables_dir)
    identity = R.with_folder_identity(R.scan_organized(T.organized_files(t.listing)))
    return R.register_headers(identity, t.headers, t.now).select(
        "client_code", "source_system", "root_folder", "header_id", "created")


def register_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder id of each discovered client-month folder, existing or new."""
    t = ControlTables(spark, tables_dir)
    identity = R.with_folder_identity(R.scan_organized(T.organized_files(t.listing)))
    header_ids = R.register_headers(identity, t.headers, t.now)
    return R.register_folders(identity, header_ids, t.folders, t.now).select(
        "folder_path", "header_id", "folder_hash", "folder_id", "created", "year_month")


def register_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New detail rows for files in active folders whose content hash is new."""
    t = ControlTables(spark, tables_dir)
    files = active_folder_files(discovered_files(t.listing), t.folders, t.headers)
    files = files.filter(F.col("readable")).withColumn("file_hash", F.col("sha256"))
    candidates = R.auto_reject(R.build_details(files, Rules()))
    return R.register_details(candidates, t.details, t.now).select(
        "path", "file_hash", "detail_id", "folder_id", "file_status")


def folder_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder counts of one registration pass."""
    t = ControlTables(spark, tables_dir)
    plan = registration_plan(t.listing, t.headers, t.folders, t.details, Rules(), t.now)
    planned = plan["files"].withColumn("quarantined", F.col("result") == "AUTO_REJECTED")
    return folder_summary(planned)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored row count of each control table."""
    t = ControlTables(spark, tables_dir)
    return R.table_counts(t.headers, t.folders, t.details, t.activity)


def with_zone_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail's original path re-rooted under quarantine and archive."""
    details = T.read_table(spark, tables_dir, T.DETAILS)
    p = F.col("original_path")
    return details.select("detail_id", quarantine_path(p).alias("quarantine_target"),
                          archive_path(p).alias("archive_target"), zone_error(p).alias("error"))


def with_date_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail with the substring proving its original name carries a date."""
    details = T.read_table(spark, tables_dir, T.DETAILS)
    return details.select("detail_id", dates.date_pattern("original_file_name").alias("date_pattern"))


# The same result in plain SQL over the stored tables, one view per table.
TABLE_COUNTS_SQL = """
SELECT 'HEADERS' AS table_name, count(*) AS row_count FROM client_headers
UNION ALL SELECT 'FOLDERS', count(*) FROM month_folders
UNION ALL SELECT 'DETAILS', count(*) FROM file_details
UNION ALL SELECT 'ACTIVITY', count(*) FROM audit_activity
"""

SCAN_ORGANIZED_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, mtime DESC) AS newest
        FROM share_listing WHERE regexp_matches(lower(root), '[/\\\\]organized[/\\\\]?$')
    ) WHERE newest = 1 AND len(dir_segs) = 3
)
SELECT path, dir_segs[1] AS system, dir_segs[2] AS client, dir_segs[3] AS month,
       rtrim(root, '/\\\\') || '/' || dir_segs[1] || '/' || dir_segs[2] || '/' || dir_segs[3] AS folder_path,
       rtrim(root, '/\\\\') || '/' || dir_segs[1] AS parent_path, file_name, size_bytes
FROM latest
"""

WITH_FOLDER_IDENTITY_SQL = f"""
SELECT DISTINCT folder_path, replace(upper(trim(client)), ' ', '_') AS client_code, system AS source_system,
       parent_path AS root_folder, month AS year_month, lower(sha256(upper(trim(folder_path)))) AS folder_hash
FROM ({SCAN_ORGANIZED_SQL}) s
"""

WITH_ZONE_PATHS_SQL = """
WITH rooted AS (
    SELECT detail_id, original_path,
           regexp_extract(original_path, '(?i)^(.*?[/\\\\]organized)([/\\\\]|$)', 1) AS root
    FROM file_details
)
SELECT detail_id,
       CASE WHEN root <> '' THEN left(root, length(root) - 9) || 'quarantine' || substr(original_path, length(root) + 1)
            END AS quarantine_target,
       CASE WHEN root <> '' THEN left(root, length(root) - 9) || 'archive' || substr(original_path, length(root) + 1)
            END AS archive_target,
       CASE WHEN root IS NULL OR root = '' THEN 'Path outside organized root' END AS error
FROM rooted
"""
