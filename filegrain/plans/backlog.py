"""The intake backlog report over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filegrain.operators import backlog as B
from filegrain.sources import tables as T


def intake_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per client month and intake stage, from listing to upload."""
    def read(name):
        return T.read_table(spark, tables_dir, name)

    organized = T.organized_files(read(T.LISTING))
    return B.intake_backlog(read(T.DETAILS), read(T.FOLDERS), read(T.HEADERS), organized)


# The same result in plain SQL over the stored tables, one view per table.
INTAKE_BACKLOG_SQL = """
WITH registered AS (
    SELECT h.source_system, h.client_code, f.year_month,
           CASE WHEN d.file_status = 'ARCHIVED' OR d.ingestion_status = 'COMPLETED' THEN 'UPLOADED'
                WHEN d.ingestion_status = 'IN_PROGRESS' THEN 'UPLOADING'
                WHEN d.file_status = 'FAILED' OR d.ingestion_status = 'FAILED' THEN 'UPLOAD_FAILED'
                WHEN d.approval_status = 'REJECTED' OR d.file_status = 'REJECTED' THEN 'REJECTED'
                WHEN d.rename_status = 'READY' THEN 'AWAITING_RENAME'
                WHEN d.approval_status = 'RENAME_REQUIRED' THEN 'NEEDS_RENAME'
                WHEN d.approval_status = 'APPROVED' AND d.ingestion_status = 'NOT_STARTED' THEN 'READY_TO_UPLOAD'
                ELSE 'AWAITING_REVIEW' END AS stage,
           d.file_size_kb, d.last_modified
    FROM file_details d
    LEFT JOIN month_folders f ON f.folder_id = d.folder_id
    LEFT JOIN client_headers h ON h.header_id = f.header_id
), organized AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, mtime DESC) AS newest
        FROM share_listing WHERE regexp_matches(lower(root), '[/\\\\]organized[/\\\\]?$')
    ) WHERE newest = 1 AND len(dir_segs) = 3
), known AS (
    SELECT original_path AS path FROM file_details WHERE original_path IS NOT NULL
    UNION SELECT current_path FROM file_details WHERE current_path IS NOT NULL
), unregistered AS (
    SELECT dir_segs[1] AS source_system, replace(upper(trim(dir_segs[2])), ' ', '_') AS client_code,
           dir_segs[3] AS year_month, 'UNREGISTERED' AS stage,
           CAST(round_even(size_bytes / 1024, 2) AS DECIMAL(18, 2)) AS file_size_kb, mtime AS last_modified
    FROM organized WHERE path NOT IN (SELECT path FROM known)
)
SELECT source_system, client_code, year_month, stage, count(*) AS files,
       CAST(sum(file_size_kb) AS DECIMAL(20, 2)) AS total_kb,
       min(last_modified) AS oldest_modified, max(last_modified) AS newest_modified
FROM (SELECT * FROM registered UNION ALL SELECT * FROM unregistered)
GROUP BY source_system, client_code, year_month, stage
"""
