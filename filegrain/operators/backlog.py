"""Where the files of each client month stand in the intake.

Every registered file is in exactly one stage, the first that applies:
uploaded, uploading, upload failed, rejected, awaiting rename (approved for rename, not
yet moved back), needs rename (auto-rejected, waiting for a reviewer), ready
to upload, else awaiting review. Files lying in the organized area with no
detail row yet are unregistered. The report is one aggregate, so a client
holding a third of all files is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.functions.paths import client_code
from filegrain.operators.register import scan_organized

UNREGISTERED = "UNREGISTERED"
AWAITING_REVIEW = "AWAITING_REVIEW"
NEEDS_RENAME = "NEEDS_RENAME"
AWAITING_RENAME = "AWAITING_RENAME"
READY_TO_UPLOAD = "READY_TO_UPLOAD"
REJECTED = "REJECTED"
UPLOAD_FAILED = "UPLOAD_FAILED"
UPLOADED = "UPLOADED"
UPLOADING = "UPLOADING"


def stage() -> Column:
    """The intake stage of a detail row, from its four statuses."""
    fs, ap = F.col("file_status"), F.col("approval_status")
    rn, ing = F.col("rename_status"), F.col("ingestion_status")
    return (F.when((fs == S.ARCHIVED) | (ing == S.COMPLETED), F.lit(UPLOADED))
            .when(ing == S.IN_PROGRESS, F.lit(UPLOADING))
            .when((fs == S.FAILED) | (ing == S.FAILED), F.lit(UPLOAD_FAILED))
            .when((ap == S.REJECTED) | (fs == S.REJECTED), F.lit(REJECTED))
            .when(rn == S.READY, F.lit(AWAITING_RENAME))
            .when(ap == S.RENAME_REQUIRED, F.lit(NEEDS_RENAME))
            .when((ap == S.APPROVED) & (ing == S.NOT_STARTED), F.lit(READY_TO_UPLOAD))
            .otherwise(F.lit(AWAITING_REVIEW)))


def intake_backlog(details: DataFrame, folders: DataFrame, headers: DataFrame,
                   organized: DataFrame) -> DataFrame:
    """Per source system, client code, month and stage: files, their size in KB
    and the oldest and newest write time.

    ``organized`` has one row per path of the organized area (root, dir_segs,
    file_name, size_bytes, mtime). Details whose folder or header is missing
    keep null labels rather than disappearing.
    """
    f = folders.select("folder_id", "header_id", "year_month").dropDuplicates(["folder_id"])
    h = headers.select("header_id", "client_code", "source_system").dropDuplicates(["header_id"])
    registered = (details.join(f, "folder_id", "left").join(h, "header_id", "left")
                  .select("source_system", "client_code", "year_month", stage().alias("stage"),
                          "file_size_kb", "last_modified"))
    known = (details.select(F.col("original_path").alias("path"))
             .unionByName(details.select(F.col("current_path").alias("path"))))
    loose = scan_organized(organized).join(known, "path", "left_anti")
    kb = F.bround(F.col("size_bytes").cast("decimal(20,0)") / F.lit(1024), 2).cast("decimal(18,2)")
    unregistered = loose.select(F.col("system").alias("source_system"), client_code("client").alias("client_code"),
                                F.col("month").alias("year_month"), F.lit(UNREGISTERED).alias("stage"),
                                kb.alias("file_size_kb"), F.col("mtime").alias("last_modified"))
    return (registered.unionByName(unregistered)
            .groupBy("source_system", "client_code", "year_month", "stage")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("file_size_kb").cast("decimal(20,2)").alias("total_kb"),
                 F.min("last_modified").alias("oldest_modified"), F.max("last_modified").alias("newest_modified")))
