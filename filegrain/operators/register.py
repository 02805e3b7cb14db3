"""Registration of the organized area into the control tables.

Get-or-create is an anti-join against the active rows of a table followed by
a union; nothing is looked up row by row. New ids come from a hash of the
natural key and the run time: stable when a run is replayed, free of any
global sort, and checked against the ids already in use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.functions import dates
from filegrain.functions.names import extension
from filegrain.functions.paths import client_code, folder_hash, quarantine_path
from filegrain.rules import Rules

ID_HEX_DIGITS = 15


def hashed_id(*parts) -> Column:
    """A positive 60-bit id from the SHA-256 of the delimited parts."""
    key = F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    return F.conv(F.substring(F.sha2(key, 256), 1, ID_HEX_DIGITS), 16, 10).cast("long")


def assign_new_ids(new_rows: DataFrame, id_col: str, key_cols: list[str], used_ids: DataFrame,
                   run_time: dt.datetime) -> DataFrame:
    """Adds ``id_col`` to rows that need a new id.

    The id hashes the key and the run time. A clash with an id in use, or between
    two new rows, moves the row to a second hash with a different salt.
    """
    stamp = F.lit(run_time.isoformat())
    first = new_rows.withColumn(id_col, hashed_id(stamp, *[F.col(c) for c in key_cols]))
    used = used_ids.select(F.col(id_col).alias("_used")).distinct()
    counts = first.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    flagged = (first.join(counts, id_col, "left")
               .join(used, F.col(id_col) == F.col("_used"), "left"))
    clash = F.col("_used").isNotNull() | (F.col("_n") > 1)
    second = hashed_id(stamp, F.lit("retry"), *[F.col(c) for c in key_cols])
    return flagged.withColumn(id_col, F.when(clash, second).otherwise(F.col(id_col))).drop("_used", "_n")


# ---------------------------------------------------------------- discovery

def scan_organized(organized: DataFrame) -> DataFrame:
    """Files directly inside system/client/month folders of an organized root.

    ``organized`` has one row per organized path (root, dir_segs, file_name...).
    Other depths are ignored.
    """
    segs = F.col("dir_segs")
    root = F.regexp_replace(F.col("root"), r"[/\\]+$", "")
    kept = organized.filter(F.size(segs) == 3)
    return kept.select(
        "path",
        F.get(segs, 0).alias("system"), F.get(segs, 1).alias("client"), F.get(segs, 2).alias("month"),
        F.concat_ws("/", root, F.get(segs, 0), F.get(segs, 1), F.get(segs, 2)).alias("folder_path"),
        F.concat_ws("/", root, F.get(segs, 0)).alias("parent_path"),
        "file_name", "size_bytes", *[c for c in ("mtime", "content", "sha256", "readable")
                                     if c in organized.columns])


def with_folder_identity(discovered: DataFrame) -> DataFrame:
    """One row per discovered folder with client_code, source_system,
    root_folder (the parent of the client folder), year_month and folder_hash."""
    return (discovered.select("folder_path", "client", "system", "parent_path", "month")
            .dropDuplicates(["folder_path"])
            .select("folder_path",
                    client_code("client").alias("client_code"),
                    F.col("system").alias("source_system"),
                    F.col("parent_path").alias("root_folder"),
                    F.col("month").alias("year_month"),
                    folder_hash("folder_path").alias("folder_hash")))


# ---------------------------------------------------------------- validation

def validation(files: DataFrame, rules: Rules, listed: Column | None = None) -> DataFrame:
    """Adds ``validation_message``, ``is_valid`` and ``date_pattern``.

    First failure wins: not listed, empty, unsupported extension (lower-cased,
    not on the data extension list), no date pattern. ``date_pattern`` is ""
    when the name has none and null when an earlier check failed.
    """
    present = listed if listed is not None else F.lit(True)
    exts = [e for e in rules.data_extensions]
    pattern = dates.date_pattern("file_name")
    message = (F.when(~present, F.lit(S.MSG_NOT_FOUND))
               .when(F.col("size_bytes") <= 0, F.lit(S.MSG_EMPTY))
               .when(~F.lower(extension("file_name")).isin(exts), F.lit(S.MSG_EXTENSION))
               .when(pattern.isNull(), F.lit(S.MSG_NO_DATE))
               .otherwise(F.lit(S.MSG_VALID)))
    out = files.withColumn("validation_message", message)
    date_pattern = (F.when(F.col("validation_message") == S.MSG_VALID, pattern)
                    .when(F.col("validation_message") == S.MSG_NO_DATE, F.lit("")))
    return out.withColumns({"is_valid": F.col("validation_message") == S.MSG_VALID,
                            "date_pattern": date_pattern})


def build_details(files: DataFrame, rules: Rules) -> DataFrame:
    """Detail rows of organized files (``files`` carries folder_id and file_hash).

    Both names are the file name and both paths the path; the extension keeps
    its case; the size is KB rounded half to even; statuses start at
    NEW / PENDING / NOT_REQUIRED / NOT_STARTED.
    """
    v = validation(files, rules)
    ext = extension("file_name")
    kb = F.bround(F.col("size_bytes").cast("decimal(38,6)") / F.lit(1024), 2).cast("decimal(18,2)")
    return v.select(
        "path", "folder_id", "file_hash",
        F.col("file_name").alias("original_file_name"),
        F.col("file_name").alias("current_file_name"),
        F.upper(F.regexp_replace(ext, r"^\.", "")).alias("file_type"),
        ext.alias("file_extension"),
        kb.alias("file_size_kb"),
        F.col("mtime").alias("last_modified"),
        F.lit(0).cast("long").alias("row_count"),
        F.col("path").alias("original_path"),
        F.col("path").alias("current_path"),
        F.lit("").alias("quarantine_path"), F.lit("").alias("stage_path"), F.lit("").alias("archive_path"),
        "date_pattern",
        F.when(F.col("is_valid"), F.lit("Y")).otherwise(F.lit("N")).alias("valid_date_flag"),
        "validation_message",
        F.lit("").alias("error_message"),
        F.lit(S.NEW).alias("file_status"), F.lit(S.PENDING).alias("approval_status"),
        F.lit(S.NOT_REQUIRED).alias("rename_status"), F.lit(S.NOT_STARTED).alias("ingestion_status"),
        F.lit("N").alias("auto_reject_flag"), F.lit("N").alias("rename_required_flag"))


def auto_reject(details: DataFrame) -> DataFrame:
    """Invalid rows become AUTO_REJECTED / RENAME_REQUIRED with both flags Y and
    their current and quarantine paths pointing at quarantine."""
    bad = F.col("validation_message") != S.MSG_VALID
    target = quarantine_path("original_path")
    return details.withColumns({
        "file_status": F.when(bad, F.lit(S.AUTO_REJECTED)).otherwise(F.col("file_status")),
        "approval_status": F.when(bad, F.lit(S.RENAME_REQUIRED)).otherwise(F.col("approval_status")),
        "auto_reject_flag": F.when(bad, F.lit("Y")).otherwise(F.col("auto_reject_flag")),
        "rename_required_flag": F.when(bad, F.lit("Y")).otherwise(F.col("rename_required_flag")),
        "quarantine_path": F.when(bad, target).otherwise(F.col("quarantine_path")),
        "current_path": F.when(bad, target).otherwise(F.col("current_path")),
    })


# ---------------------------------------------------------------- get or create

def register_headers(discovered: DataFrame, headers: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per discovered (client_code, source_system, root_folder): the lowest
    active header id with that key, or a new unused id (``created``)."""
    key = ["client_code", "source_system", "root_folder"]
    wanted = discovered.select(*key).distinct()
    existing = (headers.filter(F.col("active_flag") == "Y").groupBy(*key)
                .agg(F.min("header_id").alias("header_id")))
    found = wanted.join(existing, key, "left")
    old = found.filter(F.col("header_id").isNotNull()).withColumn("created", F.lit(False))
    new = found.filter(F.col("header_id").isNull()).drop("header_id")
    new = assign_new_ids(new, "header_id", key, headers.select("header_id"), run_time)
    return old.unionByName(new.withColumn("created", F.lit(True)))


def register_folders(identity: DataFrame, header_ids: DataFrame, folders: DataFrame,
                     run_time: dt.datetime) -> DataFrame:
    """Per discovered folder: the lowest active folder id with its (header_id,
    folder_hash), or a new unused id (``created``); year_month is the folder name."""
    key = ["client_code", "source_system", "root_folder"]
    wanted = identity.join(header_ids.select(*key, "header_id"), key)
    existing = (folders.filter(F.col("active_flag") == "Y").groupBy("header_id", "folder_hash")
                .agg(F.min("folder_id").alias("folder_id")))
    found = wanted.join(existing, ["header_id", "folder_hash"], "left")
    old = found.filter(F.col("folder_id").isNotNull()).withColumn("created", F.lit(False))
    new = found.filter(F.col("folder_id").isNull()).drop("folder_id")
    new = assign_new_ids(new, "folder_id", ["header_id", "folder_hash"], folders.select("folder_id"),
                         run_time)
    out = old.unionByName(new.withColumn("created", F.lit(True)))
    return out.select("folder_path", "header_id", "folder_hash", "folder_id", "created", "year_month",
                      "client_code", "source_system", "root_folder")


def new_details(candidates: DataFrame, details: DataFrame) -> DataFrame:
    """Candidates whose hash (ignoring case) is in no detail row, one per hash (lowest path)."""
    known = details.select(F.upper("file_hash").alias("_h")).distinct()
    fresh = candidates.withColumn("_h", F.upper("file_hash")).join(known, "_h", "left_anti")
    first = fresh.groupBy("_h").agg(F.min("path").alias("path"))
    # Joining on (hash, path) keeps a hash shared by many files from landing in one task.
    return fresh.join(first, ["_h", "path"], "left_semi").drop("_h")


def register_details(candidates: DataFrame, details: DataFrame, run_time: dt.datetime) -> DataFrame:
    """New detail rows with fresh ids: readable candidates whose hash is new."""
    kept = new_details(candidates.filter(F.col("file_hash").isNotNull()), details)
    return assign_new_ids(kept, "detail_id", ["file_hash", "path"], details.select("detail_id"), run_time)


def lookup_detail_ids(details: DataFrame, keys: DataFrame) -> DataFrame:
    """Per (folder_id, file_hash) key: sorted distinct matching detail ids and ``found``."""
    ids = (details.groupBy("folder_id", "file_hash")
           .agg(F.array_sort(F.collect_set("detail_id")).alias("detail_ids")))
    out = keys.select("folder_id", "file_hash").distinct().join(ids, ["folder_id", "file_hash"], "left")
    arr = F.coalesce(F.col("detail_ids"), F.array().cast("array<bigint>"))
    return out.select("folder_id", "file_hash", arr.alias("detail_ids"), (F.size(arr) > 0).alias("found"))


def table_counts(headers: DataFrame, folders: DataFrame, details: DataFrame,
                 activity: DataFrame) -> DataFrame:
    """One labelled row count per control table."""
    parts = [(headers, "HEADERS"), (folders, "FOLDERS"), (details, "DETAILS"), (activity, "ACTIVITY")]
    out = None
    for df, label in parts:
        row = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out

