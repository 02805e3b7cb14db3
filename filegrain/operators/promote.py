"""Promotion: the rename queue, the upload queue and their outcomes.

Queues are filters over the detail table, checked against the listing with
joins. Name collisions are resolved per target folder by joining each group
of equal requests to the free numeric suffixes of its name, so no folder is
scanned row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.functions.dates import business_date
from filegrain.functions.names import is_blank, last_segment, parent_folder
from filegrain.functions.paths import archive_path, stage_parts
from filegrain.operators.ranking import global_position
from filegrain.session import materialize

ERR_QUARANTINE_EMPTY = "Quarantine path is empty"
ERR_QUARANTINE_MISSING = "Quarantine file not found"
ERR_NEW_NAME_EMPTY = "New file name is empty"
ERR_ORIGINAL_EMPTY = "Original path is empty"
ERR_BAD_ID = "Invalid detail id"
ERR_PATH_EMPTY = "File path is empty"
ERR_NOT_FOUND = "File not found"
ERR_FILE_EMPTY = "File is empty"
ERR_NAME_EMPTY = "File name is empty"
ERR_STAGE_CLASH = "Stage path already used"
ERR_OUTSIDE = "Path outside organized root"

UPLOADED = "ARCHIVED"


def _listed(listed_paths: DataFrame, alias: str) -> DataFrame:
    return listed_paths.select(F.col("path").alias(alias), F.lit(True).alias(alias + "_hit")).distinct()


def rename_queue(details: DataFrame, listed_paths: DataFrame) -> DataFrame:
    """Files approved for rename, each with its first error (or null) and ``ok``."""
    jobs = details.filter((F.col("rename_status") == S.READY) & (F.col("approval_status") == S.APPROVED)
                          & (F.col("file_status") == S.AUTO_REJECTED))
    j = jobs.join(_listed(listed_paths, "_q"), F.col("quarantine_path") == F.col("_q"), "left")
    error = (F.when(is_blank("quarantine_path"), F.lit(ERR_QUARANTINE_EMPTY))
             .when(F.col("_q_hit").isNull(), F.lit(ERR_QUARANTINE_MISSING))
             .when(is_blank("current_file_name"), F.lit(ERR_NEW_NAME_EMPTY))
             .when(is_blank("original_path"), F.lit(ERR_ORIGINAL_EMPTY))
             .when(F.col("detail_id") <= 0, F.lit(ERR_BAD_ID)))
    return j.select("detail_id", "folder_id", "quarantine_path",
                    F.col("current_file_name").alias("new_name"),
                    parent_folder("original_path").alias("target_folder"),
                    error.alias("error"), error.isNull().alias("ok"), "renamed_by", "auto_reject_flag",
                    "rename_required_flag")


def _split_name(name):
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    ext = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))
    return stem, ext


def resolve_name_collisions(jobs: DataFrame, listed_paths: DataFrame) -> DataFrame:
    """A free name per rename job in its target folder.

    Taken names of a folder: listed file names plus every name requested there,
    ignoring case. The first job (by detail_id) asking for a free name keeps it;
    the others get ``stem_N.ext`` with the lowest unused N >= 1.
    """
    jobs = jobs.select("detail_id", "target_folder", "new_name").withColumns({
        "_folder": F.lower("target_folder"), "_name": F.lower("new_name")})
    listed = listed_paths.select(F.lower(parent_folder("path")).alias("_folder"), F.lower(last_segment("path")).alias("_name"))
    # Only the folders that jobs name matter, so the listing is read once and the rest left out before any sorting by name.
    listed = materialize(listed.join(jobs.select("_folder").distinct(), "_folder", "left_semi").distinct(), "taken-names")
    taken = listed.unionByName(jobs.select("_folder", "_name")).distinct()
    listed_here = listed.withColumn("_listed", F.lit(True))
    w = Window.partitionBy("_folder", "_name").orderBy("detail_id")
    ranked = (jobs.withColumn("_rank", F.row_number().over(w))
              .join(listed_here, ["_folder", "_name"], "left")
              .withColumn("_listed", F.coalesce("_listed", F.lit(False))))
    keeps = ranked.filter((F.col("_rank") == 1) & ~F.col("_listed"))
    needs = (ranked.filter((F.col("_rank") > 1) | F.col("_listed"))
             .withColumn("_need", F.col("_rank") - F.when(F.col("_listed"), 0).otherwise(1)))
    groups = needs.groupBy("_folder", "_name").agg(F.count(F.lit(1)).alias("_m"))
    # Suffix numbers already taken for a requested name: taken names that are stem_N.ext of it as
    # this function would write them, so a_01.txt does not take a_1.txt.
    parsed = taken.select("_folder", F.regexp_extract("_name", r"^(.*)_(\d+)(\.[^.]*)?$", 1).alias("_s"),
                          F.regexp_extract("_name", r"^(.*)_(\d+)(\.[^.]*)?$", 2).alias("_n"),
                          F.regexp_extract("_name", r"^(.*)_(\d+)(\.[^.]*)?$", 3).alias("_e"))
    parsed = parsed.filter(F.col("_n").rlike("^[1-9][0-9]*$")).select(
        "_folder", F.concat("_s", "_e").alias("_name"), F.col("_n").try_cast("long").alias("_n"))
    used = parsed.join(groups.select("_folder", "_name"), ["_folder", "_name"], "left_semi")
    used_count = used.groupBy("_folder", "_name").agg(F.count(F.lit(1)).alias("_u"))
    cands = (groups.join(used_count, ["_folder", "_name"], "left")
             .select("_folder", "_name", F.explode(F.sequence(
                 F.lit(1).cast("long"), (F.col("_m") + F.coalesce("_u", F.lit(0))).cast("long"))).alias("_n")))
    free = cands.join(used, ["_folder", "_name", "_n"], "left_anti")
    free = free.withColumn("_need", F.row_number().over(Window.partitionBy("_folder", "_name").orderBy("_n")))
    assigned = needs.join(free, ["_folder", "_name", "_need"])
    stem, ext = _split_name(F.col("new_name"))
    suffixed = assigned.select("detail_id", "target_folder",
                               F.concat(stem, F.lit("_"), F.col("_n").cast("string"), ext).alias("final_name"))
    return keeps.select("detail_id", "target_folder", F.col("new_name").alias("final_name")).unionByName(suffixed)


def finish_renames(details: DataFrame, outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Patch values of completed renames: new name and path, READY_FOR_UPLOAD / COMPLETED."""
    j = details.select("detail_id", "quarantine_path", "renamed_by", "auto_reject_flag",
                       "rename_required_flag").join(outcomes, "detail_id")
    return j.select("detail_id", F.col("final_name").alias("current_file_name"),
                    F.concat(F.col("target_folder"), F.lit("/"), F.col("final_name")).alias("current_path"),
                    F.lit(S.READY_FOR_UPLOAD).alias("file_status"), F.lit(S.COMPLETED).alias("rename_status"),
                    "quarantine_path", "renamed_by", "auto_reject_flag", "rename_required_flag",
                    F.lit(now).cast("timestamp").alias("updated_date"))


def upload_jobs(details: DataFrame) -> DataFrame:
    """Details ready for upload."""
    return details.filter(
        (F.col("approval_status") == S.APPROVED)
        & F.col("rename_status").isin(S.NOT_REQUIRED, S.COMPLETED)
        & (F.col("ingestion_status") == S.NOT_STARTED)
        & F.col("file_status").isin(S.APPROVED, S.READY_FOR_UPLOAD))


def upload_queue(details: DataFrame, listed: DataFrame) -> DataFrame:
    """Upload jobs in id order with their first error (or null).

    ``listed`` has path and size_bytes (the latest listing of each path).
    """
    jobs = upload_jobs(details)
    sizes = listed.select(F.col("path").alias("_p"), F.col("size_bytes").alias("_size"))
    j = jobs.join(sizes, F.col("current_path") == F.col("_p"), "left")
    error = (F.when(is_blank("current_path"), F.lit(ERR_PATH_EMPTY))
             .when(F.col("_p").isNull(), F.lit(ERR_NOT_FOUND))
             .when(F.col("_size") == 0, F.lit(ERR_FILE_EMPTY))
             .when(is_blank("current_file_name"), F.lit(ERR_NAME_EMPTY)))
    out = j.withColumn("error", error).drop("_p", "_size")
    return global_position(out, ["detail_id"]).withColumn("position", F.col("position").cast("int"))


def with_stage_path(details: DataFrame, stage_root: str) -> DataFrame:
    """Adds business_date, stage_folder, stage_file and stage_path (null when the
    current path is not under an organized root)."""
    d = details.withColumn("business_date", business_date("current_file_name", "last_modified"))
    parts = stage_parts("current_path", "current_file_name", "business_date", stage_root)
    return d.withColumn("_stage", parts).withColumns({
        "stage_folder": F.col("_stage.stage_folder"), "stage_file": F.col("_stage.stage_file"),
        "stage_path": F.col("_stage.stage_path")}).drop("_stage")


def stage_claims(jobs: DataFrame) -> DataFrame:
    """Adds ``stage_winner``: first job (lowest detail_id) of its stage path, ignoring case."""
    key = F.lower("stage_path")
    first = jobs.groupBy(key.alias("_k")).agg(F.min("detail_id").alias("_first"))
    j = jobs.withColumn("_k", key).join(first, "_k", "left")
    return j.withColumn("stage_winner", F.col("detail_id") == F.col("_first")).drop("_k", "_first")


def stage_path_clashes(jobs: DataFrame, stage_root: str) -> DataFrame:
    """Jobs that would land on the stage path of an earlier job, ignoring case, with the job that wins.

    Jobs outside the organized area have no stage path and never clash."""
    inside = with_stage_path(jobs.filter(archive_path("current_path").isNotNull()), stage_root)
    placed = inside.filter(F.col("stage_path").isNotNull()).select("detail_id", "stage_path", F.lower("stage_path").alias("_k"))
    winners = placed.groupBy("_k").agg(F.min("detail_id").alias("winner_id"))
    return placed.join(winners, "_k").filter(F.col("detail_id") > F.col("winner_id")).select(
        "detail_id", "winner_id", "stage_path")


def upload_outcomes(queue: DataFrame, stage_root: str) -> DataFrame:
    """Planned outcome of every queued job: stage and archive paths, outcome and error.

    A file outside the organized area has no archive path; it fails and claims no stage path."""
    outside = F.col("error").isNull() & archive_path("current_path").isNull()
    queue = queue.withColumn("error", F.when(outside, F.lit(ERR_OUTSIDE)).otherwise(F.col("error")))
    staged = stage_claims(with_stage_path(queue.filter(F.col("error").isNull()), stage_root))
    ok = staged.withColumn("error", F.when(~F.col("stage_winner"), F.lit(ERR_STAGE_CLASH)))
    ok = ok.select("detail_id", "stage_path", archive_path("current_path").alias("archive_path"),
                   "current_path", "error")
    failed_early = queue.filter(F.col("error").isNotNull()).select(
        "detail_id", F.lit(None).cast("string").alias("stage_path"),
        F.lit(None).cast("string").alias("archive_path"), "current_path", "error")
    out = ok.unionByName(failed_early)
    return out.withColumn("outcome", F.when(F.col("error").isNull(), F.lit(UPLOADED)).otherwise(F.lit(S.FAILED)))


def start_uploads(queue: DataFrame, now: dt.datetime) -> DataFrame:
    """Jobs that passed their checks, marked in progress with a start time."""
    return queue.filter(F.col("error").isNull()).select(
        "detail_id", F.lit(S.IN_PROGRESS).alias("ingestion_status"),
        F.lit(now).cast("timestamp").alias("ingestion_start_time"), "file_status")


def finish_uploads(outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Patch values of successful uploads."""
    end = F.lit(now).cast("timestamp")
    return outcomes.filter(F.col("outcome") == UPLOADED).select(
        "detail_id", "stage_path", "archive_path", F.col("archive_path").alias("current_path"),
        F.lit(S.ARCHIVED).alias("file_status"), F.lit(S.COMPLETED).alias("ingestion_status"),
        end.alias("ingestion_end_time"), end.alias("archived_date"), end.alias("updated_date"))


def fail_uploads(outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """Patch values of failed uploads: FAILED with the error and an end time."""
    return outcomes.filter(F.col("outcome") == S.FAILED).select(
        "detail_id", F.lit(S.FAILED).alias("file_status"), F.lit(S.FAILED).alias("ingestion_status"),
        F.col("error").alias("error_message"), F.lit(now).cast("timestamp").alias("ingestion_end_time"))


def upload_summary(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pending, uploaded and failed job counts of one run."""
    pending = queue.agg(F.count(F.lit(1)).cast("long").alias("pending"))
    done = outcomes.agg(F.count_if(F.col("outcome") == UPLOADED).cast("long").alias("uploaded"),
                        F.count_if(F.col("outcome") == S.FAILED).cast("long").alias("failed"))
    return _side_by_side(pending, done)


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row results as one row (an equi-join on a constant key)."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def check_staged(jobs: DataFrame, stage_listing: DataFrame) -> DataFrame:
    """Whether each job's stage file is in its stage folder, names compared ignoring case."""
    present = stage_listing.select(
        parent_folder("path").alias("_folder"),
        F.lower(F.regexp_extract("path", r"([^/\\]*)$", 1)).alias("_name")).distinct() \
        .withColumn("present", F.lit(True))
    j = jobs.select("detail_id", parent_folder("stage_path").alias("_folder"),
                    F.lower(F.regexp_extract("stage_path", r"([^/\\]*)$", 1)).alias("_name"))
    return j.join(present, ["_folder", "_name"], "left").select(
        "detail_id", F.coalesce("present", F.lit(False)).alias("present"))
