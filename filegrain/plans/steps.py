"""The intake steps that move files and change tables: register, rename, upload and review.

A step plans from the tables it is given, moves the files, and only then works out rows, audit events and
counts from what the moves report. It changes no table in place: it returns the new ones.

Before its first move a step writes the journal part ``started_moves``, from which
:func:`filegrain.plans.recovery.replay_moves` can finish them without the step.

Each part of a step is written under the folder of its run and, once whole, read back instead of done
again. So a step that stopped is finished by calling it again with the same folder and tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.functions.names import is_organized_root, last_segment, organized_prefix, parent_folder
from filegrain.functions.paths import content_hash
from filegrain.operators import audit as A
from filegrain.operators import promote as P
from filegrain.operators import review as V
from filegrain.operators.register import assign_new_ids
from filegrain.operators.transfer import COPY, MOVE, disk_hashes, transfer
from filegrain.plans.recovery import ARCHIVE_MOVE, QUARANTINE_MOVE, RESTORE_MOVE, journal
from filegrain.plans.registration import folder_summary, registration_plan
from filegrain.plans.review import review_events
from filegrain.rules import DEFAULT_STAGE_ROOT, Rules
from filegrain.session import materialize
from filegrain.sources import control as K
from filegrain.sources import tables as T
from filegrain.sources.runs import StepRun

SERVICE_USER = "svc_intake"
STAGE_ATTEMPTS = 3
STAGE_RETRY_SECONDS = 2.0

Locate = Callable[[str], Column]


@dataclass(frozen=True)
class IntakeTables:
    """The file listing and the four control tables that steps read and renew."""

    listing: DataFrame
    headers: DataFrame
    folders: DataFrame
    details: DataFrame
    activity: DataFrame


def read_tables(spark: SparkSession, tables_dir: str) -> IntakeTables:
    """The stored tables. Organized files carry their ``sha256``, taken in the scan, in place of their bytes."""
    listing, *control = [T.read_table(spark, tables_dir, name)
                         for name in (T.LISTING, T.HEADERS, T.FOLDERS, T.DETAILS, T.ACTIVITY)]
    digest = F.when(is_organized_root("root"), content_hash("content"))
    return IntakeTables(listing.select(*T.LISTING_COLUMNS, digest.alias("sha256")), *control)


def moves_of(outcomes: DataFrame) -> DataFrame:
    """Transfer outcomes as detail_id, ``moved`` and ``move_error``."""
    return outcomes.select(F.col("key").cast("long").alias("detail_id"), (F.col("outcome") == "DONE").alias("moved"),
                           F.col("error").alias("move_error"))


def move_listed(listing: DataFrame, moves: DataFrame) -> DataFrame:
    """The listing after files moved from ``from_path`` to ``to_path``, replacing what lay there.

    A file moved under an organized root gets its folder segments there; elsewhere its root is its folder."""
    to = F.col("to_path")
    home = organized_prefix(to)
    segs = F.split(F.substr(to, F.length(home) + 2), "/")
    placed = {"path": to, "root": F.when(home != "", home).otherwise(parent_folder(to)), "file_name": last_segment(to),
              "dir_segs": F.when(home != "", F.slice(segs, 1, F.size(segs) - 1)).otherwise(F.array().cast("array<string>"))}
    moving = moves.select(F.col("from_path").alias("path"), "to_path").dropDuplicates(["path"])
    moved = listing.join(moving, "path").select(*[placed.get(c, F.col(c)).alias(c) for c in listing.columns])
    gone = moving.select("path").unionByName(moving.select(to.alias("path"))).distinct()
    return listing.join(gone, "path", "left_anti").unionByName(moved)


def append_events(activity: DataFrame, events: DataFrame) -> DataFrame:
    """The activity table with new events; an event it already has is not added again."""
    return activity.unionByName(events.join(activity.select("activity_id"), "activity_id", "left_anti")
                                .select(*activity.columns))


def first_per(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the lowest ``order``."""
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_r"))
    return picked.select(key, *[F.col("_r")[c].alias(c) for c in rest]).select(*df.columns)


def run_registration(tables: IntakeTables, run: StepRun, now: dt.datetime, rules: Rules | None = None,
                     locate: Locate = F.col) -> tuple[IntakeTables, DataFrame]:
    """Register the organized area: new clients, months and files, with invalid files moved to quarantine.

    A file that cannot be moved stays where it is, auto-rejected, with the error in its row. Returns the new
    tables and one row per discovered file: its result, whether it was quarantined and its detail columns.
    The part ``folder_summary`` counts the results per folder. ``locate`` maps a path column to the path
    that executors open.
    """
    plan = registration_plan(tables.listing, tables.headers, tables.folders, tables.details, rules or Rules(), now)
    # Folders that differ only in case are one header or month: one row per new id.
    headers = first_per(plan["headers"], "header_id", "root_folder")
    folders = first_per(plan["folders"], "folder_id", "folder_path")
    planned = run.part("planned_details", lambda: K.conform(plan["details"].drop("path"), "details", now, SERVICE_USER))
    invalid = planned.filter(F.col("auto_reject_flag") == "Y")
    run.part("started_moves", lambda: journal(invalid, QUARANTINE_MOVE, "original_path", "quarantine_path", now))
    moves = moves_of(run.part("quarantine_moves", lambda: transfer(invalid.select(
        F.col("detail_id").alias("key"), locate("original_path").alias("source"),
        locate("quarantine_path").alias("target"), F.col("file_hash").alias("expected_sha256")), MOVE, overwrite=True)))
    stuck = F.coalesce(~F.col("moved"), F.lit(False))
    added = run.part("added_details", lambda: planned.join(moves, "detail_id", "left").withColumns({
        "current_path": F.when(stuck, F.col("original_path")).otherwise(F.col("current_path")),
        "quarantine_path": F.when(stuck, F.lit("")).otherwise(F.col("quarantine_path")),
        "error_message": F.when(stuck, F.col("move_error")).otherwise(F.col("error_message")),
    }).select(*planned.columns))
    quarantined = moves.select("detail_id", F.col("moved").alias("quarantined"))
    files = run.part("files", lambda: plan["files"].join(quarantined, "detail_id", "left").withColumn(
        "quarantined", F.coalesce("quarantined", F.lit(False))).join(added.select("detail_id", "file_hash"), "detail_id", "left"))
    run.part("folder_summary", lambda: folder_summary(files))
    new_headers = headers.filter("created").drop("created")
    new_folders = folders.filter("created").withColumn("folder_name", F.col("year_month")).drop("created")
    moved = invalid.join(moves.filter("moved"), "detail_id", "left_semi").select(
        F.col("original_path").alias("from_path"), F.col("quarantine_path").alias("to_path"))
    return IntakeTables(
        run.part("listing", lambda: move_listed(tables.listing, moved)),
        run.part("headers", lambda: tables.headers.unionByName(K.conform(new_headers, "headers", now, SERVICE_USER))),
        run.part("folders", lambda: tables.folders.unionByName(K.conform(new_folders, "folders", now, SERVICE_USER))),
        run.part("details", lambda: tables.details.unionByName(added)),
        run.part("activity", lambda: append_events(
            tables.activity, A.registration_events(headers, folders, files, now, SERVICE_USER)))), files


def run_renames(tables: IntakeTables, run: StepRun, now: dt.datetime,
                locate: Locate = F.col) -> tuple[IntakeTables, DataFrame]:
    """Move quarantined files of approved renames back to their folder under a free new name.

    Nothing is overwritten, and a file is moved only while it holds its registered bytes. A failed job stays
    queued. Returns the new tables and per job detail_id, final_name, final_path, outcome and error.
    """
    def plan() -> DataFrame:
        listed = tables.listing.select("path").distinct()
        queue = materialize(P.rename_queue(tables.details, listed), "rename-queue")
        names = P.resolve_name_collisions(queue.filter("ok"), listed).select("detail_id", "final_name")
        return (queue.join(names, "detail_id", "left").join(tables.details.select("detail_id", "file_hash"), "detail_id")
                .withColumn("final_path", F.concat("target_folder", F.lit("/"), "final_name")))

    jobs = run.part("rename_jobs", plan)
    run.part("started_moves", lambda: journal(jobs.filter("ok"), RESTORE_MOVE, "quarantine_path", "final_path", now))
    moves = moves_of(run.part("rename_moves", lambda: transfer(jobs.filter("ok").select(
        F.col("detail_id").alias("key"), locate("quarantine_path").alias("source"), locate("final_path").alias("target"),
        F.upper("file_hash").alias("expected_sha256")), MOVE)))
    outcomes = run.part("renames", lambda: jobs.join(moves, "detail_id", "left").select(
        "detail_id", "quarantine_path", "target_folder", "final_name", "final_path",
        F.when(F.col("moved"), F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILED)).alias("outcome"),
        F.coalesce("error", "move_error").alias("error")))
    done = outcomes.filter(F.col("outcome") == S.SUCCESS)
    renamed = P.finish_renames(tables.details, done.select("detail_id", "target_folder", "final_name"), now)
    moved = done.select(F.col("quarantine_path").alias("from_path"), F.col("final_path").alias("to_path"))
    return replace(
        tables,
        listing=run.part("listing", lambda: move_listed(tables.listing, moved)),
        details=run.part("details", lambda: V.patch_records(
            tables.details, renamed, "detail_id",
            ["current_file_name", "current_path", "file_status", "rename_status", "updated_date"])),
        activity=run.part("activity", lambda: append_events(
            tables.activity, A.step_events(outcomes, S.RENAME, A.RENAME_DONE, now, SERVICE_USER)))), outcomes


def run_uploads(tables: IntakeTables, run: StepRun, now: dt.datetime, stage_root: str = DEFAULT_STAGE_ROOT,
                locate: Locate = F.col, only_registered: bool = True) -> tuple[IntakeTables, DataFrame]:
    """Copy approved files to the stage, then move each to the archive.

    A file is sent only while it holds the bytes it was registered with, as those are what was approved;
    without ``only_registered`` it is sent with the bytes it has now.
    The part ``started`` marks the jobs in progress before the first copy. A file whose copy fails three
    times is not archived; one that cannot be archived has failed too, though its copy stays on the stage.
    Returns the new tables and per job detail_id, stage_path, archive_path, outcome and error. The part
    ``upload_summary`` counts pending, uploaded and failed jobs.
    """
    def plan() -> DataFrame:
        sizes = T.latest_listed_paths(tables.listing).select("path", "size_bytes")
        queue = P.upload_outcomes(P.upload_queue(tables.details, sizes), stage_root)
        if only_registered:
            return queue.join(tables.details.select("detail_id", F.upper("file_hash").alias("file_hash")), "detail_id")
        held = disk_hashes(queue.filter(F.col("error").isNull()).select(F.col("current_path").alias("path")), locate)
        return queue.join(held.select(F.col("path").alias("current_path"), F.col("sha256").alias("file_hash")), "current_path", "left")

    jobs = run.part("upload_jobs", plan)
    checked = jobs.filter(F.col("error").isNull())
    started = run.part("started", lambda: P.start_uploads(
        jobs.join(tables.details.select("detail_id", "file_status"), "detail_id"), now))
    staged = moves_of(run.part("stage_copies", lambda: transfer(
        checked.select(F.col("detail_id").alias("key"), locate("current_path").alias("source"),
                       locate("stage_path").alias("target"), F.col("file_hash").alias("expected_sha256")),
        COPY, overwrite=True, attempts=STAGE_ATTEMPTS, retry_wait=STAGE_RETRY_SECONDS)))
    to_archive = checked.join(staged.filter("moved"), "detail_id", "left_semi")
    run.part("started_moves", lambda: journal(to_archive, ARCHIVE_MOVE, "current_path", "archive_path", now))
    archived = moves_of(run.part("archive_moves", lambda: transfer(
        to_archive.select(F.col("detail_id").alias("key"), locate("current_path").alias("source"),
                          locate("archive_path").alias("target"), F.col("file_hash").alias("expected_sha256")),
        MOVE, overwrite=True)))
    errors = staged.select("detail_id", F.col("move_error").alias("stage_error")).join(
        archived, "detail_id", "left")
    outcomes = run.part("uploads", lambda: jobs.drop("outcome").join(errors, "detail_id", "left").select(
        "detail_id", "current_path", "stage_path", "archive_path",
        F.when(F.col("moved"), F.lit(P.UPLOADED)).otherwise(F.lit(S.FAILED)).alias("outcome"),
        F.coalesce("error", "stage_error", "move_error").alias("error")))
    run.part("upload_summary", lambda: P.upload_summary(jobs, outcomes))

    def details() -> DataFrame:
        rows = V.patch_records(tables.details, started, "detail_id", ["ingestion_start_time"])
        rows = V.patch_records(rows, P.finish_uploads(outcomes, now), "detail_id",
                               ["stage_path", "archive_path", "current_path", "file_status", "ingestion_status",
                                "ingestion_end_time", "archived_date", "updated_date"])
        return V.patch_records(rows, P.fail_uploads(outcomes, now), "detail_id",
                               ["file_status", "ingestion_status", "error_message", "ingestion_end_time"])

    moved = outcomes.filter(F.col("outcome") == P.UPLOADED).select(
        F.col("current_path").alias("from_path"), F.col("archive_path").alias("to_path"))
    return replace(
        tables,
        listing=run.part("listing", lambda: move_listed(tables.listing, moved)), details=run.part("details", details),
        activity=run.part("activity", lambda: append_events(
            tables.activity, A.step_events(outcomes, S.UPLOAD, A.UPLOAD_DONE, now, SERVICE_USER)))), outcomes


def apply_decisions(tables: IntakeTables, decisions: DataFrame, run: StepRun, now: dt.datetime,
                    applied: DataFrame | None = None) -> tuple[IntakeTables, DataFrame]:
    """Apply reviewer decisions to files, recount their folders and clients, and log each one.

    ``applied`` holds the ``seq`` of decisions that earlier runs applied, which are left out; the part
    ``applied`` adds those of this run. Returns the new tables and the final state of every file named.
    """
    if applied is not None:
        decisions = decisions.join(applied.select("seq"), "seq", "left_anti")
    decided = run.part("decided", lambda: V.fold_decisions(tables.details, decisions))
    details = run.part("details", lambda: V.patch_records(
        tables.details, decided.filter("changed"), "detail_id", V.STATE_COLUMNS))
    new = replace(
        tables, details=details,
        folders=run.part("folders", lambda: V.patch_records(
            tables.folders, V.refresh_folders(tables.folders, details, decisions), "folder_id",
            ["folder_status", "approved_files", "rejected_files", "approved_by", "updated_by", "updated_date"])),
        headers=run.part("headers", lambda: V.patch_records(
            tables.headers, V.refresh_headers(tables.headers, tables.folders, details, decisions), "header_id",
            ["total_folder_count", "total_file_count", "updated_by"])),
        activity=run.part("activity", lambda: append_events(tables.activity, K.conform(
            review_events(decisions, decided, tables.folders), "activity", now, SERVICE_USER))))
    seqs = decisions.select("seq").distinct()
    run.part("applied", lambda: seqs if applied is None else applied.select("seq").unionByName(seqs))
    return new, decided


def register_loads(uploads: DataFrame, before: IntakeTables, clients: DataFrame, loads: DataFrame, run: StepRun,
                   now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Hand each newly uploaded content to the downstream pipeline as one pending landing load.

    ``uploads`` are the outcomes of an upload run and ``before`` the tables it started from: content that
    was archived by then is already handed over. A file's client is the lowest configured id named like the
    client of its folder; the part ``unconfigured`` lists uploaded files that have none. Returns the landing
    loads with the new ones, and the new ones. Content that ``loads`` has by ``source_file_hash`` is left out.
    """
    ids = clients.groupBy(F.col("display_name").alias("client_code")).agg(F.min("client_id").alias("client_id"))
    owners = (before.folders.select("folder_id", "header_id").join(before.headers.select("header_id", "client_code"), "header_id")
              .join(ids, "client_code", "left").select("folder_id", "client_code", "client_id"))
    digest = F.upper("file_hash").alias("source_file_hash")
    sent = run.part("sent", lambda: uploads.filter(F.col("outcome") == P.UPLOADED).select(
        "detail_id", last_segment("stage_path").alias("source_file_name")).join(
        before.details.select("detail_id", "folder_id", digest), "detail_id").join(owners, "folder_id", "left"))
    run.part("unconfigured", lambda: sent.filter(F.col("client_id").isNull()))

    def new() -> DataFrame:
        known = before.details.filter(F.col("file_status") == S.ARCHIVED).select(digest)
        if "source_file_hash" in loads.columns:
            known = known.unionByName(loads.select("source_file_hash"))
        first = (sent.filter(F.col("client_id").isNotNull()).join(known, "source_file_hash", "left_anti")
                 .groupBy("source_file_hash").agg(F.min(F.struct("detail_id", "client_id", "source_file_name")).alias("f"))
                 .select("source_file_hash", "f.*", F.lit(S.PENDING).alias("status")))
        return assign_new_ids(first, "load_id", ["source_file_hash"], loads, now)

    added = run.part("new_loads", new)
    stamped = added.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    return run.part("landing_loads", lambda: loads.unionByName(stamped, allowMissingColumns=True)), added
