"""Review: what a reviewer sees, and how their decisions change the tables.

Parquet tables have no UPDATE, so every decision is a patch: the decisions
are joined to the rows they target and new column values are chosen with
``when``. Approve-then-reject differs from reject-then-approve, and a folder
decision is not a last-wins update; :func:`fold_decisions` says how a file's
decisions combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.operators.ranking import global_position, position_within
from filegrain.functions.names import is_blank, trim_ws

def review_order() -> list[Column]:
    """Review order of a folder's files: approval status, then name (nulls last), then id."""
    return [F.asc_nulls_last("approval_status"), F.asc_nulls_last("original_file_name"), F.asc("detail_id")]


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Decisions with a repeated ``seq`` counted once."""
    return decisions.dropDuplicates(["seq"])


# ---------------------------------------------------------------- what a reviewer sees

def approval_counts(details: DataFrame) -> DataFrame:
    """Per folder: files by approval status plus an overlapping auto-rejected count."""
    a, f = F.col("approval_status"), F.col("file_status")
    return details.groupBy("folder_id").agg(
        F.count_if(a == S.PENDING).cast("long").alias("pending"),
        F.count_if(a == S.APPROVED).cast("long").alias("approved"),
        F.count_if(a == S.REJECTED).cast("long").alias("rejected"),
        F.count_if(a == S.RENAME_REQUIRED).cast("long").alias("rename_required"),
        F.count_if(f == S.AUTO_REJECTED).cast("long").alias("auto_rejected"))


def bucket_flags() -> dict[str, Column]:
    a, f = F.col("approval_status"), F.col("file_status")
    not_auto = F.coalesce(f != S.AUTO_REJECTED, F.lit(False))
    return {
        "pending": F.coalesce(a == S.PENDING, F.lit(False)),
        "rename_required": F.coalesce(a == S.RENAME_REQUIRED, F.lit(False)),
        "auto_rejected": F.coalesce(f == S.AUTO_REJECTED, F.lit(False)),
        "done": F.coalesce(a.isin(S.APPROVED, S.REJECTED), F.lit(False)) & not_auto,
    }


def review_buckets(details: DataFrame) -> DataFrame:
    """Four overlapping review flags per file."""
    return details.select("detail_id", *[c.alias(n) for n, c in bucket_flags().items()])


def client_load_status(clients: DataFrame, loads: DataFrame) -> DataFrame:
    """Per configured display name: COMPLETE loads of any of its ids, and whether there is one."""
    complete = (loads.filter(F.col("status") == "COMPLETE").groupBy("client_id")
                .agg(F.count(F.lit(1)).alias("n")))
    out = (clients.select("client_id", "display_name").join(complete, "client_id", "left")
           .groupBy("display_name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("completed_loads")))
    return out.select("display_name", (F.col("completed_loads") > 0).alias("fully_loaded"), "completed_loads")


def folder_clients(folders: DataFrame, headers: DataFrame, load_status: DataFrame) -> DataFrame:
    """Per folder: its header, client code and whether the client is fully loaded."""
    loaded = load_status.filter("fully_loaded").select(F.col("display_name").alias("client_code"),
                                                       F.lit(True).alias("loaded")).distinct()
    return (folders.select("folder_id", "header_id")
            .join(headers.select("header_id", "client_code").dropDuplicates(["header_id"]), "header_id")
            .join(loaded, "client_code", "left")
            .withColumn("loaded", F.coalesce("loaded", F.lit(False))))


def review_positions(details: DataFrame) -> DataFrame:
    """Adds ``position`` from 1 within each folder in review order (a folder
    holding a third of all files is still spread over many tasks)."""
    return position_within(details, ["folder_id"], review_order()).withColumn(
        "position", F.col("position").cast("int"))


def onboarding_gate(details: DataFrame, folder_info: DataFrame) -> DataFrame:
    """Details that stay visible: all of a loaded client's folders, only the
    first in review order otherwise. Adds ``gated`` (the client is not loaded)."""
    d = details.join(folder_info.select("folder_id", "loaded"), "folder_id")
    first = (d.groupBy("folder_id")
             .agg(F.min_by("detail_id", F.struct(
                 F.col("approval_status").isNull(), F.col("approval_status"),
                 F.col("original_file_name").isNull(), F.col("original_file_name"),
                 F.col("detail_id"))).alias("first_id")))
    d = d.join(first, "folder_id")
    visible = F.col("loaded") | (F.col("detail_id") == F.col("first_id"))
    return d.filter(visible).withColumn("gated", ~F.col("loaded")).drop("first_id")


def list_folders(folders: DataFrame, headers: DataFrame) -> DataFrame:
    """Active folders of every header, newest month first."""
    f = folders.filter(F.col("active_flag") == "Y").join(
        headers.select("header_id").distinct(), "header_id", "left_semi")
    w = Window.partitionBy("header_id").orderBy(F.desc("year_month"), F.desc("folder_id"))
    return f.select("header_id", "folder_id", "year_month", "folder_status",
                    F.row_number().over(w).alias("position"))


def list_files(details: DataFrame) -> DataFrame:
    """Each folder's files with their review columns in review order."""
    return review_positions(details).select(
        "folder_id", "detail_id", "position", "original_file_name", "current_file_name",
        "file_extension", "file_size_kb", "file_status", "approval_status", "rename_status",
        "validation_message", "rejection_reason", "current_path")


def list_clients(headers: DataFrame, clients: DataFrame) -> DataFrame:
    """Active headers configured for onboarding (client_code equals a display name)."""
    pairs = (headers.filter(F.col("active_flag") == "Y")
             .join(clients.select("client_id", "display_name"),
                   F.col("client_code") == F.col("display_name")))
    out = pairs.select("header_id", "client_code", "client_name", "source_system", "client_id")
    return global_position(out, [F.asc_nulls_last("client_name"), "header_id", "client_id"]).withColumn(
        "position", F.col("position").cast("int"))


def activity_by_folder(activity: DataFrame, details: DataFrame) -> DataFrame:
    """Events attached to folders, directly or through their file."""
    events = activity.dropDuplicates(["activity_id"])
    d = details.select(F.col("detail_id").alias("_d"), F.col("folder_id").alias("_df"),
                       "original_file_name").dropDuplicates(["_d"])
    j = events.join(d, (F.col("detail_id") == F.col("_d")) & (F.col("detail_id") != 0), "left")
    own = F.when(F.col("folder_id") != 0, F.col("folder_id"))
    via = F.when(F.col("_df") != 0, F.col("_df"))
    ids = F.array_distinct(F.array_compact(F.array(own, via)))
    return j.select(F.explode(ids).alias("folder_id"), "activity_id", "activity_type",
                    "activity_message", "original_file_name", "executed_time")


def recent_activity(by_folder: DataFrame, k: int = 100) -> DataFrame:
    """The latest ``k`` events of each folder, rank 1 newest.

    ``row_number() <= k`` lets Spark limit each group before the shuffle.
    """
    w = Window.partitionBy("folder_id").orderBy(F.desc_nulls_last("executed_time"), F.desc("activity_id"))
    ranked = by_folder.select("folder_id", "activity_id", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k)


# ---------------------------------------------------------------- decisions

STATE_COLUMNS = ["file_status", "approval_status", "rename_status", "ingestion_status", "current_file_name",
                 "rejection_reason", "approved_by", "approved_date", "rejected_by", "rejected_date", "renamed_by",
                 "renamed_date", "updated_by", "updated_date"]


def fold_decisions(details: DataFrame, decisions: DataFrame) -> DataFrame:
    """Final state of every detail that a decision names, decisions applied in seq order.

    A folder decision changes only files not yet approved, rejected or auto-rejected, and leaves them
    approved or rejected. So at most one can change a file: the first of its folder, unless the file was
    decided on its own before. All else is the latest approval, rejection and rename of the file itself,
    which one aggregate finds. Blank renames are ignored.

    Returns the detail's new state columns, ``changed`` (some decision applied) and ``folder_seq`` (the
    folder decision that applied, or null).
    """
    whole, action = F.col("detail_id").isNull(), F.col("action")
    default = F.when(whole, F.lit(S.DEFAULT_FOLDER_REJECT_REASON)).otherwise(F.lit(S.DEFAULT_FILE_REJECT_REASON))
    made = distinct_decisions(decisions).select("folder_id", "detail_id", "seq", "action", F.struct(
        "seq", "action", trim_ws("new_name").alias("new_name"),
        F.when(F.coalesce("reason", F.lit("")) == "", default).otherwise(F.col("reason")).alias("reason"),
        "decided_by", "decided_at").alias("d")).filter((action != "RENAME") | ~is_blank("d.new_name"))
    by_folder = made.filter(whole & (action != "RENAME")).groupBy("folder_id").agg(F.min_by("d", "seq").alias("_folder"))

    def latest(kind: str) -> Column:
        return F.max_by("d", F.when(action == kind, F.col("seq")))

    by_file = made.filter(~whole).groupBy("detail_id").agg(
        F.min(F.when(action != "RENAME", F.col("seq"))).alias("_first"), latest("APPROVE").alias("_approve"),
        latest("REJECT").alias("_reject"), latest("RENAME").alias("_rename"))

    status = F.coalesce("file_status", F.lit(""))
    named = (details.dropDuplicates(["detail_id"]).select("detail_id", "folder_id", *STATE_COLUMNS)
             .join(by_file.withColumn("_named", F.lit(True)), "detail_id", "left").join(by_folder, "folder_id", "left")
             .filter(F.col("_named") | F.col("_folder").isNotNull()))
    free = status != S.AUTO_REJECTED
    applies = (~status.isin(S.APPROVED, S.REJECTED, S.AUTO_REJECTED)
               & (F.col("_first").isNull() | (F.col("_folder.seq") < F.col("_first"))))
    named = named.withColumn("_folder", F.when(applies, F.col("_folder")))

    def last_of(kind: str, own: str) -> Column:
        # Structs compare by their first field, the seq, and greatest skips nulls.
        return F.greatest(F.when(F.col("_folder.action") == kind, F.col("_folder")), F.when(free, F.col(own)))

    named = named.withColumns({"_approve": last_of("APPROVE", "_approve"), "_reject": last_of("REJECT", "_reject")})
    named = named.withColumn("_decided", F.greatest("_approve", "_reject"))
    named = named.withColumn("_last", F.greatest("_decided", "_rename"))

    def after(decision: str, value, column: str) -> Column:
        return F.when(F.col(decision).isNotNull(), value).otherwise(F.col(column)).alias(column)

    def outcome(decision: str) -> Column:
        return F.when(F.col(decision)["action"] == "REJECT", F.lit(S.REJECTED)).otherwise(F.lit(S.APPROVED))

    return named.select(
        "detail_id", "folder_id",
        after("_decided", outcome("_decided"), "file_status"), after("_last", outcome("_last"), "approval_status"),
        after("_rename", F.lit(S.READY), "rename_status"), after("_reject", F.lit(S.NOT_REQUIRED), "ingestion_status"),
        after("_rename", F.col("_rename.new_name"), "current_file_name"),
        after("_reject", F.col("_reject.reason"), "rejection_reason"),
        *[after(f"_{verb}", F.col(f"_{verb}.decided_{part}"), f"{state}_{column}")
          for verb, state in (("approve", "approved"), ("reject", "rejected"), ("rename", "renamed"), ("last", "updated"))
          for part, column in (("by", "by"), ("at", "date"))],
        F.col("_last").isNotNull().alias("changed"), F.col("_folder.seq").alias("folder_seq"))


def applied_decisions(decisions: DataFrame, folded: DataFrame) -> DataFrame:
    """Decisions that changed at least one file, given the states that :func:`fold_decisions` found."""
    made = distinct_decisions(decisions)
    free = F.coalesce("file_status", F.lit("")) != S.AUTO_REJECTED
    own = made.join(folded.select("detail_id", free.alias("_free")), "detail_id").filter(
        F.when(F.col("action") == "RENAME", ~is_blank("new_name")).otherwise(F.col("_free")))
    seqs = own.select("seq").unionByName(folded.select(F.col("folder_seq").alias("seq")).distinct())
    return made.join(seqs, "seq", "left_semi")


def _latest_per(decisions: DataFrame, key: str) -> DataFrame:
    return (decisions.groupBy(key).agg(F.max_by(F.struct("seq", "action", "folder_id", "detail_id", "new_name",
                                                         "reason", "decided_by", "decided_at"), "seq")
                                       .alias("d"))
            .select("d.*"))


def approve_folders(details: DataFrame, decisions: DataFrame) -> DataFrame:
    """Whole-folder approvals: files not already approved, rejected or auto-rejected."""
    dec = _latest_per(distinct_decisions(decisions).filter(
        (F.col("action") == "APPROVE") & F.col("detail_id").isNull()), "folder_id")
    fs = F.col("file_status")
    open_files = details.filter(fs.isNull() | ~fs.isin(S.APPROVED, S.REJECTED, S.AUTO_REJECTED))
    j = open_files.select("detail_id", "folder_id").join(dec.drop("detail_id"), "folder_id")
    return j.select("detail_id", "folder_id", F.lit(S.APPROVED).alias("file_status"),
                    F.lit(S.APPROVED).alias("approval_status"), F.col("decided_by").alias("approved_by"),
                    F.col("decided_at").alias("approved_date"), F.col("decided_by").alias("updated_by"),
                    F.col("decided_at").alias("updated_date"))


def approve_files(details: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per-file approvals of files that are not auto-rejected (highest seq per file)."""
    dec = _latest_per(distinct_decisions(decisions).filter(
        (F.col("action") == "APPROVE") & F.col("detail_id").isNotNull()), "detail_id")
    fs = F.col("file_status")
    ok = details.filter(fs.isNull() | (fs != S.AUTO_REJECTED)).select("detail_id", "folder_id")
    j = ok.join(dec.drop("folder_id"), "detail_id")
    return j.select("detail_id", "folder_id", F.lit(S.APPROVED).alias("file_status"),
                    F.lit(S.APPROVED).alias("approval_status"), F.col("decided_by").alias("approved_by"),
                    F.col("decided_at").alias("approved_date"), F.col("decided_by").alias("updated_by"))


def _reason(default: str) -> Column:
    r = F.col("reason")
    return F.when(r.isNull() | (r == ""), F.lit(default)).otherwise(r)


def reject_folders(details: DataFrame, decisions: DataFrame) -> DataFrame:
    """Whole-folder rejections, sparing approved, rejected and auto-rejected files."""
    dec = _latest_per(distinct_decisions(decisions).filter(
        (F.col("action") == "REJECT") & F.col("detail_id").isNull()), "folder_id")
    fs = F.col("file_status")
    open_files = details.filter(fs.isNull() | ~fs.isin(S.APPROVED, S.REJECTED, S.AUTO_REJECTED))
    j = open_files.select("detail_id", "folder_id").join(dec.drop("detail_id"), "folder_id")
    return j.select("detail_id", "folder_id", F.lit(S.REJECTED).alias("file_status"),
                    F.lit(S.REJECTED).alias("approval_status"), F.lit(S.NOT_REQUIRED).alias("ingestion_status"),
                    F.col("decided_by").alias("rejected_by"), _reason(S.DEFAULT_FOLDER_REJECT_REASON)
                    .alias("rejection_reason"), F.col("decided_at").alias("rejected_date"),
                    F.col("decided_by").alias("updated_by"))


def reject_files(details: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per-file rejections of files that are not auto-rejected (highest seq per file)."""
    dec = _latest_per(distinct_decisions(decisions).filter(
        (F.col("action") == "REJECT") & F.col("detail_id").isNotNull()), "detail_id")
    fs = F.col("file_status")
    ok = details.filter(fs.isNull() | (fs != S.AUTO_REJECTED)).select("detail_id", "folder_id")
    j = ok.join(dec.drop("folder_id"), "detail_id")
    return j.select("detail_id", "folder_id", F.lit(S.REJECTED).alias("file_status"),
                    F.lit(S.REJECTED).alias("approval_status"), F.lit(S.NOT_REQUIRED).alias("ingestion_status"),
                    F.col("decided_by").alias("rejected_by"),
                    _reason(S.DEFAULT_FILE_REJECT_REASON).alias("rejection_reason"),
                    F.col("decided_at").alias("rejected_date"), F.col("decided_by").alias("updated_by"))


def request_renames(details: DataFrame, decisions: DataFrame) -> DataFrame:
    """Renames requested by reviewers: trimmed new name, approved, rename READY."""
    dec = distinct_decisions(decisions).filter(
        (F.col("action") == "RENAME") & F.col("detail_id").isNotNull() & ~is_blank("new_name"))
    dec = _latest_per(dec, "detail_id")
    j = details.select("detail_id", "folder_id", "file_status").join(dec.drop("folder_id"), "detail_id")
    return j.select("detail_id", "folder_id", trim_ws("new_name").alias("current_file_name"),
                    F.lit(S.APPROVED).alias("approval_status"), F.lit(S.READY).alias("rename_status"),
                    "file_status", F.col("decided_by").alias("renamed_by"),
                    F.col("decided_at").alias("renamed_date"), F.col("decided_by").alias("updated_by"))


def folder_decision_status(decisions: DataFrame, folders: DataFrame) -> DataFrame:
    """Per folder named by a decision: status after its highest-seq decision and who made it."""
    known = folders.select("folder_id").distinct()
    last = _latest_per(distinct_decisions(decisions).join(known, "folder_id", "left_semi"), "folder_id")
    whole = F.col("detail_id").isNull() & F.col("action").isin("APPROVE", "REJECT")
    status = (F.when(whole & (F.col("action") == "APPROVE"), F.lit(S.APPROVED))
              .when(whole & (F.col("action") == "REJECT"), F.lit(S.REJECTED))
              .otherwise(F.lit(S.IN_REVIEW)))
    return last.select("folder_id", status.alias("folder_status"), "decided_by", "decided_at", "seq")


def refresh_folders(folders: DataFrame, details: DataFrame, decisions: DataFrame) -> DataFrame:
    """Touched folders with recounted approved and rejected files, status and reviewer."""
    touched = folder_decision_status(decisions, folders)
    counts = details.groupBy("folder_id").agg(
        F.count_if(F.col("approval_status") == S.APPROVED).cast("long").alias("approved_files"),
        F.count_if(F.col("approval_status") == S.REJECTED).cast("long").alias("rejected_files"))
    j = touched.join(counts, "folder_id", "left")
    return j.select("folder_id", "folder_status",
                    F.coalesce("approved_files", F.lit(0)).cast("long").alias("approved_files"),
                    F.coalesce("rejected_files", F.lit(0)).cast("long").alias("rejected_files"),
                    F.col("decided_by").alias("approved_by"), F.col("decided_by").alias("updated_by"),
                    F.col("decided_at").alias("updated_date"))


def refresh_headers(headers: DataFrame, folders: DataFrame, details: DataFrame,
                    decisions: DataFrame) -> DataFrame:
    """Touched headers with their active folder count, file count and last reviewer."""
    f = folders.select("folder_id", "header_id", "active_flag").dropDuplicates(["folder_id"])
    named = distinct_decisions(decisions).join(f.select("folder_id", "header_id"), "folder_id")
    last = named.groupBy("header_id").agg(F.max_by("decided_by", "seq").alias("updated_by"))
    active = (f.filter(F.col("active_flag") == "Y").groupBy("header_id")
              .agg(F.count(F.lit(1)).cast("long").alias("total_folder_count")))
    files = (details.select("folder_id").join(f.select("folder_id", "header_id"), "folder_id")
             .groupBy("header_id").agg(F.count(F.lit(1)).cast("long").alias("total_file_count")))
    j = last.join(headers.select("header_id").distinct(), "header_id", "left_semi") \
        .join(active, "header_id", "left").join(files, "header_id", "left")
    return j.select("header_id", F.coalesce("total_folder_count", F.lit(0)).cast("long").alias("total_folder_count"),
                    F.coalesce("total_file_count", F.lit(0)).cast("long").alias("total_file_count"),
                    "updated_by")


def route_selections(selections: DataFrame, details: DataFrame, folder_info: DataFrame) -> DataFrame:
    """Reviewer selections turned into decisions.

    An APPROVE or REJECT that covers every pending file of its folder (at least
    one) of a fully loaded client is one folder decision (detail_id null);
    anything else is one decision per distinct selected id.
    """
    sel = selections.dropDuplicates(["seq"])
    ids = sel.select("seq", "folder_id", F.explode(F.array_distinct("detail_ids")).alias("detail_id"))
    pending = details.filter(F.col("approval_status") == S.PENDING).select("detail_id", "folder_id")
    covered = (ids.join(pending, ["detail_id", "folder_id"]).groupBy("seq")
               .agg(F.count(F.lit(1)).alias("covered")))
    folder_pending = pending.groupBy("folder_id").agg(F.count(F.lit(1)).alias("pending"))
    whole = (sel.join(covered, "seq", "left").join(folder_pending, "folder_id", "left")
             .join(folder_info.select("folder_id", "loaded"), "folder_id", "left")
             .withColumn("whole", F.col("action").isin("APPROVE", "REJECT")
                         & (F.coalesce("pending", F.lit(0)) >= 1)
                         & (F.coalesce("covered", F.lit(0)) == F.col("pending"))
                         & F.coalesce("loaded", F.lit(False))))
    cols = ["seq", "action", "folder_id", "new_name", "reason", "decided_by", "decided_at"]
    folder_rows = whole.filter("whole").select(*cols, F.lit(None).cast("long").alias("detail_id"))
    file_rows = (whole.filter(~F.col("whole")).select(*cols, F.explode(F.array_distinct("detail_ids"))
                                                      .alias("detail_id")))
    return folder_rows.unionByName(file_rows).select(
        "seq", "action", "folder_id", "detail_id", "new_name", "reason", "decided_by", "decided_at")


def patch_records(table: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``table`` with ``columns`` replaced on rows whose ``key`` appears in ``changes``.

    ``changes`` holds one row per key with the new values. Row count, repeated
    rows and column order of ``table`` are kept.
    """
    renamed = changes.select(F.col(key), *[F.col(c).alias("_new_" + c) for c in columns],
                             F.lit(True).alias("_hit"))
    j = table.join(renamed, key, "left")
    out = [F.when(F.col("_hit"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c) if c in columns
           else F.col(c) for c in table.columns]
    return j.select(*out)
