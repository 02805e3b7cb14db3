"""Normalization of a share: label, filter, hash, de-duplicate and place every file.

:func:`plan_normalization` is pure: it returns one row per source file with
its labels, one action and a destination. Moving bytes, writing the inventory,
the ledger and the counters are separate steps (:func:`run_normalization`)
driven by that plan, so a rerun after a stop repeats nothing that finished.

Scale notes. Bytes never cross a shuffle: the SHA-256 is computed in the scan
stage, and only for rows that pass all rules on names, folders and times, then
the content column is dropped. Names are matched to feeds last, for the files
that are reported with one. The shuffles are on path (newest listing row), on content
hash (first claimant) and on destination (first claimant), each an aggregate
with partial aggregation followed by one join back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.functions.names import extension, is_organized_root
from filegrain.functions.paths import content_hash
from filegrain.operators import catalog as C
from filegrain.operators import classify as K
from filegrain.operators.dedup import claim_destinations, hash_owners
from filegrain.operators.labels import with_catalog_labels
from filegrain.operators.transfer import COPY, transfer
from filegrain.rules import Rules
from filegrain.session import materialize, scratch_dir
from filegrain.sources import tables as T
from filegrain.sources.inventory import inventory_rows, read_inventory, write_inventory
from filegrain.sources.runs import StepRun

PLAN_COLUMNS = ("path", "system", "client", "enable_name", "client_code", "kind", "action",
                "sha256", "destination")

COUNTERS = ("scanned", "copied", "dup", "existed", "inflight", "old", "excluded",
            "non_input", "errors")


def run_time(listing: DataFrame) -> dt.datetime:
    """The time a pass over a listing runs: the start of the day after its newest row."""
    return _day_after(listing.agg(F.max("listed_at").alias("t")).first()["t"])


def listing_facts(listing: DataFrame) -> tuple[dt.datetime, str | None]:
    """Run time and organized root of a listing, from one pass over it."""
    row = listing.agg(F.max("listed_at").alias("t"),
                      F.min(F.when(is_organized_root("root"), F.col("root"))).alias("r")).first()
    return _day_after(row["t"]), row["r"]


def _day_after(newest) -> dt.datetime:
    if newest is None:
        return dt.datetime.now(dt.timezone.utc)
    if newest.tzinfo is None:
        newest = newest.replace(tzinfo=dt.timezone.utc)
    newest = newest.astimezone(dt.timezone.utc)
    return dt.datetime(newest.year, newest.month, newest.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def rule_skip(rules: Rules) -> Column:
    """The action of a file that its name, folders and write time already settle, null for all others."""
    return (F.when(K.inflight_expr(rules), F.lit(S.SKIPPED_INFLIGHT))
            .when(~K.allowed_extension_expr(rules), F.lit(S.SKIPPED_EXTENSION))
            .when(K.excluded_expr(rules), F.lit(S.SKIPPED_EXCLUDED))
            .when(K.old_expr(rules), F.lit(S.SKIPPED_OLD)))


def hashed_source_files(listing: DataFrame, *rule_sets: Rules) -> DataFrame:
    """Newest row per source path with its hash; bytes are hashed in the scan
    stage and only when at least one rule set lets the file through."""
    rows = T.source_rows(listing)
    passes = reduce(or_, [rule_skip(rules).isNull() for rules in rule_sets])
    rows = rows.select(*T.LISTING_COLUMNS,
                       F.col("content").isNotNull().alias("readable"),
                       F.when(passes & F.col("content").isNotNull(),
                              content_hash("content")).alias("sha256"))
    return T.latest_per_path(rows)


def plan_normalization(listing: DataFrame, catalog, ledger: DataFrame,
                       rules: Rules, organized_root: str,
                       existing: DataFrame | None = None, feeds: bool = True) -> DataFrame:
    """One row per source file with labels, ``action`` and ``destination``.

    ``listing`` holds share_listing rows (repeats allowed), ``ledger`` the cleaned
    hashes copied before, ``existing`` the paths already present under the
    organized root (defaults to the organized rows of ``listing``). The rows of
    SKIPPED_INFLIGHT and SKIPPED_DUP files are included so they can be counted.
    Without ``feeds`` no name is matched to a feed and the feed columns stay empty.
    """
    files = materialize(K.prune_year_folders(hashed_source_files(listing, rules), rules))
    if existing is None:
        existing = T.organized_rows(listing).select("path")
    return plan_hashed(files, catalog, ledger, rules, organized_root, existing, feeds)


def plan_hashed(files: DataFrame, catalog, ledger: DataFrame, rules: Rules, organized_root: str,
                existing: DataFrame, feeds: bool = True) -> DataFrame:
    """The plan of :func:`plan_normalization` for stored ``files`` as :func:`hashed_source_files` gives them."""
    if catalog is not None and not isinstance(catalog, C.CatalogIndex):
        catalog = C.CatalogIndex(catalog)
    files = judged_files(files, ledger, rules)
    files = materialize(with_catalog_labels(files, catalog, rules)
                        .withColumn("destination", F.when(F.col("mid_action").isNull(), placed_at(organized_root))))
    open_files = files.filter(F.col("mid_action").isNull())

    planned = files
    if rules.dry_run:
        planned = planned.withColumn("claimed", F.lit(True))
    else:
        claims = claim_destinations(open_files.select("path", "destination"), existing)
        planned = planned.join(claims.select("path", "claimed"), "path", "left")
    if feeds and catalog is not None:
        reported = F.col("mid_action").isNull() | F.col("mid_action").isin(S.ERROR_READ, S.SKIPPED_NONINPUT)
        found = C.match_feed(files.filter(reported & F.col("client_key").isNotNull()), catalog)
        planned = planned.join(found.select("path", "enable_name", "client_code"), "path", "left")
    else:
        planned = planned.withColumns({"enable_name": F.lit(""), "client_code": F.lit("")})
    planned = planned.withColumn("action", final_action(rules))
    has_hash = F.col("action").isin(S.SKIPPED_DUP, S.SKIPPED_NONINPUT, S.SKIPPED_EXISTS,
                                    S.WOULD_COPY, S.COPIED)
    return planned.select(
        "path", "root", "dir_segs", "file_name", "size_bytes", "mtime", "system", "client",
        F.coalesce("enable_name", F.lit("")).alias("enable_name"),
        F.coalesce("client_code", F.lit("")).alias("client_code"),
        "kind", "action",
        F.when(has_hash, F.col("sha256")).alias("sha256"),
        "destination",
        extension("file_name").alias("extension"))


def planned_places(files: DataFrame, catalog, ledger: DataFrame, rules: Rules, organized_root: str,
                   existing: DataFrame) -> DataFrame:
    """``path``, ``action`` and ``destination`` as :func:`plan_hashed` gives them.

    Nothing else is returned, so only files that get a destination are labelled and carried on."""
    is_open = F.col("mid_action").isNull()
    needed = ("pinned_system", "dir_segs", "file_name", "bucket")
    files = materialize(judged_files(files, ledger, rules).select(
        "path", "mid_action", *[F.when(is_open, F.col(c)).alias(c) for c in needed]), "judged")
    places = materialize(with_catalog_labels(files.filter(is_open).drop("mid_action"), catalog, rules)
                         .select("path", placed_at(organized_root).alias("destination")), "places")
    claims = places.withColumn("claimed", F.lit(True)) if rules.dry_run else claim_destinations(places, existing)
    return files.select("path", "mid_action").join(claims, "path", "left").select(
        "path", final_action(rules).alias("action"), "destination")


def placed_at(organized_root: str) -> Column:
    """Where a labelled file belongs in the organized area."""
    return F.concat_ws("/", F.lit(organized_root.rstrip("/\\")), "system", "client", "bucket", "file_name")


def final_action(rules: Rules) -> Column:
    """The action of a judged file once it is known whether it has ``claimed`` its destination."""
    return (F.when(F.col("mid_action").isNotNull(), F.col("mid_action"))
            .when(~F.col("claimed"), F.lit(S.SKIPPED_EXISTS))
            .when(F.lit(rules.dry_run), F.lit(S.WOULD_COPY))
            .otherwise(F.lit(S.COPIED)))


def judged_files(files: DataFrame, ledger: DataFrame, rules: Rules) -> DataFrame:
    """Adds ``kind``, ``bucket`` and ``mid_action``: the action of a file that gets no destination, else null."""
    early = rule_skip(rules)
    files = files.withColumn("early_action", F.when(early.isNotNull(), early).when(~F.col("readable"), F.lit(S.ERROR_READ)))
    owners = hash_owners(files.filter(F.col("early_action").isNull()).select("sha256", "path"), ledger)
    # Files without a hash would all meet in the task of the null key, so they pass the join by.
    files = files.filter(F.col("sha256").isNotNull()).join(owners, "sha256", "left").unionByName(
        files.filter(F.col("sha256").isNull()), allowMissingColumns=True)
    files = files.withColumns({"kind": K.kind_expr(rules), "bucket": K.bucket_expr(rules)})
    is_dup = F.col("in_ledger") | (F.col("path") != F.col("winner_path"))
    noninput = F.lit(rules.input_only) & (F.col("kind") != S.INPUT_CANDIDATE)
    return files.withColumn("mid_action", F.when(F.col("early_action").isNotNull(), F.col("early_action"))
                            .when(is_dup, F.lit(S.SKIPPED_DUP))
                            .when(noninput, F.lit(S.SKIPPED_NONINPUT)))


def scan_summary(plan: DataFrame) -> DataFrame:
    """The nine counters of a pass, from the full plan (all actions)."""
    a = F.col("action")
    return plan.agg(
        F.count_if(a != S.SKIPPED_INFLIGHT).cast("long").alias("scanned"),
        F.count_if(a.isin(S.COPIED, S.WOULD_COPY)).cast("long").alias("copied"),
        F.count_if(a == S.SKIPPED_DUP).cast("long").alias("dup"),
        F.count_if(a == S.SKIPPED_EXISTS).cast("long").alias("existed"),
        F.count_if(a == S.SKIPPED_INFLIGHT).cast("long").alias("inflight"),
        F.count_if(a == S.SKIPPED_OLD).cast("long").alias("old"),
        F.count_if(a.isin(S.SKIPPED_EXTENSION, S.SKIPPED_EXCLUDED)).cast("long").alias("excluded"),
        F.count_if(a == S.SKIPPED_NONINPUT).cast("long").alias("non_input"),
        F.count_if(a == S.ERROR_READ).cast("long").alias("errors"))


def visible(plan: DataFrame) -> DataFrame:
    """Plan rows that are reported per file (inflight and duplicate files are only counted)."""
    return plan.filter(~F.col("action").isin(S.SKIPPED_INFLIGHT, S.SKIPPED_DUP))


@dataclass(frozen=True)
class PassOutputs:
    """Where a normalization pass records what it did. Each folder gets one
    ``run=<scan time>`` partition per pass."""

    inventory_dir: str
    ledger_dir: str
    counters_dir: str
    failures_dir: str | None = None


def run_id(scan_time: dt.datetime) -> str:
    return scan_time.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def _write_run(df: DataFrame, folder: str, run: str) -> None:
    """Replace one run's partition of a Parquet folder, leaving other runs alone."""
    (df.withColumn("run", F.lit(run)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(folder))


def copy_planned(plan: DataFrame, run: StepRun, locate: Callable[[str], Column] = F.col) -> tuple[DataFrame, DataFrame]:
    """The stored plan of a pass and, per copied file, ``copy_outcome`` and ``copy_error``.

    The plan is written before the first copy. A pass that stopped goes on with it: planned anew, the
    files already copied would find their own copies in the way."""
    plan = run.part("planned", lambda: plan)
    copies = plan.filter(F.col("action") == S.COPIED).select(
        F.col("path").alias("key"), locate("path").alias("source"), locate("destination").alias("target"),
        F.col("sha256").alias("expected_sha256"))
    return plan, run.part("copies", lambda: transfer(copies, COPY, overwrite=False)).select(
        F.col("key").alias("path"), F.col("outcome").alias("copy_outcome"), F.col("error").alias("copy_error"))


def run_normalization(plan: DataFrame, outputs: PassOutputs, scan_time: dt.datetime,
                      locate: Callable[[str], Column] | None = None, run: StepRun | None = None) -> DataFrame:
    """Carry out a planned pass: copy, record and count.

    The plan is written once and every effect reads the written rows. COPIED
    files are copied from their source path to their destination (sources are
    only read; a destination holding other bytes is never replaced). The
    inventory CSV, the hashes of files whose copy completed and the nine
    counters are written to this run's partition of their folders. A pass that
    stopped is called again with the same ``run``: it repeats nothing that
    finished and records what an unbroken pass would have. Without ``run`` the
    plan lasts as long as this process.
    A copy that fails turns its file into a read error in the returned rows, the
    inventory and the counters, and ``failures_dir``, if given, keeps its planned
    destination, hash and error for the next pass.
    ``locate`` maps a path column to the path the executors open (identity by
    default). Returns the plan with the copy outcome and error of each file.
    """
    spark = plan.sparkSession
    run = run or StepRun(spark, scratch_dir(spark, "normalize"))
    plan, outcomes = copy_planned(plan, run, locate or F.col)
    name = run_id(scan_time)
    planned = plan.join(outcomes, "path", "left")
    failed = F.col("copy_outcome").eqNullSafe("FAILED")
    if outputs.failures_dir:
        _write_run(planned.filter(failed).select("path", "destination", "sha256", F.col("copy_error").alias("error")),
                   outputs.failures_dir, name)
    done = run.part("done", lambda: planned.withColumns({
        "action": F.when(failed, F.lit(S.ERROR_READ)).otherwise(F.col("action")),
        "sha256": F.when(~failed, F.col("sha256")), "destination": F.when(~failed, F.col("destination"))}))
    write_inventory(inventory_rows(done, scan_time), outputs.inventory_dir, name)
    _write_run(done.filter(F.col("copy_outcome") == "DONE").select("sha256").distinct(), outputs.ledger_dir, name)
    _write_run(scan_summary(done).withColumn("scan_time", F.lit(scan_time).cast("timestamp")),
               outputs.counters_dir, name)
    return done


def read_outputs(spark: SparkSession, outputs: PassOutputs) -> DataFrame:
    """What the passes so far have recorded: ``run`` id, ``record``, ``item``, ``value``, ``sha256``, ``destination``.

    An INVENTORY record is a reported file with its action, hash and place, a LEDGER record a hash that the run
    added, and a COUNTER record one of its nine counts. Columns without a value are null."""
    text = lambda column: F.nullif(F.col(column), F.lit(""))
    blank = F.lit(None).cast("string")
    inventory = read_inventory(spark, outputs.inventory_dir, with_run=True).select(
        "run", F.lit("INVENTORY").alias("record"), F.col("SourceFullPath").alias("item"), text("Action").alias("value"),
        text("Sha256").alias("sha256"), text("NormalizedPath").alias("destination"))
    stored = lambda folder: spark.read.parquet(folder).withColumn("run", F.col("run").cast("string"))
    ledger = stored(outputs.ledger_dir).select("run", F.lit("LEDGER"), F.upper("sha256"), blank, blank, blank)
    counted = F.explode(F.create_map(*[part for name in COUNTERS for part in (F.lit(name), F.col(name).cast("string"))]))
    counters = stored(outputs.counters_dir).select("run", counted.alias("item", "value")).select(
        "run", F.lit("COUNTER"), "item", "value", blank, blank)
    return inventory.union(ledger).union(counters)


# ---------------------------------------------------------------- jobs over stored tables

class ShareTables:
    """The inputs of a normalization pass read from a tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.listing = T.read_table(spark, tables_dir, T.LISTING)
        self.catalog = reference_catalog(spark, tables_dir)
        self.ledger = T.clean_ledger(T.read_table(spark, tables_dir, T.LEDGER))
        self.now, root = listing_facts(self.listing)
        self.organized_root = root or "organized"


def reference_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog built once per job and kept in memory: it is a small
    reference table read by several joins of the same plan."""
    return C.build_catalog(T.read_table(spark, tables_dir, T.CATALOG_SHEETS)).cache()


def default_rules(now: dt.datetime) -> Rules:
    return Rules(now=now)


def full_plan(spark: SparkSession, tables_dir: str, feeds: bool = True) -> DataFrame:
    t = ShareTables(spark, tables_dir)
    return plan_normalization(t.listing, t.catalog, t.ledger, default_rules(t.now), t.organized_root, feeds=feeds)


def normalize_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A normalization pass with default rules: one row per reported source file."""
    return visible(full_plan(spark, tables_dir)).select(*PLAN_COLUMNS)


def plan_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run, input-only pass with minimum year 2026 in modified mode: what would be copied where."""
    t = ShareTables(spark, tables_dir)
    rules = Rules(now=t.now, dry_run=True, input_only=True, min_year=2026)
    plan = plan_normalization(t.listing, t.catalog, t.ledger, rules, t.organized_root, feeds=False)
    return visible(plan).select("path", "system", "client", "kind", "action", "sha256", "destination")


def scan_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine counters of a default normalization pass."""
    return scan_summary(full_plan(spark, tables_dir, feeds=False))


def claim_destinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which planned copies claim their destination (the rest find it taken)."""
    plan = full_plan(spark, tables_dir, feeds=False)
    cands = plan.filter(F.col("action").isin(S.COPIED, S.SKIPPED_EXISTS))
    return cands.select("path", "destination", (F.col("action") == S.COPIED).alias("claimed"))


def update_ledger_plan(ledger: DataFrame, plan: DataFrame) -> DataFrame:
    """Known hashes plus those of files copied in the pass, one row per hash."""
    copied = plan.filter(F.col("action") == S.COPIED).select("sha256")
    return ledger.select("sha256").unionByName(copied).distinct()


def update_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ShareTables(spark, tables_dir)
    plan = plan_normalization(t.listing, t.catalog, t.ledger, default_rules(t.now), t.organized_root, feeds=False)
    return update_ledger_plan(t.ledger, plan)
