"""One transfer job that moves bytes on the executors.

Planning decides what should move; this job does it and returns one outcome
row per planned file. Jobs are spread over tasks with ``repartition`` and each
task handles its rows with ``mapInPandas`` (file I/O needs Python). A task may
run twice after a lost executor, so every step is safe to repeat:

* copies go to a temporary name in the target folder, are hashed on the way and
  get their name only if the bytes are the expected ones;
* a source is deleted only once its target holds the same bytes, so a move that
  stopped in between is finished by running it again;
* a copy whose target already holds the expected bytes is not rewritten;
* where source and target are one file, by whatever names, nothing is written or deleted;
* a missing source counts as moved only if the target holds the hash that the job names.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filegrain.session import materialize

COPY = "copy"
MOVE = "move"
DELETE = "delete"

OUTCOME_SCHEMA = ("key string, source string, target string, outcome string, error string, "
                  "attempts int")

READ_CHUNK = 1 << 20


def sha256_file(path: str) -> str:
    """Upper-hex SHA-256 of a file, read in chunks."""
    digest = hashlib.sha256()
    with open(path, "rb") as fh:
        for chunk in iter(lambda: fh.read(READ_CHUNK), b""):
            digest.update(chunk)
    return digest.hexdigest().upper()


class SourceChanged(Exception):
    """The source no longer holds the bytes it was listed with."""


# Errors that trying again does not mend.
LASTING = (FileNotFoundError, FileExistsError, SourceChanged)


def _copy_hashed(source: str, target: str) -> str:
    """Copy the bytes of a file, returning their upper-hex SHA-256."""
    digest = hashlib.sha256()
    try:
        read = open(source, "rb")
    except OSError as error:
        raise PermissionError("Source not readable") from error
    with read, open(target, "xb") as write:
        for chunk in iter(lambda: read.read(READ_CHUNK), b""):
            digest.update(chunk)
            write.write(chunk)
    return digest.hexdigest().upper()


def file_tasks(files: DataFrame) -> int:
    """How many tasks share work on files. The rows that name them are few bytes, so by size all would meet in a few tasks."""
    return 4 * files.sparkSession.sparkContext.defaultParallelism


def disk_hashes(paths: DataFrame, locate=None) -> DataFrame:
    """``path``, ``exists`` and ``sha256`` (upper hex) of every distinct path, read on the executors.

    A path that holds no readable file has no hash. ``locate`` maps the path column to the path that
    executors open (identity by default)."""
    def read(batches):
        for pdf in batches:
            found = []
            for place in pdf["place"]:
                try:
                    found.append(sha256_file(place) if place else None)
                except OSError:
                    found.append(None)
            yield pd.DataFrame({"path": pdf["path"], "exists": [bool(p) and os.path.lexists(p) for p in pdf["place"]],
                                "sha256": found})

    named = paths.select("path").repartition(file_tasks(paths), "path").distinct().select("path", (locate or F.col)("path").alias("place"))
    return named.mapInPandas(read, "path string, exists boolean, sha256 string")


def _same_bytes(path: str, other: str, expected: str | None) -> bool:
    """Whether ``path`` holds the expected bytes, or those of ``other`` if none are given."""
    if expected:
        return sha256_file(path) == expected
    return os.path.getsize(path) == os.path.getsize(other) and sha256_file(path) == sha256_file(other)


def _place(source: str, target: str, overwrite: bool, expected: str | None) -> None:
    """Copy ``source`` beside ``target``, check the bytes, then give them the target's name.

    Without ``overwrite`` the name is taken by a hard link, which fails if
    another task took it meanwhile."""
    folder = os.path.dirname(target)
    if folder:
        os.makedirs(folder, exist_ok=True)
    part = os.path.join(folder, f".{uuid.uuid4().hex}.part")
    try:
        copied = _copy_hashed(source, part)
        if expected and copied != expected:
            raise SourceChanged("Source changed")
        if overwrite:
            os.replace(part, target)
        else:
            os.link(part, target)
    finally:
        if os.path.exists(part):
            os.remove(part)


def _one(source, target, mode, overwrite, expected) -> str:
    """Do one transfer and return its outcome; raises what went wrong."""
    if mode == DELETE:
        if source and os.path.isfile(source):
            os.remove(source)
            return "REMOVED"
        return "ABSENT"
    if not source or not target:
        raise FileNotFoundError("Path is empty")
    placed = os.path.isfile(target)
    if not os.path.exists(source):
        if mode == MOVE and placed and expected and sha256_file(target) == expected:
            return "DONE"
        raise FileNotFoundError("Source not found")
    if not os.path.isfile(source):
        raise PermissionError("Source not readable")
    if placed and os.path.samefile(source, target):
        if expected and sha256_file(source) != expected:
            raise SourceChanged("Source changed")
        return "DONE"
    if placed and _same_bytes(target, source, expected) and (mode == COPY or _same_bytes(source, target, expected)):
        if mode == MOVE:
            os.remove(source)
        return "DONE"
    if placed and not overwrite:
        raise FileExistsError(f"Target exists: {target}")
    _place(source, target, overwrite, expected)
    if mode == MOVE:
        if not _same_bytes(target, source, expected):
            raise SourceChanged("Source changed")
        os.remove(source)
    return "DONE"


def _message(error: Exception) -> str:
    if isinstance(error, OSError) and error.errno is not None:
        return f"{type(error).__name__}: {error}"
    return str(error)


def _transfer_fn(mode: str, overwrite: bool, attempts: int, retry_wait: float):
    def run(batches):
        for pdf in batches:
            rows = list(pdf.itertuples(index=False))
            found, left = [None] * len(rows), range(len(rows))
            for used in range(1, attempts + 1):
                again = []
                for i in left:
                    row = rows[i]
                    try:
                        outcome = _one(row.source, row.target, mode, overwrite, getattr(row, "expected_sha256", None))
                        found[i] = (str(row.key), row.source, row.target, outcome, None, used)
                    except Exception as exc:
                        found[i] = (str(row.key), row.source, row.target, "FAILED", _message(exc), used)
                        if not isinstance(exc, LASTING):
                            again.append(i)
                left = again
                if not left:
                    break
                if used < attempts:
                    time.sleep(retry_wait)
            yield pd.DataFrame(found, columns=["key", "source", "target", "outcome", "error", "attempts"])
    return run


def transfer(jobs: DataFrame, mode: str, overwrite: bool = False, attempts: int = 1,
             retry_wait: float = 0.0, partitions: int | None = None) -> DataFrame:
    """Run file transfers; ``jobs`` has key, source, target and optionally expected_sha256.

    Returns key, source, target, outcome (DONE, FAILED, REMOVED, ABSENT), error
    and attempts. Files that failed are tried again together, ``retry_wait`` seconds
    after the other files of their batch. ``partitions`` sets how many tasks share the work.
    """
    cols = [F.col("key").cast("string").alias("key"), F.col("source").cast("string").alias("source"),
            F.col("target").cast("string").alias("target")]
    if "expected_sha256" in jobs.columns:
        cols.append(F.col("expected_sha256"))
    jobs = jobs.select(*cols)
    jobs = jobs.repartition(partitions) if partitions else jobs.repartition(file_tasks(jobs), "key")
    return jobs.mapInPandas(_transfer_fn(mode, overwrite, attempts, retry_wait), OUTCOME_SCHEMA)


def purge_staged(paths: DataFrame, stage_root: str, locate=None) -> DataFrame:
    """Remove named files from the stage, never touching anything outside it.

    ``paths`` has ``stage_path``. A path is inside the stage when it starts with
    the stage root and a separator and has no ``..`` segment; other paths are
    reported and left alone. ``locate`` maps a stage path column name to the
    path the executors open (identity by default). Returns stage_path and
    removed (the file was inside the stage and existed).
    """
    root = stage_root.rstrip("/")
    p = F.col("stage_path")
    inside = p.startswith(root + "/") & ~p.rlike(r"(^|[/\\])\.\.([/\\]|$)")
    loc = locate or F.col
    named = paths.select("stage_path").distinct().withColumn("_inside", inside)
    jobs = named.filter("_inside").select(F.col("stage_path").alias("key"), loc("stage_path").alias("source"),
                                          F.lit("").alias("target"))
    done = materialize(transfer(jobs, DELETE), "purge").select(
        F.col("key").alias("stage_path"), (F.col("outcome") == "REMOVED").alias("removed"))
    return named.join(done, "stage_path", "left").select(
        "stage_path", F.coalesce("removed", F.lit(False)).alias("removed"))
