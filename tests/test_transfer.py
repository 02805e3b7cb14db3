"""Removing staged files never touches anything outside the stage."""

import os
import tempfile

from pyspark.sql import functions as F

from filegrain.operators.transfer import COPY, disk_hashes, purge_staged, transfer


def test_purge_is_confined_to_the_stage(spark):
    base = tempfile.mkdtemp(prefix="purge-")
    stage = os.path.join(base, "stage")
    files = {os.path.join(stage, "MCD1", "a.txt"), os.path.join(stage, "MCD1", "b.txt"),
             os.path.join(base, "keep.txt"), os.path.join(base, "stage-other", "c.txt")}
    for path in files:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"made up for the test")
    named = [os.path.join(stage, "MCD1", "a.txt"), os.path.join(stage, "MCD1", "gone.txt"),
             os.path.join(base, "keep.txt"), os.path.join(stage + "-other", "c.txt"),
             os.path.join(stage, "..", "keep.txt")]
    paths = spark.createDataFrame([(p,) for p in named], "stage_path string")
    got = {r.stage_path: r.removed for r in purge_staged(paths, stage).collect()}
    assert got == {named[0]: True, named[1]: False, named[2]: False, named[3]: False, named[4]: False}
    assert not os.path.exists(named[0])
    assert all(os.path.exists(p) for p in files - {named[0]})


def test_work_on_files_is_shared_by_many_tasks(spark):
    """The rows that name files are few bytes, so by their size a single task would do all the reading and copying."""
    names = spark.range(200).select(F.concat(F.lit("/nowhere/"), "id").alias("path"))
    jobs = names.select(F.col("path").alias("key"), F.col("path").alias("source"), F.col("path").alias("target"))
    for files in (disk_hashes(names), transfer(jobs, COPY)):
        assert files.select(F.spark_partition_id()).distinct().count() > 4
