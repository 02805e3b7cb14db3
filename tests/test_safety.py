"""Moves and copies that stop half-way or meet changed files, deep trees, and tables of several files."""

import datetime as dt
import hashlib
import os
import time

import pytest

from filegrain.operators.promote import resolve_name_collisions, stage_path_clashes, upload_outcomes
from filegrain.operators.transfer import COPY, MOVE, transfer


def put(path, data):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return str(path)


def sha(data):
    return hashlib.sha256(data).hexdigest().upper()


def run(spark, mode, rows, **options):
    jobs = spark.createDataFrame(rows, "key string, source string, target string, expected_sha256 string")
    return {r["key"]: (r["outcome"], r["error"], r["attempts"]) for r in transfer(jobs, mode, **options).collect()}


@pytest.mark.parametrize("overwrite", [False, True])
def test_a_move_that_stopped_before_deleting_is_finished(spark, tmp_path, overwrite):
    source, target = put(tmp_path / "a", b"same"), put(tmp_path / "to/a", b"same")
    for expected in (None, sha(b"same")):
        assert run(spark, MOVE, [("a", source, target, expected)], overwrite=overwrite)["a"][0] == "DONE"
        assert not os.path.exists(source) and open(target, "rb").read() == b"same"


def test_without_a_hash_a_missing_source_is_no_finished_move(spark, tmp_path):
    target = put(tmp_path / "to/a", b"some other file")
    assert run(spark, MOVE, [("a", str(tmp_path / "a"), target, None)], overwrite=True)["a"][:2] == ("FAILED", "Source not found")


def test_moving_a_file_onto_itself_keeps_it(spark, tmp_path):
    source = put(tmp_path / "a", b"only copy")
    os.symlink(source, tmp_path / "link")
    targets = [source, f"{tmp_path}/./a", str(tmp_path / "link")]
    for target in targets:
        for expected, outcome in ((None, "DONE"), (sha(b"only copy"), "DONE"), (sha(b"other"), "FAILED")):
            assert run(spark, MOVE, [("a", source, target, expected)], overwrite=True)["a"][0] == outcome
            assert open(source, "rb").read() == open(target, "rb").read() == b"only copy"


def test_a_source_changed_since_listing_is_neither_copied_nor_deleted(spark, tmp_path):
    source, target = put(tmp_path / "not found", b"new"), str(tmp_path / "to/a")
    for mode in (COPY, MOVE):
        assert run(spark, mode, [("a", source, target, sha(b"old"))], attempts=3)["a"] == ("FAILED", "Source changed", 1)
        assert os.path.exists(source) and os.listdir(tmp_path / "to") == []


def test_other_bytes_at_the_target_stay_without_overwrite(spark, tmp_path):
    source, target = put(tmp_path / "a", b"new"), put(tmp_path / "to/a", b"other")
    assert run(spark, MOVE, [("a", source, target, None)])["a"][0] == "FAILED"
    assert open(target, "rb").read() == b"other" and os.path.exists(source)
    assert run(spark, MOVE, [("a", source, target, None)], overwrite=True)["a"][0] == "DONE"
    assert open(target, "rb").read() == b"new" and not os.path.exists(source)


def test_temporary_errors_are_tried_again_whatever_the_file_is_called(spark, tmp_path):
    (tmp_path / "not found.txt").mkdir()
    found = run(spark, COPY, [("a", str(tmp_path / "not found.txt"), str(tmp_path / "b"), None)], attempts=2)
    assert found["a"] == ("FAILED", "Source not readable", 2)


def test_failed_files_of_a_batch_wait_together(spark, tmp_path):
    rows = []
    for i in range(12):
        (tmp_path / f"folder{i}").mkdir()
        rows.append((str(i), str(tmp_path / f"folder{i}"), str(tmp_path / "to" / str(i)), None))
    rows.append(("file", put(tmp_path / "file", b"x"), str(tmp_path / "to/file"), None))
    started = time.monotonic()
    found = run(spark, COPY, rows, attempts=3, retry_wait=1.0, partitions=1)
    assert time.monotonic() - started < 12  # one after the other they would wait 24 seconds
    assert found.pop("file") == ("DONE", None, 1)
    assert set(found.values()) == {("FAILED", "Source not readable", 3)}


def test_only_suffixes_written_like_ours_take_a_number(spark):
    jobs = spark.createDataFrame([(1, "/o", "a.txt"), (2, "/o", "a.txt")], "detail_id long, target_folder string, new_name string")
    listed = spark.createDataFrame([("/o/a.txt",), ("/o/a_01.txt",), ("/o/a_2.txt",)], "path string")
    assert sorted(r["final_name"] for r in resolve_name_collisions(jobs, listed).collect()) == ["a_1.txt", "a_3.txt"]


def test_files_outside_the_organized_area_are_not_archived(spark):
    columns = ("detail_id long, current_path string, current_file_name string, file_extension string, "
               "last_modified timestamp, error string")
    queue = spark.createDataFrame([(1, "//h/elsewhere/a.txt", "a.txt", ".txt", None, None)], columns)
    row = upload_outcomes(queue, "/stage").first()
    assert (row["outcome"], row["error"], row["archive_path"]) == ("FAILED", "Path outside organized root", None)


def test_the_first_job_of_a_stage_path_wins_whatever_the_case(spark):
    folder = "//h/curated/organized/S1/Acme/2026_11/"
    names = ["new-daily 20261105.txt", "NEW_daily_20261105.TXT", "other_20261105.txt"]
    rows = [(i, folder + name, name, ".txt", dt.datetime(2026, 11, 5)) for i, name in enumerate(names, 1)]
    rows += [(i, "//h/elsewhere/a.txt", "a.txt", ".txt", dt.datetime(2026, 11, 5)) for i in (8, 9)]
    jobs = spark.createDataFrame(rows, "detail_id long, current_path string, current_file_name string, "
                                       "file_extension string, last_modified timestamp")
    assert [(r["detail_id"], r["winner_id"]) for r in stage_path_clashes(jobs, "/stage").collect()] == [(2, 1)]
