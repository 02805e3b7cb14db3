"""Rename and upload queues on invented rows."""

import datetime as dt

from filegrain import status as S
from filegrain.operators import promote as P


def test_name_collisions_take_lowest_free_suffix(spark):
    listed = spark.createDataFrame([("/o/A/a.txt",), ("/o/A/a_2.txt",), ("/o/B/z.txt",)], "path string")
    jobs = spark.createDataFrame([(1, "/o/A", "a.txt"), (2, "/o/A", "A.TXT"), (3, "/o/B", "b.txt"),
                                  (4, "/o/B", "b.txt"), (5, "/o/B", "b_1.txt")],
                                 "detail_id long, target_folder string, new_name string")
    got = {r["detail_id"]: r["final_name"] for r in P.resolve_name_collisions(jobs, listed).collect()}
    assert got == {1: "a_1.txt", 2: "A_3.TXT", 3: "b.txt", 4: "b_2.txt", 5: "b_1.txt"}


def test_upload_queue_errors(spark):
    schema = ("detail_id long, approval_status string, rename_status string, ingestion_status string, "
              "file_status string, current_path string, current_file_name string, last_modified timestamp")
    base = (S.APPROVED, S.NOT_REQUIRED, S.NOT_STARTED, S.APPROVED)
    t = dt.datetime(2026, 1, 2)
    details = spark.createDataFrame([
        (1,) + base + ("/r/organized/M/C/2026_01/f_010226.txt", "f_010226.txt", t),
        (2,) + base + (" ", "g.txt", t),
        (3,) + base + ("/r/organized/M/C/2026_01/gone.txt", "gone.txt", t),
        (4,) + base + ("/r/organized/M/C/2026_01/empty.txt", "empty.txt", t),
        (5, S.APPROVED, S.READY, S.NOT_STARTED, S.APPROVED, "/x", "x", t),
    ], schema)
    listed = spark.createDataFrame([("/r/organized/M/C/2026_01/f_010226.txt", 10),
                                    ("/r/organized/M/C/2026_01/empty.txt", 0)], "path string, size_bytes long")
    got = {r["detail_id"]: (r["position"], r["error"]) for r in P.upload_queue(details, listed).collect()}
    assert got == {1: (1, None), 2: (2, P.ERR_PATH_EMPTY), 3: (3, P.ERR_NOT_FOUND), 4: (4, P.ERR_FILE_EMPTY)}
    out = {r["detail_id"]: r for r in P.upload_outcomes(P.upload_queue(details, listed), "stage://s").collect()}
    assert out[1]["outcome"] == P.UPLOADED
    assert out[1]["stage_path"] == "stage://s/M/M_C/2026_01/M_C_f_010226_20260102.txt"
    assert out[1]["archive_path"] == "/r/archive/M/C/2026_01/f_010226.txt"
    assert out[3]["outcome"] == S.FAILED and out[3]["stage_path"] is None


def test_stage_clash_lowest_id_wins(spark):
    t = dt.datetime(2026, 1, 2)
    queue = spark.createDataFrame([
        (1, "/r/organized/M/C/2026_01/a b.txt", "a b.txt", t, None),
        (2, "/r/organized/M/C/2026_01/a_b.txt", "a_b.txt", t, None),
    ], "detail_id long, current_path string, current_file_name string, last_modified timestamp, error string")
    got = {r["detail_id"]: (r["outcome"], r["error"]) for r in P.upload_outcomes(queue, "stage://s").collect()}
    assert got == {1: (P.UPLOADED, None), 2: (S.FAILED, P.ERR_STAGE_CLASH)}


def test_free_names_do_not_read_the_whole_listing_again(spark, tmp_path):
    folder = str(tmp_path / "listed")
    spark.createDataFrame([("/o/A/a.txt",), ("/o/B/z.txt",)], "path string").write.parquet(folder)
    jobs = spark.createDataFrame([(1, "/o/A", "a.txt")], "detail_id long, target_folder string, new_name string")
    names = P.resolve_name_collisions(jobs, spark.read.parquet(folder))
    assert not [file for file in names.inputFiles() if folder in file]
    assert [r["final_name"] for r in names.collect()] == ["a_1.txt"]
