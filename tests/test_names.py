"""Name, path and template expressions."""

import datetime as dt

from filegrain.functions import names, paths


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def test_extension_and_stem(spark):
    rows = [("a.TXT", ".TXT", "a"), ("a.", "", "a"), ("noext", "", "noext"), (".hidden", ".hidden", ""),
            ("a.b.csv", ".csv", "a.b")]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    got = df.select(names.extension("v"), names.stem("v")).collect()
    assert [(g[0], g[1]) for g in got] == [(r[1], r[2]) for r in rows]


def test_safe_name(spark):
    assert one(spark, names.safe_name("v"), ' a<b>:c*? ') == "a_b__c__"
    assert one(spark, names.safe_name("v"), "..x..") == "x"
    assert one(spark, names.safe_name("v"), "   ") == "UNKNOWN"
    assert one(spark, names.safe_name("v"), None) == "UNKNOWN"


def test_norm_key(spark):
    assert one(spark, names.norm_key("v"), "  Alder   Clinic ") == "ALDER CLINIC"


def test_zone_paths(spark):
    p = "//host/curated/organized/MCD1/A/2026_03/f.txt"
    assert one(spark, paths.quarantine_path("v"), p) == "//host/curated/quarantine/MCD1/A/2026_03/f.txt"
    assert one(spark, paths.archive_path("v"), "C:\\x\\Organized\\M\\f.txt") == "C:\\x\\archive\\M\\f.txt"
    assert one(spark, paths.zone_error("v"), "/elsewhere/f.txt") == paths.OUTSIDE_ORGANIZED


def test_stage_name_example(spark):
    df = spark.createDataFrame([("/r/organized/MCD1/Alder Clinic/2026_03/new (v2) 010226.TXT",
                                 "new (v2) 010226.TXT", dt.date(2026, 1, 2))], "p string, n string, d date")
    got = df.select(paths.stage_parts("p", "n", "d", "stage://s").alias("s")).first()["s"]
    assert got["stage_folder"] == "MCD1/MCD1_Alder_Clinic/2026_03"
    assert got["stage_file"] == "MCD1_Alder_Clinic_new_v2_010226_20260102.TXT"
    assert got["stage_path"] == "stage://s/MCD1/MCD1_Alder_Clinic/2026_03/MCD1_Alder_Clinic_new_v2_010226_20260102.TXT"


def test_folder_identity(spark):
    assert one(spark, paths.client_code("v"), " Alder  Clinic ") == "ALDER__CLINIC"
    import hashlib
    want = hashlib.sha256("/R/MCD1/A/2026_03".encode()).hexdigest()
    assert one(spark, paths.folder_hash("v"), " /r/MCD1/a/2026_03 ") == want


def test_parts_of_a_path_for_either_separator(spark):
    paths = spark.createDataFrame([("/a/b.txt",), ("a\\b/c\\d é",), ("plain",), ("a/",), ("/a",), ("",), (None,)], "path string")
    got = [tuple(r) for r in paths.select(names.parent_folder("path"), names.last_segment("path")).collect()]
    assert got == [("/a", "b.txt"), ("a\\b/c", "d é"), ("plain", "plain"), ("a", ""), ("", "a"), ("", ""), (None, None)]
