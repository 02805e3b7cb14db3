"""The three date readers on documented example names."""

import pytest

from pyspark.sql import functions as F

from filegrain.functions import dates

EXAMPLES = [
    # name, bucketing period, validation pattern, business date
    ("A_20250630.csv", "2025_06", "20250630", "2025-06-30"),
    ("A_06302025.csv", "2025_06", "06302025", "2025-06-30"),
    ("A_063025.csv", "2025_06", "063025", "2025-06-30"),
    ("A_010226_20250630.csv", "2025_06", "20250630", "2025-06-30"),
    ("A_023126.csv", "2026_02", None, None),
    ("A_999999_063025.csv", "2025_06", None, "2025-06-30"),
    ("A_010129.csv", None, "010129", "2029-01-01"),
    ("A_19990704.csv", None, "19990704", None),
    ("A 2025-07-04.csv", None, "2025-07-04", "2025-07-04"),
    ("A_2025-07-04.csv", None, None, "2025-07-04"),
    ("A 07-04-2025.csv", None, "07-04-2025", None),
    ("A 07-04-25.csv", None, None, None),
    ("A 20250704194510.csv", None, None, None),
    ("A March 2025.csv", None, "March 2025", "2025-03-01"),
    ("A Jul2025.csv", None, "Jul2025", None),
    ("A Jul-04-2025.csv", None, "Jul-04-2025", "2004-07-01"),
    ("A_04-Apr-26.csv", None, None, "2026-04-04"),
    ("A notes.csv", None, None, None),
]


@pytest.fixture(scope="module")
def readings(spark):
    df = spark.createDataFrame([(e[0],) for e in EXAMPLES], "n string")
    rows = df.select("n", dates.filename_period("n", 2026).alias("period"),
                     dates.date_pattern("n").alias("pattern"),
                     dates.name_business_date("n").cast("string").alias("business")).collect()
    return {r["n"]: r for r in rows}


@pytest.mark.parametrize("name,period,pattern,business", EXAMPLES)
def test_readers(readings, name, period, pattern, business):
    r = readings[name]
    assert (r["period"], r["pattern"], r["business"]) == (period, pattern, business)


def test_month_bucket_forces_min_year(spark):
    import datetime as dt
    df = spark.createDataFrame([
        ("NB_20250102.txt", ["MCD1", "x"], dt.datetime(2027, 1, 5)),
        ("NB.txt", ["MCD1", "2025"], dt.datetime(2027, 3, 5)),
        ("NB.txt", ["MCD1", "x"], dt.datetime(2027, 3, 5)),
        ("NB_010226.txt", ["MCD1"], dt.datetime(2026, 3, 5)),
    ], "n string, segs array<string>, m timestamp")
    got = [r[0] for r in df.select(dates.month_bucket("n", "segs", "m", year_from_modified=True,
                                                      min_year=2026, max_year=2028)).collect()]
    assert got == ["2026_01", "2026_03", "2027_03", "2026_03"]


def test_business_date_falls_back_to_write_date(spark):
    import datetime as dt
    df = spark.createDataFrame([("notes.csv", dt.datetime(2026, 2, 3, 23, 0))], "n string, m timestamp")
    assert str(df.select(dates.business_date("n", "m")).first()[0]) == "2026-02-03"


def test_impossible_dates_are_not_business_dates(spark):
    import datetime as dt
    df = spark.createDataFrame([("A_20250230.csv",), ("A_2025-2-30_x.csv",), ("A_31-Feb-2025.csv",)], "n string")
    got = [r[0] for r in df.select(dates.name_business_date("n")).collect()]
    # 31-Feb is no date, but the month-year family still reads "Feb-2025" as its first day.
    assert got == [None, None, dt.date(2025, 2, 1)]


def test_a_year_folder_is_four_digits_and_nothing_else(spark):
    names = ["2019", "1999", "2019\n", "20190", " 2019", "2119"]
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    assert [r["name"] for r in rows.where(F.col("name").rlike(dates.YEAR_FOLDER)).collect()] == ["2019", "1999"]
