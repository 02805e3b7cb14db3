"""Laws of the jobs over the smallest stored tables."""

from pyspark.sql import functions as F

from filegrain import status as S
from filegrain.plans import labels, normalize, registration, review


def test_scan_summary_law(spark, small_tables):
    s = normalize.scan_summary_job(spark, small_tables).first().asDict()
    assert s["scanned"] == sum(v for k, v in s.items() if k not in ("scanned", "inflight"))


def test_normalize_one_row_per_reported_file(spark, small_tables):
    plan = normalize.normalize_share(spark, small_tables)
    assert plan.count() == plan.select("path").distinct().count()
    copied = plan.filter(F.col("action") == S.COPIED)
    assert copied.count() == copied.select(F.lower("destination")).distinct().count()
    assert copied.count() == copied.select("sha256").distinct().count()


def test_dedup_one_winner_per_hash(spark, small_tables):
    d = labels.dedup_content(spark, small_tables)
    winners = d.filter(F.col("status") == "WINNER")
    assert winners.count() == winners.select("sha256").distinct().count()
    bad = d.filter((F.col("status") == "DUPLICATE") & F.col("winner_path").isNull()).count()
    assert bad == 0


def test_registration_is_idempotent_per_hash(spark, small_tables):
    new = registration.register_details(spark, small_tables)
    assert new.count() == new.select("file_hash").distinct().count()


def test_recent_activity_keeps_at_most_100(spark, small_tables):
    r = review.recent_activity(spark, small_tables)
    assert r.groupBy("folder_id").count().agg(F.max("count")).first()[0] <= 100
