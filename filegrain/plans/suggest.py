"""Jobs that save people work: suggested review decisions, suggested feeds, and the effect of new rules before they go live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filegrain.operators import catalog as C
from filegrain.operators import classify as K
from filegrain.operators import suggest
from filegrain.plans import normalize as N
from filegrain.rules import Rules, shipped_rules
from filegrain.session import materialize
from filegrain.sources import tables as T


def suggest_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What past decisions suggest for each pending file, so that reviewers see to the uncertain ones."""
    return suggest.suggest_decisions(T.read_table(spark, tables_dir, T.DETAILS), T.read_table(spark, tables_dir, T.FOLDERS))


def suggest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates for files of catalog clients that the default rules let through and no pattern matches."""
    listing = T.read_table(spark, tables_dir, T.LISTING)
    rules = N.default_rules(N.run_time(listing))
    catalog = C.CatalogIndex(N.reference_catalog(spark, tables_dir))
    files = materialize(T.source_files(listing).filter(N.rule_skip(rules).isNull())
                        .select("path", "dir_segs", "file_name", "mtime"), "sources")
    matched = materialize(C.match_client(files, catalog, rules).join(files.drop("dir_segs"), "path"), "matched")
    lacking = C.match_feed(matched, catalog).filter(F.col("pairs") == 0).select("path")
    return suggest.suggest_feeds(matched.join(lacking, "path", "left_semi"))


def changed_files(listing: DataFrame, catalog, ledger: DataFrame, old: Rules, new: Rules, organized_root: str) -> DataFrame:
    """Source files whose action or destination differs between the plans of two rule sets.

    Both plans see the same ledger and the same files in place, as if the other did not exist, and the bytes
    are read once for both. A file that one rule set does not even list, as it lies in the folder of an older
    year, has a null action there.
    """
    catalog = catalog if catalog is None else C.CatalogIndex(catalog)
    files = materialize(N.hashed_source_files(listing, old, new).drop("root", "size_bytes", "listed_at"), "hashed")
    existing = T.organized_rows(listing).select("path")

    def plan(rules: Rules, name: str) -> DataFrame:
        planned = N.planned_places(K.prune_year_folders(files, rules), catalog, ledger, rules, organized_root, existing)
        return planned.select("path", F.col("action").alias(f"{name}_action"), F.col("destination").alias(f"{name}_destination"))

    same = F.col("old_action").eqNullSafe(F.col("new_action")) & F.col("old_destination").eqNullSafe(F.col("new_destination"))
    return plan(old, "old").join(plan(new, "new"), "path", "full").filter(~same).select(
        "path", "old_action", "new_action", "old_destination", "new_destination")


def compare_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the shipped rules would treat or place differently from the default ones. Nothing is copied."""
    t = N.ShareTables(spark, tables_dir)
    return changed_files(t.listing, t.catalog, t.ledger, N.default_rules(t.now), shipped_rules(t.now), t.organized_root)


SUGGEST_DECISIONS_SQL = """
with files as (
  select d.detail_id, d.approval_status as decided, upper(d.file_hash) as content, f.header_id as client,
         regexp_replace(lower(d.original_file_name), '[0-9]+', '#', 'g') as shape
  from file_details d left join month_folders f using (folder_id)),
pairs as (
  select p.detail_id, 1 as rank, q.decided from files p join files q on p.content = q.content
  where p.decided = 'PENDING' and q.decided in ('APPROVED', 'REJECTED')
  union all
  select p.detail_id, 2, q.decided from files p join files q on p.client = q.client and p.shape = q.shape
  where p.decided = 'PENDING' and q.decided in ('APPROVED', 'REJECTED')),
nearest as (select * from pairs qualify rank = min(rank) over (partition by detail_id)),
counted as (
  select p.detail_id, any_value(n.rank) as rank, count(*) filter (n.decided = 'APPROVED') as approved,
         count(*) filter (n.decided = 'REJECTED') as rejected
  from files p left join nearest n using (detail_id) where p.decided = 'PENDING' group by 1)
select detail_id, case rank when 1 then 'CONTENT' when 2 then 'NAME' else 'NONE' end as basis, approved, rejected,
       case when approved > rejected then 'APPROVE' when rejected > approved then 'REJECT' end as suggestion
from counted
"""
