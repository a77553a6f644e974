"""Jobs about reported scams: the flattened registry, revenue over time and
by category, status and subcategory, payers, and registry quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import campaigns
from ledgerlens.operators import scams as ops
from ledgerlens.plans import load
from ledgerlens.plans.sql_tables import SCAMS_CTE, TX_CTE, with_tables
from ledgerlens.session import shared_dir
from ledgerlens.sources.registry import flatten_scams, read_flat_scams_csv, write_flat_scams_csv

_PAID = """paid AS (
  SELECT * FROM tx WHERE value IS NOT NULL AND month IS NOT NULL AND to_address IS NOT NULL
)"""


def flatten_scam_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per registry entry and listed address, written as a headerless
    CSV folder to ``out_dir`` and read back."""
    target = out_dir or shared_dir(spark, "flatten_scam_registry")
    write_flat_scams_csv(flatten_scams(load.registry(spark, tables_dir)), target)
    return read_flat_scams_csv(spark, target)


FLATTEN_SCAM_REGISTRY_SQL = with_tables(SCAMS_CTE) + """
SELECT id, name, url, coin, category, subcategory, address, status FROM scams
"""


def top_scams_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen reported scams whose addresses received the most Wei."""
    return ops.top_scams_by_value(load.transactions(spark, tables_dir), load.scams(spark, tables_dir), 15)


TOP_SCAMS_BY_VALUE_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT s.id AS scam_id, s.category, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
FROM paid p JOIN (SELECT DISTINCT address, id, category FROM scam_rows) s ON p.to_address = s.address
GROUP BY 1, 2 ORDER BY total_wei DESC, scam_id, category LIMIT 15
"""


def monthly_scam_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei received by reported scam addresses per UTC month and category."""
    return ops.monthly_scam_revenue(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


MONTHLY_SCAM_REVENUE_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT p.month, s.category, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
FROM paid p JOIN (SELECT DISTINCT address, category FROM scam_rows) s ON p.to_address = s.address
GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_scam_revenue_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scam revenue where every flattened registry row credits."""
    return ops.monthly_scam_revenue_per_listing(
        load.transactions(spark, tables_dir), load.scams(spark, tables_dir)
    )


MONTHLY_SCAM_REVENUE_PER_LISTING_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT p.month, s.category, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
FROM paid p JOIN scam_rows s ON p.to_address = s.address
GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_scam_revenue_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scam revenue when addresses match regardless of letter case."""
    return ops.monthly_scam_revenue_case_insensitive(
        load.transactions(spark, tables_dir), load.scams(spark, tables_dir)
    )


MONTHLY_SCAM_REVENUE_CASE_INSENSITIVE_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT p.month, s.category, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
FROM paid p JOIN (SELECT DISTINCT lower(regexp_replace(address, '^\\s+|\\s+$', '', 'g')) AS address, category
                  FROM scam_rows) s ON lower(p.to_address) = s.address
GROUP BY 1, 2 ORDER BY 1, 2
"""


def scam_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total Wei per scam category over the whole period."""
    return ops.scam_category_totals(monthly_scam_revenue(spark, tables_dir))


SCAM_CATEGORY_TOTALS_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT s.category, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
FROM paid p JOIN (SELECT DISTINCT address, category FROM scam_rows) s ON p.to_address = s.address
GROUP BY 1 ORDER BY total_wei DESC, category
"""


def scam_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scam revenue split by category and registry status."""
    return ops.scam_revenue_by_status(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


SCAM_REVENUE_BY_STATUS_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT p.month, s.category, s.status, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
FROM paid p JOIN (SELECT DISTINCT address, category, status FROM scam_rows) s ON p.to_address = s.address
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3 NULLS FIRST
"""


def scam_revenue_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total Wei and matching transactions per scam category and subcategory."""
    return ops.scam_revenue_by_subcategory(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


SCAM_REVENUE_BY_SUBCATEGORY_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT s.category, s.subcategory, count(*) AS tx_count, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
FROM paid p JOIN (SELECT DISTINCT address, category, subcategory FROM scam_rows) s ON p.to_address = s.address
GROUP BY 1, 2 ORDER BY total_wei DESC, category, subcategory
"""


def scam_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scam: first and last month paid, payments, Wei and distinct payers."""
    return ops.scam_activity_summary(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


SCAM_ACTIVITY_SUMMARY_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT s.id AS scam_id, min(p.month) AS first_month, max(p.month) AS last_month, count(*) AS tx_count,
       CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei, count(DISTINCT p.from_address) AS payers
FROM paid p JOIN (SELECT DISTINCT address, id FROM scam_rows) s ON p.to_address = s.address
GROUP BY 1 ORDER BY 1
"""


def scam_victims_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paying addresses per UTC month and scam category."""
    return ops.scam_victims_monthly(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


SCAM_VICTIMS_MONTHLY_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT p.month, s.category, count(DISTINCT p.from_address) AS payers, count(*) AS tx_count
FROM paid p JOIN (SELECT DISTINCT address, category FROM scam_rows) s ON p.to_address = s.address
GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_scam_share_of_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's transferred Wei that went to scam addresses."""
    return ops.monthly_scam_share_of_value(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


MONTHLY_SCAM_SHARE_OF_VALUE_SQL = with_tables(TX_CTE, SCAMS_CTE) + """
SELECT month, CAST(sum(value) AS DECIMAL(38,0)) AS total_wei,
  CAST(coalesce(sum(value) FILTER (WHERE to_address IN (SELECT address FROM scam_rows)), 0) AS DECIMAL(38,0)) AS scam_wei,
  CASE WHEN sum(value) <> 0 THEN
    CAST(coalesce(sum(value) FILTER (WHERE to_address IN (SELECT address FROM scam_rows)), 0) AS DOUBLE)
    / CAST(sum(value) AS DOUBLE) END AS share
FROM tx WHERE value IS NOT NULL AND month IS NOT NULL GROUP BY month ORDER BY month
"""


def scam_address_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scam address with the scams and categories that list it."""
    return ops.scam_address_dimension(load.scams(spark, tables_dir))


SCAM_ADDRESS_DIMENSION_SQL = with_tables(SCAMS_CTE) + """
SELECT address, list_sort(list_distinct(list(id))) AS scam_ids,
       list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories,
       CAST(len(list_distinct(list(id))) AS INTEGER) AS n_scams,
       len(list_distinct(list(id))) > 1 AS shared
FROM scam_rows GROUP BY address
"""


def scam_addresses_never_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported scam addresses that no exported transaction pays."""
    return ops.scam_addresses_never_paid(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


SCAM_ADDRESSES_NEVER_PAID_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID) + """
SELECT address, list_sort(list_distinct(list(id))) AS scam_ids, address <> lower(address) AS mixed_case
FROM scam_rows WHERE address NOT IN (SELECT to_address FROM paid)
GROUP BY address ORDER BY address
"""


def scam_registry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scam registry entries by data-quality issue."""
    return ops.scam_registry_quality_report(load.registry(spark, tables_dir))


SCAM_REGISTRY_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM scam_registry),
dups AS (
  SELECT r1.entry_key FROM r r1 JOIN r r2 ON r1.entry_key <> r2.entry_key
   AND r1.id IS NOT DISTINCT FROM r2.id AND r1.name IS NOT DISTINCT FROM r2.name
   AND r1.url IS NOT DISTINCT FROM r2.url AND r1.coin IS NOT DISTINCT FROM r2.coin
   AND r1.category IS NOT DISTINCT FROM r2.category AND r1.subcategory IS NOT DISTINCT FROM r2.subcategory
   AND r1.description IS NOT DISTINCT FROM r2.description AND r1.addresses IS NOT DISTINCT FROM r2.addresses
   AND r1.reporter IS NOT DISTINCT FROM r2.reporter AND r1.ip IS NOT DISTINCT FROM r2.ip
   AND r1.status IS NOT DISTINCT FROM r2.status
),
issues AS (
  SELECT 'duplicate_record' AS issue, entry_key FROM r WHERE entry_key IN (SELECT entry_key FROM dups)
  UNION ALL SELECT 'id_not_integer', entry_key FROM r WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]+')
  UNION ALL SELECT 'legacy_category', entry_key FROM r WHERE category = 'Scam'
  UNION ALL SELECT 'missing_subcategory', entry_key FROM r WHERE subcategory IS NULL
  UNION ALL SELECT 'mixed_case_address', entry_key FROM r
    WHERE len(list_filter(addresses, lambda a: a <> lower(a))) > 0
  UNION ALL SELECT 'no_addresses', entry_key FROM r WHERE addresses IS NULL OR len(addresses) = 0
  UNION ALL SELECT 'repeated_address', entry_key FROM r WHERE len(list_distinct(addresses)) < len(addresses)
)
SELECT issue, count(*) AS entries FROM issues GROUP BY issue ORDER BY issue
"""


def scam_revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-category matrix of scam revenue for reporting."""
    return ops.scam_revenue_pivot(monthly_scam_revenue(spark, tables_dir))


SCAM_REVENUE_PIVOT_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID, """m AS (
  SELECT p.month, s.category, CAST(sum(p.value) AS DECIMAL(38,0)) AS total_wei
  FROM paid p JOIN (SELECT DISTINCT address, category FROM scam_rows) s ON p.to_address = s.address
  GROUP BY 1, 2
)""") + """
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_number,
  max(total_wei) FILTER (WHERE category = 'Phishing') AS phishing_wei,
  max(total_wei) FILTER (WHERE category = 'Scamming') AS scamming_wei,
  max(total_wei) FILTER (WHERE category = 'Fake ICO') AS fake_ico_wei
FROM m WHERE category IN ('Phishing', 'Scamming', 'Fake ICO')
GROUP BY 1, 2 ORDER BY 1, 2
"""


def scam_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported scams grouped by shared addresses, and what each group earned."""
    return campaigns.scam_campaigns(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


SCAM_CAMPAIGNS_SQL = with_tables(TX_CTE, SCAMS_CTE, _PAID).replace("WITH ", "WITH RECURSIVE ", 1) + """
, listed AS MATERIALIZED (SELECT DISTINCT id, address FROM scam_rows WHERE address <> ''),
pairs AS MATERIALIZED (SELECT DISTINCT a.id, b.id AS other FROM listed a JOIN listed b USING (address)),
reached AS (SELECT id, id AS other FROM listed UNION SELECT r.id, p.other FROM reached r JOIN pairs p ON p.id = r.other),
members AS (
  SELECT l.id, l.address, c.campaign_id FROM listed l JOIN (SELECT id, min(other) AS campaign_id FROM reached GROUP BY id) c USING (id)
), earned AS (
  SELECT w.campaign_id, count(*) AS n, sum(p.value) AS wei
  FROM paid p JOIN (SELECT DISTINCT campaign_id, address FROM members) w ON p.to_address = w.address GROUP BY 1
)
SELECT m.campaign_id, list(DISTINCT m.id ORDER BY m.id) AS scam_ids, count(DISTINCT m.address) AS addresses,
  coalesce(any_value(e.n), 0) AS tx_count, CAST(coalesce(any_value(e.wei), 0) AS DECIMAL(38,0)) AS total_wei
FROM members m LEFT JOIN earned e USING (campaign_id) GROUP BY m.campaign_id
"""
