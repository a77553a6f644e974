"""Jobs on what scams earned over time and where their money went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import trails as ops
from ledgerlens.plans import load
from ledgerlens.plans.sql_tables import SCAMS_CTE, TX_CTE, WATCHED_TX_CTE, with_tables
from ledgerlens.session import table_path
from ledgerlens.sources.exports import parse_transactions


def scam_revenue_by_status_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each scam earned before and after each change of its status."""
    changes = spark.read.parquet(table_path(tables_dir, load.SCAM_STATUS_CHANGES))
    return ops.revenue_by_status_period(load.transactions(spark, tables_dir), load.scams(spark, tables_dir), changes)


SCAM_REVENUE_BY_STATUS_PERIOD_SQL = with_tables(TX_CTE, SCAMS_CTE) + """
, logged AS (
  SELECT TRY_CAST(scam_id AS BIGINT) AS scam_id, changed_at AS starts_at, max_by(status, change_key) AS status
  FROM scam_status_changes
  WHERE regexp_full_match(scam_id, '[0-9]+') AND TRY_CAST(scam_id AS BIGINT) IS NOT NULL
    AND changed_at IS NOT NULL AND status IS NOT NULL
  GROUP BY 1, 2
), periods AS (
  SELECT scam_id, starts_at, lead(starts_at) OVER (PARTITION BY scam_id ORDER BY starts_at) AS ends_at, status FROM logged
), credited AS (
  SELECT s.scam_id, t.value, t.block_timestamp AS at FROM tx t
  JOIN (SELECT DISTINCT address, id AS scam_id FROM scam_rows) s ON t.to_address = s.address
  WHERE t.value IS NOT NULL AND t.month IS NOT NULL
)
SELECT p.scam_id, p.starts_at, p.ends_at, p.status, count(c.value) AS tx_count,
  CAST(coalesce(sum(c.value), 0) AS DECIMAL(38,0)) AS total_wei
FROM periods p LEFT JOIN credited c
  ON c.scam_id = p.scam_id AND c.at >= p.starts_at AND (p.ends_at IS NULL OR c.at < p.ends_at)
GROUP BY ALL
UNION ALL
SELECT c.scam_id, NULL, (SELECT min(p.starts_at) FROM periods p WHERE p.scam_id = c.scam_id), NULL, count(*),
  CAST(sum(c.value) AS DECIMAL(38,0)) FROM credited c
WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE p.scam_id = c.scam_id AND p.starts_at <= c.at)
GROUP BY c.scam_id
"""


def scam_money_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom money from reported scam addresses can have reached, and when first."""
    watched = parse_transactions(load.lines(spark, tables_dir, load.WATCHED_TX_LINES))
    transfers = ops.timed_transfers(load.transactions(spark, tables_dir), watched)
    return ops.money_trail(transfers, load.scams(spark, tables_dir))


SCAM_MONEY_TRAIL_SQL = with_tables(TX_CTE, WATCHED_TX_CTE, SCAMS_CTE).replace("WITH ", "WITH RECURSIVE ", 1) + """
, moves AS MATERIALIZED (
  SELECT from_address AS a, to_address AS b, block_timestamp AS at, value FROM (SELECT * FROM tx UNION ALL SELECT * FROM watched)
  WHERE value > 0 AND block_timestamp <= 253402300799 AND from_address IS NOT NULL AND to_address IS NOT NULL
), start AS (SELECT DISTINCT address FROM scam_rows WHERE address IS NOT NULL),
hops AS (
  SELECT address, CAST(-1 AS BIGINT) AS since FROM start
  UNION
  SELECT m.b, m.at FROM hops h JOIN moves m ON m.a = h.address AND m.at >= h.since
), known AS (SELECT address, min(since) AS since FROM hops GROUP BY address)
SELECT m.b AS address, min(m.at) AS reached_at, count(*) AS tx_count, CAST(sum(m.value) AS DECIMAL(38,0)) AS total_wei
FROM moves m JOIN known k ON m.a = k.address AND m.at >= k.since
WHERE m.b NOT IN (SELECT address FROM start) GROUP BY m.b
"""
